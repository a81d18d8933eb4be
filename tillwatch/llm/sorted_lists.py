"""The threshold algorithm (Fagin, Lotem and Naor, 2001) over one shard of integer vectors.

Rows are indexed in one sorted list per dimension. An anchor (query vector) scans each list in the
direction given by its sign in that dimension, and every row it encounters is fully scored. No
unseen row can score above the *threshold*, the anchor's inner product with the values at the
current scan depth.

Anchors are scanned in batches, so a row encountered by any of them is fetched once and scored for
all. Each anchor has its own threshold and stops early as soon as that threshold allows.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Batch sizes chosen so that the anchor-by-row score matrix fits in the CPU cache.
PARTY_ANCHORS, FETCHED_ROWS = 128, 1024


class Searches(NamedTuple):
    """Search queries, with one row per anchor.

    Each column of ``lows`` and ``highs`` gives the inclusive bounds of a score window. Rows with
    the same key as an anchor are excluded from its results.
    """

    anchors: np.ndarray
    keys: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Searches":
        return Searches(*(column[indices] for column in self))


class Hits(NamedTuple):
    """Rows that fall within an anchor's score window, with their scores."""

    anchors: np.ndarray
    windows: np.ndarray
    rows: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Hits"]) -> "Hits":
        return cls(*map(np.concatenate, zip(np.empty((4, 0), np.int64), *parts)))

    def take(self, indices: np.ndarray) -> "Hits":
        return Hits(*(column[indices] for column in self))


class _TopKTracker:
    """Tracks each window's top ``k`` hits and its *cutoff*, the minimum score for a new hit."""

    def __init__(self, searches: Searches, row_keys: np.ndarray, k: int):
        self._searches = searches
        self._row_keys = row_keys
        self._k = k
        self._bars = searches.lows.copy()
        self._open = searches.lows <= searches.highs
        self.hits = Hits.joined([])

    def unsettled(
        self, anchors: np.ndarray, thresholds: np.ndarray | int
    ) -> np.ndarray:
        """Close windows whose cutoff exceeds the threshold and return the anchors still active."""
        self._open[anchors] &= thresholds >= self._bars[anchors]
        return anchors[self._open[anchors].any(axis=1)]

    def offer(self, anchors: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Update the top hits from the ``scores`` matrix of ``anchors`` against new ``rows``."""
        cutoffs = self._bars[anchors]
        highs = self._searches.highs[anchors]
        min_cutoff = cutoffs.min(
            axis=1, where=self._open[anchors], initial=HIGHEST, keepdims=True
        )
        candidates = np.flatnonzero(
            (scores >= min_cutoff) & (scores <= highs.max(axis=1, keepdims=True))
        )
        (anchor_idx, row_idx), scores = (
            np.divmod(candidates, len(rows)),
            scores.take(candidates)[:, None],
        )
        allowed = (
            self._searches.keys[anchors[anchor_idx]] != self._row_keys[rows[row_idx]]
        )
        pair, window = np.nonzero(
            allowed[:, None]
            & (scores >= cutoffs[anchor_idx])
            & (scores <= highs[anchor_idx])
        )
        if len(pair):
            self._admit(
                Hits(
                    anchors[anchor_idx[pair]],
                    window,
                    rows[row_idx[pair]],
                    scores[pair, 0],
                )
            )

    def _admit(self, new_hits: Hits) -> None:
        hits = Hits.joined([self.hits, new_hits])
        window = hits.anchors * self._bars.shape[1] + hits.windows
        order = np.lexsort((hits.rows, ~hits.scores, window))
        rank = np.arange(1, len(order) + 1) - np.searchsorted(
            window[order], window[order]
        )
        self.hits, kth_hits = hits.take(order[rank <= self._k]), hits.take(
            order[rank == self._k]
        )
        self._bars[kth_hits.anchors, kth_hits.windows] = kth_hits.scores


def _inner_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the exact inner product of each anchor with each vector, clipped to int64."""
    max_abs = [int(np.abs(matrix).max(initial=1)) for matrix in (anchors, vectors)]
    bound = max_abs[0] * max_abs[1] * anchors.shape[1]
    # float64 represents every integer up to 2**53 exactly and is much faster to multiply.
    dtype = np.float64 if bound <= 2**53 else np.int64 if bound <= HIGHEST else object
    products = anchors.astype(dtype) @ vectors.astype(dtype).T
    return (products.clip(LOWEST, HIGHEST) if dtype is object else products).astype(
        np.int64
    )


class SortedLists:
    """Per-column sorted indexes over the rows of a matrix of 64-bit or Python integers."""

    def __init__(self, vectors: np.ndarray, keys: np.ndarray):
        self._vectors, self._keys = vectors, keys
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        # List ``d`` is ascending in dimension ``d``; list ``d + n_dimensions`` is descending.
        self._lists = np.concatenate([ascending, ascending[:, ::-1]])
        self._dimensions = np.tile(np.arange(vectors.shape[1]), 2)
        self.random_accesses = 0

    def search(self, searches: Searches, k: int) -> Hits:
        """Return the top ``k`` rows per window, ordered by descending score and then row index.

        A window closes only when the threshold is strictly below its cutoff, since an unseen row
        with an equal score could still win the tie-break. Scores are clipped to the int64 range.
        """
        results = []
        for start in range(0, len(searches.anchors), PARTY_ANCHORS):
            hits = self._walk(searches.take(slice(start, start + PARTY_ANCHORS)), k)
            results.append(hits._replace(anchors=start + hits.anchors))
        return Hits.joined(results)

    def _walk(self, batch: Searches, k: int) -> Hits:
        weights = np.hstack(
            [np.minimum(batch.anchors, 0), np.maximum(batch.anchors, 0)]
        )
        scan_mask = weights != 0
        # An all-zero anchor scores every row equally, so scanning any one list is enough.
        scan_mask[~scan_mask.any(axis=1), 0] = True
        tracker = _TopKTracker(batch, self._keys, k)
        active = tracker.unsettled(np.arange(len(scan_mask)), HIGHEST)
        unseen = np.ones(len(self._vectors), bool)
        depth = 0
        while len(active) and unseen.any():
            scanned_rows = self._lists[
                scan_mask[active].any(axis=0), depth : 2 * depth + 1
            ]
            depth += scanned_rows.shape[1]
            is_scanned = np.zeros_like(unseen)
            is_scanned[scanned_rows] = True
            new_rows = np.flatnonzero(is_scanned & unseen)
            unseen[new_rows] = False
            self.random_accesses += len(new_rows) * len(active)
            for start in range(0, len(new_rows), FETCHED_ROWS):
                rows = new_rows[start : start + FETCHED_ROWS]
                tracker.offer(
                    active,
                    rows,
                    _inner_products(batch.anchors[active], self._vectors[rows]),
                )
            frontier = self._vectors[self._lists[:, depth - 1], self._dimensions]
            active = tracker.unsettled(
                active, _inner_products(weights[active], frontier[None])
            )
        return tracker.hits
