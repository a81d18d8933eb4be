"""Rerank the candidates in each query's probed buckets by exact cosine similarity."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwatch.llm.texts import run_starts

# Number of cosine scores, or vector components of candidate pairs, held in memory per batch.
STEP_VALUES = 2**20
# Matrix product rounding error is far below this, so a row further below the cutoff cannot tie.
DISTANCE_TOLERANCE = 1e-9

Pairs = tuple[np.ndarray, np.ndarray]


class Vectors:
    """Non-zero vectors stored as a zero-padded matrix of doubles."""

    def __init__(self, lists: pa.Array, dimensions: int):
        values = np.zeros((len(lists), dimensions))
        present = np.arange(dimensions) < lists.value_lengths().to_numpy()[:, None]
        values[present] = lists.flatten().to_numpy()
        # Scaling by a power of two preserves cosines and avoids overflow or underflow in squares.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.square(self.values).sum(axis=1))
        self.units = self.values / self.norms[:, None]


def _iter_probed_buckets(
    probes: pa.ListArray, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """For each run in the sorted ``buckets``, yield batches of probing queries with its slice."""
    keys = probes.flatten().to_numpy()
    order = np.argsort(keys)
    keys, queries = keys[order], probes.value_parent_indices().to_numpy()[order]
    starts = np.flatnonzero(run_starts(buckets))
    lows, highs = (
        np.searchsorted(keys, buckets[starts], side) for side in ("left", "right")
    )
    for (start, end), low, high in zip(pairwise([*starts, len(buckets)]), lows, highs):
        batch_size = STEP_VALUES // (end - start) + 1
        for offset in range(low, high, batch_size):
            yield queries[offset : min(offset + batch_size, high)], slice(start, end)


class _BucketGroup:
    """The rows in a group of buckets and the queries that probe them."""

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, dimensions: int, count: int
    ):
        candidates = candidates.sort_by("bucket")
        self.meetings = _iter_probed_buckets(
            queries["buckets"].combine_chunks(), candidates["bucket"].to_numpy()
        )
        self.query_ids = queries["vec_id"].to_numpy()
        self.row_ids = candidates["vec_id"].to_numpy()
        self.queries = Vectors(queries["embedding"].combine_chunks(), dimensions)
        self.rows = Vectors(candidates["embedding"].combine_chunks(), dimensions)
        self.count = count
        self.step = STEP_VALUES // dimensions + 1

    def shortlists(self) -> Iterator[Pairs]:
        """Yield candidate (query, row) pairs, pruned by each query's running top-k threshold."""
        thresholds = np.full(len(self.query_ids), -1.0)
        for query_idx, rows in self.meetings:
            approx_scores = self.queries.units[query_idx] @ self.rows.units[rows].T
            approx_scores[self.query_ids[query_idx, None] == self.row_ids[rows]] = (
                -np.inf
            )
            if approx_scores.shape[1] >= self.count:
                kth_scores = np.partition(approx_scores, -self.count)[:, -self.count]
                thresholds[query_idx] = np.maximum(thresholds[query_idx], kth_scores)
            query, row = np.nonzero(
                approx_scores >= thresholds[query_idx, None] - DISTANCE_TOLERANCE
            )
            yield query_idx[query], rows.start + row

    def _cosines(self, query: np.ndarray, row: np.ndarray) -> np.ndarray:
        products = np.empty(len(query))
        for offset in range(0, len(query), self.step):
            batch = slice(offset, offset + self.step)
            products[batch] = (
                self.queries.values[query[batch]] * self.rows.values[row[batch]]
            ).sum(1)
        return products / (self.queries.norms[query] * self.rows.norms[row])

    def best(
        self, shortlists: list[Pairs]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top-k distinct rows in ``shortlists``, with their cosine scores."""
        query, row = map(np.concatenate, zip(*shortlists))
        scores = self._cosines(query, row)
        ids = self.row_ids[row]
        order = np.lexsort((ids, -scores, query))
        order = order[run_starts(query[order]) | run_starts(ids[order])]
        ranks = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[ranks < self.count]
        return query[order], row[order], scores[order]


def best_in_buckets(
    queries: pa.Table, candidates: pa.Table, dimensions: int, count: int
) -> pa.Table:
    """Return each query's ``count`` nearest neighbours in its ``buckets``, excluding itself.

    Both tables have a ``vec_id`` and an ``embedding``, and a candidate has one row per ``bucket``.
    A pair's ``score`` is bit-for-bit identical regardless of the other rows in the task.
    """
    group = _BucketGroup(queries, candidates, dimensions, count)
    shortlists = [(np.empty(0, int), np.empty(0, int))]
    n_buffered = 0
    for pairs in group.shortlists():
        shortlists.append(pairs)
        if (n_buffered := n_buffered + len(pairs[0])) > STEP_VALUES:
            shortlists = [group.best(shortlists)[:2]]
            n_buffered = 0
    query, row, scores = group.best(shortlists)
    columns = {
        "query_id": group.query_ids[query],
        "vec_id": group.row_ids[row],
        "score": scores,
    }
    return pa.table(columns)
