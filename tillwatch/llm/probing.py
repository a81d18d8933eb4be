"""P-stable LSH tables (Datar et al., 2004) with multi-probe ordering (Lv et al., 2007)."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

PERTURBATIONS_PER_TABLE = 256


def generate_perturbation_sets(projections: int, count: int) -> np.ndarray:
    """Return the likeliest sets of bucket boundaries to cross, as 0/1 rows, empty set first.

    Column ``j`` is the query's ``j``-th nearest boundary, so columns ``j`` and ``-1 - j`` are the
    two boundaries of one projection and are mutually exclusive.
    """
    n_boundaries = 2 * projections
    rank = np.arange(1, projections + 1)
    near_sq_dist = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    expected_sq_dist = np.concatenate(
        [near_sq_dist, (1 - rank / (projections + 1) + near_sq_dist)[::-1]]
    )
    sets = [np.zeros(n_boundaries)]
    heap = [(0.0, [0])]
    while heap and len(sets) < count:
        _, candidate = heapq.heappop(heap)
        if not any(n_boundaries - 1 - boundary in candidate for boundary in candidate):
            sets.append(np.bincount(candidate, minlength=n_boundaries))
        if (next_boundary := candidate[-1] + 1) < n_boundaries:
            for successor in (
                [*candidate[:-1], next_boundary],
                [*candidate, next_boundary],
            ):
                heapq.heappush(heap, (expected_sq_dist[successor].sum(), successor))
    return np.array(sets)


@dataclass(frozen=True)
class HashFamily:
    """``tables`` hash tables, each binning ``projections`` Gaussian projections by ``width``.

    A search probes the ``probes`` most promising buckets across all tables.
    """

    dimensions: int
    tables: int
    projections: int
    width: float
    probes: int
    seed: int = 0

    @cached_property
    def _functions(self):
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        directions = rng.standard_normal((*shape, self.dimensions)) / self.width
        # Small enough that bucket keys are integers exactly representable as doubles.
        multipliers = rng.integers(1, 2**36, shape).astype(float)
        return directions, rng.random(shape) + rng.integers(0, 16, shape), multipliers

    @cached_property
    def _perturbations(self) -> np.ndarray:
        return generate_perturbation_sets(self.projections, PERTURBATIONS_PER_TABLE).T

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector, with one row per table."""
        return np.array(
            [
                np.floor(unit_vectors @ directions.T + offsets) @ multipliers
                for directions, offsets, multipliers in zip(*self._functions)
            ]
        )

    def probe_sequence(self, unit_vector: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe, by ascending squared distance from the query."""
        directions, offsets, multipliers = self._functions
        slots, frac = np.divmod(directions @ unit_vector + offsets, 1)
        distances = np.hstack([frac, 1 - frac])
        key_deltas = np.hstack([-multipliers, multipliers])
        order = np.argsort(distances, axis=1)
        scores = (
            np.take_along_axis(distances, order, 1) ** 2 @ self._perturbations
        ).ravel()
        base_keys = (slots * multipliers).sum(axis=1, keepdims=True)
        keys = (
            base_keys + np.take_along_axis(key_deltas, order, 1) @ self._perturbations
        ).ravel()
        top_idx = np.argpartition(scores, min(self.probes, len(scores)) - 1)[
            : self.probes
        ]
        return keys[top_idx[np.argsort(scores[top_idx])]]
