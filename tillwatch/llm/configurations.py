"""Bin packing over a length histogram using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits into one sequence. The LP chooses how often to
use each configuration to cover the demand for every length with the fewest sequences (Gilmore and
Gomory, 1961). It is solved with multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each
length has a dual price that decays as its demand is covered, and a knapsack solver finds the
highest-value configurations at those prices. Any price vector also gives a lower bound on the
number of sequences (Farley, 1990), so prices are refined until the rounded plan meets that bound.
Runtime depends only on the sequence length, not on the number of items.
"""

import logging
import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

# (length, copies) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Maximum fraction of any length's demand covered in one step.
STEP_SIZE = 0.5
# Covering a length's full demand multiplies its price by exp(-DECAY).
DECAY = 0.02
# Initial prices are slightly superlinear in length because long items are harder to pack.
STEEPNESS = 1.1
# Reuse a knapsack table while its configurations retain this fraction of the best value.
EARLY_STOP_THRESHOLD = 0.995

# A plan is final once it is within one sequence plus this relative tolerance of the lower bound.
TOLERANCE = 1e-4
# Maximum number of price refinement phases, and updates per phase. A knapsack solve follows each.
MAX_PHASES, PHASE_UPDATES = 80, 400
# Learning rates for prices and configuration usage. Updates converge if their product is below 1.
PRICE_RATE, USE_RATE = 1 / 64, 32.0
# Floor on an initial weight, relative to its nominal scale, so that it can recover quickly enough.
MIN_WEIGHT = 1e-3
# Prune a configuration when its usage falls below this fraction of that floor.
UNUSED_THRESHOLD = 0.02


def _make_configuration(length_counts: Counter[int]) -> Configuration:
    return tuple(sorted(length_counts.items(), reverse=True))


def count_packed_tokens(config: Configuration) -> int:
    """Return the total number of tokens in a configuration."""
    return sum(length * copies for length, copies in config)


class Knapsack:
    """Bounded knapsack solver that finds the highest-value configuration per longest item length.

    Both arrays are indexed by length, up to the capacity. Binary splitting enforces the limits in
    ``available``: copies are grouped into bundles of 1, 2, 4 and so on, each used at most once.
    """

    def __init__(self, prices: np.ndarray, available: np.ndarray):
        self.capacity = len(prices) - 1
        self.worth = np.zeros(len(prices))
        self._bundles: list[tuple[int, int]] = []
        self._bundles_through: dict[int, int] = {}
        for length in np.flatnonzero(prices).tolist():
            # Bundles only fill the space left by a first item that is at least this long.
            remaining = min(int(available[length]), self.capacity // length - 1)
            size = 1
            while remaining > 0:
                self._bundles.append((length, min(size, remaining)))
                remaining, size = remaining - size, 2 * size
            self._bundles_through[length] = len(self._bundles)

        self._taken = np.zeros((len(self._bundles), len(prices)), bool)
        self._openings: dict[int, tuple[int, int]] = {}
        best, bundle_start = np.zeros(len(prices)), 0
        for length, bundle_end in self._bundles_through.items():
            price, max_copies = prices[length], min(
                available[length], self.capacity // length
            )
            self.worth[length], copies = max(
                (copies * price + best[self.capacity - copies * length], copies)
                for copies in range(1, max_copies + 1)
            )
            self._openings[length] = copies, bundle_start
            best = best[: len(prices) - length]
            for bundle in range(bundle_start, bundle_end):
                size = self._bundles[bundle][1]
                span = size * length
                with_bundle = best[:-span] + size * price
                np.greater(
                    with_bundle, best[span:], out=self._taken[bundle, span : len(best)]
                )
                np.maximum(with_bundle, best[span:], out=best[span:])
            bundle_start = bundle_end

    def opened_by(self, max_length: int) -> Configuration:
        """Backtrack to recover the configuration with value ``worth[max_length]``."""
        copies, bundle_end = self._openings[max_length]
        selected = Counter({max_length: copies})
        free_space = self.capacity - copies * max_length
        while len(
            taken_bundles := np.flatnonzero(self._taken[:bundle_end, free_space])
        ):
            bundle_end = taken_bundles[-1]
            length, size = self._bundles[bundle_end]
            selected[length] += size
            free_space -= size * length
        return _make_configuration(selected)


def fractional_cover(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover exactly ``demand[length]`` per length."""
    prices = np.where(demand > 0, np.linspace(0, 1, len(demand)) ** STEEPNESS, 0.0)
    uncovered = demand.astype(float)
    usage: dict[Configuration, float] = defaultdict(float)
    while prices.any():
        knapsack = Knapsack(prices, demand)
        cutoff = EARLY_STOP_THRESHOLD * knapsack.worth.max()
        candidates = np.argsort(-knapsack.worth, kind="stable")[
            : (knapsack.worth >= cutoff).sum()
        ]
        for max_length in candidates.tolist():
            if not prices[max_length]:
                continue
            config = knapsack.opened_by(max_length)
            while all(prices[length] for length, _ in config) and (
                sum(prices[length] * copies for length, copies in config) >= cutoff
            ):
                step = min(
                    min(STEP_SIZE * demand[length], uncovered[length]) / copies
                    for length, copies in config
                )
                usage[config] += step
                for length, copies in config:
                    uncovered[length] -= step * copies
                    prices[length] *= math.exp(-DECAY * step * copies / demand[length])
                    if uncovered[length] <= 1e-12 * demand[length]:
                        prices[length] = 0
    return usage


def _run_multiplicative_updates(
    demand: np.ndarray, usage: Mapping[Configuration, float], prices: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Run one update phase over the given configurations and return the mean usage and prices.

    A configuration's usage increases while its value exceeds the cost of one sequence, and a
    length's price increases while its demand is not covered. Price updates are optimistic: they use
    the predicted next coverage to avoid oscillating around the optimum (Rakhlin and Sridharan,
    2013).
    """
    entries = [(idx, *entry) for idx, config in enumerate(usage) for entry in config]
    config_ids, lengths, copies = map(np.array, zip(*entries))
    coeffs = copies / demand[lengths]
    weights = np.fromiter(usage.values(), float)
    coverage = np.bincount(lengths, coeffs * weights[config_ids], len(demand))
    weight_sums = np.zeros_like(weights)
    price_sums = np.zeros_like(prices)
    for _ in range(PHASE_UPDATES):
        config_values = np.bincount(config_ids, copies * prices[lengths])
        weights *= np.exp(np.clip(USE_RATE * (config_values - 1), -1, 1))
        prev = coverage
        coverage = np.bincount(lengths, coeffs * weights[config_ids], len(demand))
        prices = prices * np.exp(np.clip(PRICE_RATE * (1 - 2 * coverage + prev), -1, 1))
        weight_sums += weights
        price_sums += prices
    return (
        dict(zip(usage, (weight_sums / PHASE_UPDATES).tolist())),
        price_sums / PHASE_UPDATES,
    )


def refine_cover(
    demand: np.ndarray, usage: Mapping[Configuration, float]
) -> Iterator[tuple[dict[Configuration, float], float]]:
    """Refine ``usage`` toward the LP optimum, yielding each solution with a lower bound.

    After each phase, unused configurations are pruned and the knapsack solver adds those whose
    value exceeds the cost of one sequence (column generation).
    """
    prices = base_prices = np.where(demand > 0, np.linspace(0, 1, len(demand)), 0.0)

    def min_usage(config: Configuration) -> float:
        return MIN_WEIGHT * min(demand[length] / copies for length, copies in config)

    while True:
        usage, prices = _run_multiplicative_updates(
            demand, usage, np.maximum(prices, MIN_WEIGHT * base_prices)
        )
        knapsack = Knapsack(prices, demand)
        yield usage, float(demand @ prices / knapsack.worth.max())
        candidates = np.flatnonzero(
            knapsack.worth >= min(1, knapsack.worth.max())
        ).tolist()
        active = [
            config
            for config, n in usage.items()
            if n >= UNUSED_THRESHOLD * min_usage(config)
        ]
        usage = {
            config: max(usage.get(config, 0), min_usage(config))
            for config in [*active, *map(knapsack.opened_by, candidates)]
        }


def _round_cover(
    usage: Mapping[Configuration, float], available: np.ndarray
) -> Counter[Configuration]:
    """Round usage to integer counts, subtracting the packed items from ``available`` in place.

    Each count is first rounded down, dropping lengths from its configuration as they run out.
    Fractional parts of at least 0.5 are then rounded up, largest first, while enough items remain.
    """
    rounded: Counter[Configuration] = Counter()

    def allocate(config: Configuration, requested: int) -> int:
        allocated = min(
            requested, *(int(available[length]) // copies for length, copies in config)
        )
        for length, copies in config:
            available[length] -= allocated * copies
        rounded[config] += allocated
        return allocated

    def clip_to_available(config: Configuration) -> Configuration:
        clipped = (
            (length, min(copies, int(available[length]))) for length, copies in config
        )
        return tuple((length, copies) for length, copies in clipped if copies)

    for config, count in usage.items():
        requested = int(count)
        while requested and (feasible_config := clip_to_available(config)):
            requested -= allocate(feasible_config, requested)
    for config, count in sorted(usage.items(), key=lambda item: -(item[1] % 1)):
        if count % 1 >= 0.5:
            allocate(config, 1)
    return +rounded


def _best_fit_decreasing(
    plan: Counter[Configuration], available: np.ndarray
) -> Counter[Configuration]:
    """Pack the ``available`` items, longest first, each into the sequence with the tightest fit.

    Identical sequences are filled in bulk, so runtime does not grow with the number of items.
    """
    capacity = len(available) - 1
    bins = sorted(
        (capacity - count_packed_tokens(config), config, count)
        for config, count in plan.items()
    )
    for length in np.flatnonzero(available)[::-1].tolist():
        remaining = int(available[length])
        while remaining:
            i = bisect_left(bins, (length,))
            free_space, config, count = (
                bins.pop(i) if i < len(bins) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            num_updated = min(count, remaining // copies)
            new_config = _make_configuration(
                Counter(dict(config)) + Counter({length: copies})
            )
            insort(bins, (free_space - copies * length, new_config, num_updated))
            if config and count > num_updated:
                insort(bins, (free_space, config, count - num_updated))
            remaining -= num_updated * copies
    completed_plan: Counter[Configuration] = Counter()
    for _, config, count in bins:
        completed_plan[config] += count
    return completed_plan


class PackingPlan(NamedTuple):
    """The number of ``sequences`` per configuration, and a lower bound on any plan's total."""

    sequences: Counter[Configuration]
    lower_bound: int

    @property
    def is_final(self) -> bool:
        return self.sequences.total() <= 1 + (1 + TOLERANCE) * self.lower_bound


def find_bounded_plan(demand: np.ndarray) -> PackingPlan:
    """Return the best plan found, stopping once it is within tolerance or after ``MAX_PHASES``.

    ``demand[length]`` is the item count for each length from 0 to the capacity, and ``demand[0]``
    must be 0. Every item is packed exactly once, even if the search does not converge.
    """

    def to_integer_plan(usage: Mapping[Configuration, float]) -> Counter[Configuration]:
        available = demand.copy()
        return _best_fit_decreasing(_round_cover(usage, available), available)

    total_tokens = sum(length * count for length, count in enumerate(demand.tolist()))
    initial_usage = fractional_cover(demand)
    plan = PackingPlan(
        to_integer_plan(initial_usage), -(-total_tokens // (len(demand) - 1))
    )
    phases = islice(refine_cover(demand, initial_usage), MAX_PHASES)
    while not plan.is_final and (phase := next(phases, None)):
        usage, bound = phase
        # The margin prevents floating-point error from pushing the bound past an integer.
        best_bound = max(plan.lower_bound, math.ceil(bound * (1 - 1e-9)))
        plan = PackingPlan(
            min(plan.sequences, to_integer_plan(usage), key=Counter.total), best_bound
        )
    return plan


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the sequences from ``find_bounded_plan``, logging their total and the lower bound."""
    sequences, lower_bound = find_bounded_plan(demand)
    log.info(
        "planned %d sequences; at least %d are needed", sequences.total(), lower_bound
    )
    return sequences
