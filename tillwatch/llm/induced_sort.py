"""Build suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013). A suffix is S-type if
it is smaller than the next suffix, and L-type otherwise. An S-type suffix that follows an L-type
is an LMS suffix (S*, or "star"). Given the sorted LMS suffixes, an ascending pass over a priority
queue sorts the L-type suffixes, pushing each when its successor in the text is popped. A descending
pass then sorts the S-type suffixes. The LMS suffixes themselves are sorted by assigning
lexicographic names to the LMS substrings and recursively sorting the reduced text.

Each tuple packs a suffix position and its LCP with the previously popped suffix. For two suffixes
pushed consecutively for the same symbol, the LCP is one plus the minimum LCP popped between them.
Other LCPs, such as the first for each symbol, are marked unknown and computed directly when popped.
"""

from collections.abc import Iterable, Iterator
from math import inf

import numpy as np

from tillwatch.llm.spill import SpillingQueue, Workspace
from tillwatch.llm.texts import run_starts

_PREFIX_BITS = 16
_UNKNOWN_PREFIX = 2**_PREFIX_BITS - 1
MAX_PREFIX = _UNKNOWN_PREFIX - 1

Blocks = Iterable[np.ndarray]


def _pack_tuples(positions: np.ndarray, lcps=_UNKNOWN_PREFIX) -> np.ndarray:
    return positions << _PREFIX_BITS | lcps


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    if keys.itemsize <= 2:
        return np.argsort(keys, kind="stable")
    bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (2**bits - 1)


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range ``values[left + 1 : right + 1]`` using a sparse table."""
    levels = np.frexp((right - left).astype(float))[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), dtype=np.uint16)
    table[0] = values
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values) + 1
    return np.minimum(
        table.take(offsets + left), table.take(offsets + right - (1 << levels))
    )


class _RecursionLevel:
    """The text at one recursion level, encoded as slots: ``2 * symbol``, plus one if S-type.

    Queue priorities are buckets covering ranges of slots. Both slots of each of the ``splitters``
    get a dedicated bucket, which is streamed. The symbols between two splitters fit in one block.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        splitters: np.ndarray,
        limit: int,
        workspace: Workspace,
    ):
        self.slots = symbols
        self.limit = limit
        self.space = workspace
        self.edges = np.unique(2 * splitters[:, None] + np.arange(3)).astype(
            symbols.dtype
        )
        symbols[-1] = 1
        for chunk in reversed(workspace.slices(len(symbols) - 1)):
            next_slot = symbols[chunk.stop]
            deltas = np.diff(symbols[chunk], append=next_slot >> 1)
            run_ends = np.flatnonzero(deltas)
            run_lengths = np.diff(run_ends, prepend=-1, append=len(deltas) - 1)
            is_s_type = np.append(deltas[run_ends] > 0, next_slot & 1 == 1)
            symbols[chunk] = 2 * symbols[chunk] + np.repeat(is_s_type, run_lengths)
        self.stars = workspace.joined(
            np.flatnonzero(np.diff(symbols[chunk.start : chunk.stop + 1] & 1) > 0)
            + chunk.start
            + 1
            for chunk in workspace.slices(len(symbols))
        )

    def _common_prefixes(
        self, first: np.ndarray, second: np.ndarray, limits
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by direct comparison with a doubling stride."""
        limits = np.broadcast_to(limits, len(first))
        lengths = ((self.slots[first] ^ self.slots[second]) < 2).astype(np.int64)
        offset, active = 1, np.flatnonzero((lengths == 1) & (limits > 1))
        while len(active):
            stride = min(2 * offset + 1, 4 * self.space.block // len(active) + 1)
            steps = np.arange(offset, offset + stride)[:, None]
            left, right = (
                self.slots.take(pos[active] + steps, mode="clip")
                for pos in (first, second)
            )
            match_lengths = np.where((left ^ right) < 2, offset + stride, steps).min(
                axis=0
            )
            lengths[active] = match_lengths
            offset += stride
            active = active[(match_lengths == offset) & (limits[active] > offset)]
        return np.minimum(lengths, limits)

    def _push(
        self, queue: SpillingQueue, sign: int, slots: np.ndarray, tuples: np.ndarray
    ) -> None:
        """Enqueue tuples by bucket. They must already be sorted by ``slots``."""
        bounds = [0, *np.searchsorted(slots, self.edges).tolist(), len(slots)]
        for bucket in np.flatnonzero(np.diff(bounds)).tolist():
            queue.push(sign * bucket, tuples[bounds[bucket] : bounds[bucket + 1]])

    def _induces(self, prev_slots: np.ndarray, sign: int) -> np.ndarray:
        return prev_slots & 1 == (sign < 0)

    def _completed(
        self, queued: np.ndarray, sign: int, low: int, high: float
    ) -> np.ndarray:
        """Sort a multi-slot bucket, including all suffixes it induces into the same bucket."""

        def sort_by_slot(*parts: np.ndarray) -> np.ndarray:
            tuples = np.concatenate(parts)
            return tuples[_stable_argsort(sign * self.slots[tuples >> _PREFIX_BITS])]

        def filter_inducing(tuples: np.ndarray) -> np.ndarray:
            prev_slots = self.slots[(tuples >> _PREFIX_BITS) - 1]
            return tuples[
                self._induces(prev_slots, sign)
                & (low <= prev_slots)
                & (prev_slots < high)
            ]

        sources = filter_inducing(queued)
        induced = queued[:0]
        while len(active := sort_by_slot(sources, filter_inducing(induced))) > len(
            induced
        ):
            induced = _pack_tuples((active >> _PREFIX_BITS) - 1)
        return sort_by_slot(queued, induced)

    def _measured(
        self, tuples: np.ndarray, positions: np.ndarray, prev_position: int
    ) -> np.ndarray:
        lcps = tuples & _UNKNOWN_PREFIX
        unknown = np.flatnonzero(
            (lcps == _UNKNOWN_PREFIX) | run_starts(self.slots[positions])
        )
        predecessors = positions[unknown - 1]
        predecessors[0] = prev_position
        lcps[unknown] = self._common_prefixes(
            predecessors, positions[unknown], self.limit
        )
        return lcps

    def _sweep(self, seeds: Blocks, sign: int, with_lcp: bool) -> Blocks:
        """Yield seeds and induced suffixes: ascending (1) for L-type, descending (-1) for S."""
        prev_position = last_position = len(self.slots) - 1
        bounds = [0, *self.edges.tolist(), np.iinfo(self.slots.dtype).max]
        with SpillingQueue(self.space) as queue:
            for tuples in seeds:
                slots = self.slots[tuples >> _PREFIX_BITS]
                order = _stable_argsort(slots)
                self._push(queue, sign, slots[order], tuples[order])
            while queue:
                low, high = bounds[abs(queue.lowest)], bounds[abs(queue.lowest) + 1]
                if high - low == 1:
                    tuples = queue.pop(self.space.block)
                else:
                    tuples = self._completed(queue.pop(inf), sign, low, high)
                positions = tuples >> _PREFIX_BITS
                prev_slots = self.slots[positions - 1]
                should_push = self._induces(prev_slots, sign)
                if high - low > 1:
                    should_push &= (prev_slots < low) | (high <= prev_slots)
                sources = np.flatnonzero(should_push)
                sources = sources[_stable_argsort(prev_slots[sources])]
                slots, induced_positions = prev_slots[sources], positions[sources] - 1
                induced_positions[induced_positions < 0] = last_position
                induced_lcps = np.full(len(sources), _UNKNOWN_PREFIX, dtype=np.uint16)
                if with_lcp:
                    lcps = self._measured(tuples, positions, prev_position)
                    tuples, prev_position = _pack_tuples(positions, lcps), positions[-1]
                    repeat_indices = np.flatnonzero(~run_starts(slots))
                    min_lcps = _range_minima(
                        lcps, sources[repeat_indices - 1], sources[repeat_indices]
                    )
                    induced_lcps[repeat_indices] = np.minimum(min_lcps + 1, self.limit)
                self._push(
                    queue, sign, slots, _pack_tuples(induced_positions, induced_lcps)
                )
                yield tuples

    def _reversed(self, blocks: Blocks) -> Blocks:
        """Reverse the suffix order, shifting each LCP to the other tuple of its adjacent pair."""
        with SpillingQueue(self.space) as stack:
            for block_index, tuples in enumerate(self._regrouped(blocks)):
                tuples = tuples[::-1]
                lcps = np.append(_UNKNOWN_PREFIX, tuples[:-1] & _UNKNOWN_PREFIX)
                stack.push(-block_index, _pack_tuples(tuples >> _PREFIX_BITS, lcps))
            while stack:
                yield stack.pop(inf)

    def _regrouped(self, blocks: Blocks) -> Blocks:
        buffer, count = [], 0
        for block in blocks:
            buffer.append(block)
            count += len(block)
            if count >= self.space.block:
                yield np.concatenate(buffer)
                buffer, count = [], 0
        if count:
            yield np.concatenate(buffer)

    def _induced(self, ascending_lms: Blocks, with_lcp: bool) -> Blocks:
        ascending = self._sweep(ascending_lms, 1, with_lcp)
        l_suffixes = (
            tuples[self.slots[tuples >> _PREFIX_BITS] & 1 == 0] for tuples in ascending
        )
        return self._sweep(self._reversed(l_suffixes), -1, with_lcp)

    def _named_stars(self) -> tuple[np.ndarray, np.ndarray, bool]:
        """Assign lexicographic names to the LMS substrings.

        Return the reduced text, its splitters, and whether all names are unique.
        """
        lms, workspace = self.stars, self.space
        dtype = np.int32 if len(self.slots) < 2**30 else np.int64
        # LMS positions are never adjacent, so position // 2 is a unique index. Each entry holds
        # the substring's length until it is overwritten with the name.
        table = workspace.zeros(len(self.slots) // 2 + 1, dtype)
        for chunk in workspace.slices(len(lms) - 1):
            table[lms[chunk] >> 1] = np.diff(lms[chunk.start : chunk.stop + 1]) + 1
        seeds = (_pack_tuples(lms[chunk]) for chunk in workspace.slices(len(lms)))
        descending = (tuples >> _PREFIX_BITS for tuples in self._induced(seeds, False))
        descending_lms = (
            pos[self.slots[pos] & 1 > self.slots[pos - 1] & 1] for pos in descending
        )
        rank, n_distinct, splitters = len(lms), 0, []
        prev_position = 0
        prev_length = -1
        prev_name = rank
        for positions in self._regrouped(descending_lms):
            lengths = table[positions >> 1]
            is_duplicate = lengths == np.append(prev_length, lengths[:-1])
            candidates = np.flatnonzero(is_duplicate)
            pairs = (
                np.append(prev_position, positions)[candidates],
                positions[candidates],
            )
            is_duplicate[candidates] = (
                self._common_prefixes(*pairs, lengths[candidates])
                == lengths[candidates]
            )
            ranks = rank - 1 - np.arange(len(positions))
            names = np.minimum.accumulate(np.where(is_duplicate, prev_name, ranks))
            table[positions >> 1] = names
            splitters.append(
                names[ranks[0] % workspace.block :: workspace.block].copy()
            )
            n_distinct += len(is_duplicate) - np.count_nonzero(is_duplicate)
            prev_position = positions[-1]
            prev_length = lengths[-1]
            prev_name = names[-1]
            rank = ranks[-1]
        names = workspace.joined(
            table[lms[chunk] >> 1] for chunk in workspace.slices(len(lms))
        )
        return names, np.concatenate(splitters), n_distinct == len(lms)

    def _falling_stars(self) -> Blocks:
        names, splitters, all_unique = self._named_stars()
        if all_unique:
            order = self.space.zeros(len(names), np.int64)
            chunks = self.space.slices(len(names))
            for chunk in chunks:
                order[-1 - names[chunk]] = np.arange(chunk.start, chunk.stop)
            reduced = (_pack_tuples(order[chunk], 0) for chunk in chunks)
        else:
            reduced = _RecursionLevel(
                names, splitters, self.limit, self.space
            ).falling()
        for tuples in self._regrouped(reduced):
            # Equal names imply equal substrings, so start comparing at the first differing name.
            lms_indices = tuples >> _PREFIX_BITS
            positions = self.stars[lms_indices]
            known_lcps = (
                self.stars[lms_indices + (tuples & _UNKNOWN_PREFIX)] - positions
            )[1:]
            pairs = positions[:-1] + known_lcps, positions[1:] + known_lcps
            lcps = known_lcps + self._common_prefixes(*pairs, self.limit - known_lcps)
            yield _pack_tuples(positions, np.append(_UNKNOWN_PREFIX, lcps))

    def falling(self) -> Blocks:
        """Return blocks of all suffixes in descending order."""
        return self._regrouped(
            self._induced(self._reversed(self._falling_stars()), True)
        )


def sorted_suffixes(
    symbols: np.ndarray, alphabet_size: int, limit: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of suffix positions and their LCPs, in descending suffix order.

    Each LCP is relative to the previous suffix and capped at ``limit``. ``symbols`` holds signed
    integers below a small ``alphabet_size`` and is overwritten in place. It must have at least two
    elements and end with a sentinel 0 that occurs nowhere else.
    """
    if not 0 < limit <= MAX_PREFIX:
        raise ValueError(
            f"common prefixes are counted up to between 1 and {MAX_PREFIX}"
        )
    for tuples in _RecursionLevel(
        symbols, np.arange(alphabet_size), limit, workspace
    ).falling():
        yield tuples >> _PREFIX_BITS, tuples & _UNKNOWN_PREFIX
