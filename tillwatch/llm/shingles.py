"""Word shingle sets and the pigeonhole signatures of Deng, Li, Wen and Feng (2015).

Shingles are hashed into segments, partitioning each set into subsets. Two sets that differ in at
most ``slack`` shingles cannot differ by ``v[i]`` or more in every segment ``i`` if the allocation
vector ``v`` sums to more than ``slack``. A set therefore finds all its matches by probing for equal
subsets where ``v`` is 1, and for subsets within one deletion where it is 2. Each set can choose the
``v`` with the lowest probe cost.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm.texts import (
    GOLDEN_GAMMA,
    Words,
    gram_hashes,
    concat_ranges,
    run_starts,
)


def _build_shingle_sets(
    words: Words, tokens: np.ndarray, width: int, encode_ngrams: Callable
) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles, zero-padding short texts to one shingle."""
    starts = words.firsts + (width - 1) * np.arange(len(words.firsts))
    padded = np.zeros(len(tokens) + (width - 1) * len(starts), dtype=tokens.dtype)
    padded[concat_ranges(starts, words.counts)] = tokens
    shingles = encode_ngrams(padded, width)
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [values[run_starts(values)] for values in sorted_shingles]


def hashed_shingles(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return shingle sets as 64-bit hashes that are stable across tasks."""
    words = Words(texts)
    return _build_shingle_sets(words, words.hashes(), width, gram_hashes)


def _dictionary_encode(values) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _ngram_ids(tokens: np.ndarray, width: int) -> np.ndarray:
    count = len(tokens) - width + 1
    ngrams = tokens[:count]
    for offset in range(1, width):
        ngrams = _dictionary_encode(
            pa.array(ngrams * (len(tokens) + 1) + tokens[offset : offset + count])
        )
    return ngrams


def exact_shingles(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return shingle sets as small collision-free ids, comparable only within this call."""
    words = Words(texts)
    tokens = _dictionary_encode(words.spelled(np.arange(len(words.starts)))) + 1
    return _build_shingle_sets(words, tokens, width, _ngram_ids)


class SizeBand(NamedTuple):
    """A set's parameters for pairs whose smaller set is in the size band ending at ``top``."""

    top: int
    segments: int
    slack: int


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching texts whose Jaccard similarity is at least ``threshold``.

    Texts are compared as sets of shingles of ``shingle_words`` words.

    Deletion neighbourhoods are indexed for the first ``deletion_segments`` segments of a band. This
    covers every segment of short texts, which need the flexibility, and keeps the index small for
    long texts. That setting affects only performance, never which texts match.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction("0.8")
    deletion_segments: int = 16

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    def links(self, overlap, size, other_size):
        """Return whether sets with these sizes and overlap meet the Jaccard threshold."""
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def bands(self, size: int) -> Iterator[SizeBand]:
        """Yield the size bands of any smaller sets that could match, then the set's own band."""
        numer, denom = self.threshold.as_integer_ratio()

        def max_distance(own_size: int, other_size: int) -> int:
            return (own_size + other_size) * (denom - numer) // (denom + numer)

        top = 0
        while top < size:
            top += top // 2 + 1
            if top * denom >= size * numer:
                # Use 10% more segments than the largest set needs, so that some can be skipped.
                segments = max_distance(top, top * denom // numer) * 11 // 10 + 2
                yield SizeBand(
                    top,
                    segments,
                    max_distance(size, top if top < size else size * denom // numer),
                )

    def signatures(
        self, shingles: np.ndarray, band: SizeBand
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures (subset hashes, then one-deletion hashes) and their segment ids."""
        segment_ids = np.arange(band.segments + 1, dtype=np.uint64)
        shingle_segments = (shingles >> 32) * band.segments >> 32
        bounds = np.searchsorted(shingle_segments, segment_ids)
        prefix_sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
        np.cumsum(shingles, out=prefix_sums[1:])
        subsets = (
            prefix_sums[bounds[1:]]
            - prefix_sums[bounds[:-1]]
            + (segment_ids[:-1] + (band.top << 32)) * GOLDEN_GAMMA
        )
        deletion_segment_ids = shingle_segments[
            : bounds[min(self.deletion_segments, band.segments)]
        ]
        signatures = np.concatenate(
            [
                subsets,
                subsets[deletion_segment_ids] - shingles[: len(deletion_segment_ids)],
            ]
        )
        return signatures.view(np.int64), np.concatenate(
            [segment_ids[:-1], deletion_segment_ids]
        ).astype(np.int32)

    def allocate(
        self, band: SizeBand, exact_cost: np.ndarray, deletion_cost: np.ndarray
    ) -> np.ndarray:
        """Build ``v`` greedily, taking the cheapest increments until its sum exceeds the slack."""
        second_step_costs = (exact_cost + deletion_cost)[: self.deletion_segments]
        steps = np.argsort(
            np.concatenate([exact_cost, second_step_costs]), kind="stable"
        )
        return np.bincount(
            steps[: band.slack + 1] % band.segments, minlength=band.segments
        )
