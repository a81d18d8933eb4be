"""Handing texts to tasks as bytes, and cutting them into hashed words there."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

CHUNK_BYTES = 2**18
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)

# For each byte value, whether it belongs to a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
NOT_PUNCTUATION = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))


def text_bytes() -> Column:
    """The column ``text`` as UTF-8 bytes; null is empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def text_key() -> Column:
    """A ``key`` for a document that still joins where ``doc_id`` is null or reused."""
    return struct("doc_id", xxhash64("text").alias("version")).alias("key")


def merge_spans(found: DataFrame) -> DataFrame:
    """Each ``key``'s rows of ``start`` and exclusive ``end`` as an array of maximal ``spans``.

    Equal rows collapse before the shuffle, so a key brings at most what one text can hold.
    """
    ordered = Window.partitionBy("key").orderBy("start", "end")
    reach = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opening = when(reach.isNull() | (col("start") > reach), col("start"))
    return (
        found.select("key", "start", "end")
        .distinct()
        .withColumn("opening", opening)
        .withColumn("start", F.max("opening").over(ordered))
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_length(spans: str) -> Column:
    """How many positions an array of separate spans covers."""
    return aggregate(
        spans, lit(0).cast("long"), lambda n, span: n + span.end - span.start
    )


def get_column_type(rows: DataFrame, column: str) -> str:
    """A column's type, as it is written in a schema."""
    return rows.schema[column].dataType.simpleString()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Runs of whole rows with their ``text``, small enough to be worked on in the CPU's cache."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        chunk_of = np.cumsum([len(text) + 1 for text in texts]) // CHUNK_BYTES
        firsts = np.flatnonzero(run_starts(chunk_of)).tolist()
        for first, end in pairwise([*firsts, len(texts)]):
            yield batch.slice(first, end - first), texts[first:end]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(lengths: Sequence[int] | np.ndarray, values) -> pa.ListArray:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a one-to-one mixing of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view of the eight bytes from each position, as one number."""
    return np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=1)


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    grams = np.full(count, width, dtype=np.uint64)
    for offset in range(width):
        grams *= GOLDEN_GAMMA
        grams += hashes[offset : offset + count]
    return splitmix64_finalize(grams)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in each run of ``width``."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class Words:
    """The words of several texts, in one sequence, with A-Z in lower case.

    Text ``i`` has ``counts[i]`` words, of which the first is word number ``firsts[i]``.
    """

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes = NOT_SPACE):
        self.original = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = self.original.lower()
        inside = np.frombuffer(self.data.translate(word_bytes), dtype=bool)
        self._edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts = self._edges[0::2]
        self.lengths = self._edges[1::2] - self.starts
        bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        loads = sliding_uint64_view(self.data)

        def hashed(starts, left):
            kept = loads[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            return splitmix64_finalize(kept + left.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hashed(self.starts, self.lengths)
        long = np.flatnonzero(self.lengths > 8)
        parts = (self.lengths[long] - 1) // 8
        word = np.repeat(long, parts)
        skipped = 8 * concat_ranges(1, parts)
        tails = splitmix64_finalize(
            hashed(self.starts[word] + skipped, self.lengths[word] - skipped)
        )
        hashes[long] += np.add.reduceat(tails, lengths_to_offsets(parts)[:-1])
        return hashes

    def spelled(self, numbers: np.ndarray) -> pa.Array:
        """The bytes of the words with these numbers."""
        offsets = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_gaps.take(2 * numbers).cast(pa.binary())
