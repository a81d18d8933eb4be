"""Exact substring deduplication of a corpus using sharded suffix arrays.

A window is a substring of the minimum length, and its anchor (minimizer) is its smallest k-gram
hash. Equal windows have equal anchors, so sharding by anchor puts all copies of a window in the
same suffix array.

1. Texts are split into pieces, each covering consecutive windows with the same anchor.
2. A piece with a unique anchor cannot repeat and is never shuffled. Identical pieces are
   deduplicated and shuffled once.
3. Within a shard, anchors of longer k-grams filter out pieces that match neither another piece nor
   themselves. The rest are sorted by ``induced_sort``. A window repeats if its suffix has a long
   enough common prefix with a neighbour in the suffix array, or if its piece has duplicates.
4. Pieces of a hot anchor, one too frequent for a single shard, are split again with longer k-grams
   and finally with whole windows, which spreads them across many shards.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from hashlib import blake2b
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    octet_length,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.induced_sort import sorted_suffixes
from tillwatch.llm.spill import Workspace
from tillwatch.llm.texts import (
    GOLDEN_GAMMA,
    iter_text_chunks,
    sliding_uint64_view,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64_finalize,
    sliding_minimum,
    text_bytes,
    text_key,
    get_column_type,
)
from tillwatch.operators.lookup import MIN_ROWS_PER_SALT, Lookup, skew_join
from tillwatch.session import checkpoint, get_shared_dir

MIN_HOT_BYTES = 2**17
_HASH_BATCH_SIZE = 2**15
# Shard alphabet: the end-of-shard sentinel, the piece separator, then the byte values.
_END, _SEPARATOR, _FIRST_BYTE = range(3)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for substring deduplication.

    ``min_bytes`` is the minimum repeat length. The other settings affect only performance.

    Each task sorts shards of about ``shard_bytes`` sequentially. The ``workspace`` bounds its memory
    use regardless of shard size. It spills to the cluster's shared directory if that is mounted;
    otherwise spilling requires an explicit folder.
    """

    min_bytes: int = 400
    shard_bytes: int = 2**22
    workspace: Workspace = Workspace()


def _gram_hashes(data: bytes, gram_size: int) -> np.ndarray:
    covered = min(gram_size, 8)
    packed = sliding_uint64_view(data + bytes(8 - covered))
    hashes = splitmix64_finalize(
        (packed & np.uint64(2 ** (8 * covered) - 1)) + GOLDEN_GAMMA
    )
    while covered < gram_size:
        step = min(covered, gram_size - covered)
        hashes = (
            hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * covered)) + hashes[step:]
        )
        covered += step
    return hashes


def _is_duplicated(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    reference = np.sort(reference)
    return (
        np.searchsorted(reference, values, "right") - np.searchsorted(reference, values)
        > 1
    )


def _iter_anchor_runs(data: bytes, bounds: np.ndarray, width: int, gram_size: int):
    """Find runs of up to ``width`` windows sharing an anchor in the texts delimited by ``bounds``.

    Yields arrays of run starts, ends, anchors, and flags marking anchors that recur nearby.
    """
    split_points = np.sort(np.concatenate([bounds, bounds - width + 1]))
    for base in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        hashes = _gram_hashes(
            data[base : base + _HASH_BATCH_SIZE + width - 1], gram_size
        )
        anchors = sliding_minimum(hashes, width - gram_size + 1)
        is_run_start = run_starts(anchors)
        is_run_start[
            split_points[
                slice(*np.searchsorted(split_points, [base, base + len(anchors)]))
            ]
            - base
        ] = True
        starts = np.flatnonzero(is_run_start)
        n_parts = -(-np.diff(starts, append=len(anchors)) // width)
        starts = np.repeat(starts, n_parts) + width * concat_ranges(0, n_parts)
        ends = base + np.append(starts[1:], len(anchors)) + width - 1
        in_bounds = ends <= bounds[np.searchsorted(bounds, base + starts, "right")]
        run_anchors = anchors[starts[in_bounds]]
        is_duplicate = _is_duplicated(
            run_anchors, hashes[hashes <= run_anchors.max(initial=0)]
        )
        yield base + starts[in_bounds], ends[in_bounds], run_anchors.view(
            np.int64
        ), is_duplicate


def _split_into_pieces(
    texts: DataFrame, width: int, gram_size: int, with_digests: bool
) -> DataFrame:
    """Return each piece's location and ``anchor``; ``twice`` flags anchors repeated in a batch."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            runs, digests, row_offset = [], [], 0
            for _, chunk in iter_text_chunks([batch]):
                data, bounds = b"".join(chunk), lengths_to_offsets(
                    [len(text) for text in chunk]
                )
                for starts, ends, anchors, is_duplicate in _iter_anchor_runs(
                    data, bounds, width, gram_size
                ):
                    row = np.searchsorted(bounds, starts, "right") - 1
                    runs.append(
                        (
                            row_offset + row,
                            starts - bounds[row],
                            ends - starts,
                            anchors,
                            is_duplicate,
                        )
                    )
                    if with_digests:
                        spans = map(slice, starts.tolist(), ends.tolist())
                        digests += [
                            blake2b(data[span], digest_size=16).digest()
                            for span in spans
                        ]
                row_offset += len(chunk)
            if runs:
                rows, starts, lengths, anchors, is_duplicate = map(
                    np.concatenate, zip(*runs)
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "start": starts.astype(np.int32),
                        "length": lengths.astype(np.int32),
                        "anchor": anchors,
                        "twice": is_duplicate | _is_duplicated(anchors, anchors),
                        "digest": pa.array(digests or [None] * len(rows), pa.binary()),
                    }
                )

    location_schema = f"key {get_column_type(texts, 'key')}, start int, length int"
    return texts.mapInArrow(
        split_batches, f"{location_schema}, anchor long, twice boolean, digest binary"
    )


def _pieces_with_shared_anchors(
    texts: DataFrame, width: int, gram_size: int
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once.

    Splitting twice, the first time only to count anchors, is cheaper than persisting every piece.
    """
    shared_anchors = (
        _split_into_pieces(texts, width, gram_size, with_digests=False)
        .groupBy(col("anchor").alias("asked"))
        .agg(((count("*") > 1) | bool_or("twice")).alias("shared"))
        .filter("shared")
    )
    # Avoid skew: known duplicates get a random join key, so a hot anchor joins at most once per batch.
    join_key = when(col("twice"), xxhash64("key", "start")).otherwise(col("anchor"))
    pieces = _split_into_pieces(texts, width, gram_size, with_digests=True).withColumn(
        "asked", join_key
    )
    matched = pieces.join(shared_anchors, "asked", "left").filter("twice OR shared")
    return matched.select("digest", "key", "start", "length", "anchor")


def _long_gram_length(width: int) -> int:
    return width - width // 12


def _filter_match_candidates(batches: Batches, width: int) -> Batches:
    """Filter pieces sorted by anchor to those with a window that could match another in the input.

    Equal windows have the same anchor for any k-gram length. A chunk's first and last anchors may
    continue in another chunk, so their pieces are always kept.
    """
    for batch, pieces in iter_text_chunks(batches):
        anchors = batch["anchor"].to_numpy()
        bounds = lengths_to_offsets(batch["length"].to_numpy())
        runs = _iter_anchor_runs(
            b"".join(pieces), bounds, width, _long_gram_length(width)
        )
        starts, _, long_anchors, is_duplicate = map(np.concatenate, zip(*runs))
        candidate_starts = starts[
            is_duplicate | _is_duplicated(long_anchors, long_anchors)
        ]
        keep_mask = (anchors == anchors[0]) | (anchors == anchors[-1])
        keep_mask[np.searchsorted(bounds, candidate_starts, "right") - 1] = True
        yield batch.filter(pa.array(keep_mask))


def _split_into_shards(
    batches: Batches, shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard id, slice) for pieces sorted by anchor, keeping each anchor in one shard."""
    offset, shard, last_anchor = 0, 0, None
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        offsets = offset + lengths_to_offsets(batch["length"].to_numpy())
        is_run_start = run_starts(anchors)
        is_run_start[0] = anchors[0] != last_anchor
        shards = np.maximum.accumulate(
            np.where(is_run_start, offsets[:-1] // shard_bytes, shard)
        )
        for start, end in pairwise([*np.flatnonzero(run_starts(shards)), len(batch)]):
            yield shards[start], batch.slice(start, end - start)
        offset = offsets[-1]
        shard = shards[-1]
        last_anchor = anchors[-1]


def _find_repeats_in_shard(
    shard: Iterable[pa.RecordBatch], width: int, workspace: Workspace
) -> Batches:
    """Yield ``digest``, ``start`` and ``end`` of repeated ranges in pieces without duplicates."""
    piece_metadata = []

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch, pieces in iter_text_chunks(shard):
            lengths = batch["length"].to_numpy()
            piece_metadata.append(
                batch.select(["digest", "length", "copied"]).take(np.arange(len(batch)))
            )
            values = (
                np.frombuffer(b"".join(pieces), np.uint8).astype(np.int16) + _FIRST_BYTE
            )
            yield np.insert(values, np.cumsum(lengths), _SEPARATOR)
        yield np.array([_END], dtype=np.int16)

    text = workspace.joined(iter_symbols())
    repeated = workspace.zeros(len(text), bool)
    previous = 0
    for positions, lcp_lengths in sorted_suffixes(
        text, _FIRST_BYTE + 256, width, workspace
    ):
        matches = np.flatnonzero(lcp_lengths >= width)
        repeated[positions[matches]] = repeated[
            np.append(previous, positions)[matches]
        ] = True
        previous = positions[-1]

    base = 0
    for batch in piece_metadata:
        lengths, is_duplicate = batch["length"].to_numpy(), batch["copied"].to_numpy(
            zero_copy_only=False
        )
        bounds = lengths_to_offsets(lengths + 1)
        # Exclude matches that start too close to the end of a piece, as they cross a separator.
        mask_lengths = np.column_stack(
            [lengths - width + 1, np.full(len(batch), width)]
        ).ravel()
        is_window = np.repeat(np.tile([True, False], len(batch)), mask_lengths)
        repeat_mask = (
            repeated[base : base + bounds[-1]]
            & ~np.repeat(is_duplicate, lengths + 1)
            & is_window
        )
        starts, ends = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False)).reshape(-1, 2).T
        )
        piece_idx = np.searchsorted(bounds, starts, "right") - 1
        spans = {
            "start": starts - bounds[piece_idx],
            "end": ends - bounds[piece_idx] + width - 1,
        }
        yield pa.record_batch({"digest": batch["digest"].take(piece_idx), **spans})
        base += bounds[-1]


def _find_repeats_by_sorting(pieces: DataFrame, settings: RepeatSettings) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        candidates = _filter_match_candidates(batches, settings.min_bytes)
        for _, shard in groupby(
            _split_into_shards(candidates, settings.shard_bytes), itemgetter(0)
        ):
            slices = map(itemgetter(1), shard)
            yield from _find_repeats_in_shard(
                slices, settings.min_bytes, settings.workspace
            )

    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = pieces.repartition(n_partitions, "anchor").sortWithinPartitions(
        "anchor"
    )
    return partitioned.mapInArrow(
        search_partition, "digest binary, start long, end long"
    )


def _duplicate_piece_ranges(pieces: DataFrame) -> DataFrame:
    return pieces.filter("copied").selectExpr("digest", "0 AS start", "length AS end")


def _find_hot_anchors(distinct_pieces: DataFrame, shard_bytes: int) -> Lookup:
    """Find anchors whose total piece size exceeds the shard size or the average partition size."""
    n_partitions = int(
        distinct_pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    [total_bytes] = distinct_pieces.selectExpr("coalesce(sum(length), 0)").first()
    max_bytes = min(max(total_bytes // n_partitions, MIN_HOT_BYTES), shard_bytes)
    anchor_sizes = distinct_pieces.groupBy("anchor").agg(F.sum("length").alias("load"))
    return Lookup(
        anchor_sizes.filter(col("load") > max_bytes).select("anchor"), ["anchor"]
    )


def _find_repeated_ranges(
    texts: DataFrame,
    gram_sizes: Sequence[int],
    settings: RepeatSettings,
    has_hot_keys: bool = False,
) -> DataFrame:
    """Return rows of ``key``, ``start`` and ``end`` that together cover all repeated windows."""
    gram_size, *larger_gram_sizes = gram_sizes
    occurrences = checkpoint(
        _pieces_with_shared_anchors(texts, settings.min_bytes, gram_size)
    )
    first = F.min(struct("key", "start", "length", "anchor")).alias("first")
    distinct_pieces = occurrences.groupBy("digest").agg(
        first, (count("*") > 1).alias("copied")
    )
    distinct_pieces = checkpoint(distinct_pieces.select("digest", "copied", "first.*"))
    piece_cols = ["digest", "copied", "anchor", "length"]
    pieces_by_key = distinct_pieces.groupBy("key").agg(
        collect_list(struct("start", *piece_cols)).alias("pieces")
    )
    pieces = (
        (texts.dropDuplicates(["key"]) if has_hot_keys else texts)
        .join(pieces_by_key, "key")
        .select("text", inline("pieces"))
        .selectExpr(*piece_cols, "substring(text, start + 1, length) AS text")
    )
    if (
        larger_gram_sizes
        and (
            hot_anchors := _find_hot_anchors(distinct_pieces, settings.shard_bytes)
        ).size
    ):
        pieces = checkpoint(pieces)
        hot_pieces = hot_anchors.attach(pieces, "left_semi")
        hot_ranges = _find_repeated_ranges(
            hot_pieces.selectExpr("digest AS key", "text"), larger_gram_sizes, settings
        )
        hot_spans = merge_spans(hot_ranges.union(_duplicate_piece_ranges(hot_pieces)))
        ranges = (
            _find_repeats_by_sorting(hot_anchors.attach(pieces, "left_anti"), settings)
            .union(
                _duplicate_piece_ranges(
                    hot_anchors.attach(distinct_pieces, "left_anti")
                )
            )
            .union(hot_spans.select("key", inline("spans")))
        )
    else:
        ranges = _find_repeats_by_sorting(pieces, settings).union(
            _duplicate_piece_ranges(distinct_pieces)
        )
    locations = occurrences.selectExpr("digest", "key", "start AS offset")
    return skew_join(
        locations, ranges, ["digest"], spread_by=struct("key", "offset")
    ).selectExpr("key", "offset + start AS start", "offset + end AS end")


def _mounted_shared_folder(spark: SparkSession) -> str | None:
    get_shared_dir(spark)
    checkpoint_uri = urlparse(spark.sparkContext.getCheckpointDir())
    return checkpoint_uri.path if checkpoint_uri.scheme == "file" else None


def _remove_spans(data: Column, spans: Column) -> Column:
    def get_text_before(span: Column, index: Column) -> Column:
        prev_end = coalesce(get(spans, index - 1).end, lit(0)).cast("int")
        return substr(data, prev_end + 1, span.start.cast("int") - prev_end).cast(
            "string"
        )

    end = octet_length(data).cast("long")
    spans_with_sentinel = array_append(
        spans, struct(end.alias("start"), end.alias("end"))
    )
    return array_join(transform(spans_with_sentinel, get_text_before), "").cast(
        "binary"
    )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are read in full as UTF-8. All occurrences are removed, within or across documents,
    including overlapping ones; matches never cross a document boundary. Returns ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans (zero-based, end-exclusive) and the ``kept`` bytes,
    which are binary because a span may end inside a multi-byte character.

    Each input row produces one output row, even if its id is null. Duplicate rows count as repeats
    of each other. A null text is treated as empty, and texts shorter than ``min_bytes`` are
    unchanged. Other columns are ignored.
    """
    if settings.workspace.folder is None:
        folder = _mounted_shared_folder(docs.sparkSession)
        settings = replace(
            settings, workspace=replace(settings.workspace, folder=folder)
        )
    width = settings.min_bytes
    gram_sizes = sorted({width // 6 + 1, _long_gram_length(width), width})
    texts = docs.select(text_key(), text_bytes())
    # Unless ``doc_id`` is skewed, both joins on the texts reuse one unsalted shuffle.
    has_hot_keys = (
        not docs.groupBy("doc_id")
        .count()
        .filter(col("count") > MIN_ROWS_PER_SALT)
        .isEmpty()
    )
    spans = merge_spans(
        _find_repeated_ranges(texts, gram_sizes, settings, has_hot_keys)
    )
    return (
        (
            skew_join(texts, spans, ["key"], "left")
            if has_hot_keys
            else texts.join(spans, "key", "left")
        )
        .withColumn("removed", coalesce("spans", array()))
        .select(
            "key.doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            "removed",
            _remove_spans(col("text"), col("removed")).alias("kept"),
        )
    )
