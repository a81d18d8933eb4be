"""Detect benchmark passages in documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word window is the minimum hash of its k-grams. Adjacent windows usually share
a fingerprint, so a text has far fewer fingerprints than windows, but two texts that share a window
always share its fingerprint. Texts are joined on fingerprint, and each candidate match is expanded
into its source windows, which are then compared word for word.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    least,
    lit,
    sort_array,
    struct,
)

from tillwatch.llm.texts import (
    NOT_PUNCTUATION,
    Words,
    iter_text_chunks,
    gram_hashes,
    list_array,
    merge_spans,
    concat_ranges,
    run_starts,
    sliding_minimum,
    text_bytes,
    text_key,
    get_column_type,
)
from tillwatch.operators.lookup import Lookup, skew_join
from tillwatch.session import checkpoint

WINDOW_WORDS = 10
MAX_SIEVE_CELLS = 2**21
_BLOOM_SHIFTS = (24, 30, 36)
_SEGMENTS_SCHEMA = (
    "array<struct<fingerprint: long, start: long, span: long, words: array<string>>>"
)


def _build_bloom_filter(fingerprints: Lookup) -> np.ndarray:
    """Build a Bloom filter of at most 16 MB to prefilter the join, with no false negatives."""
    size = min(2 ** (8 * fingerprints.size).bit_length(), MAX_SIEVE_CELLS)
    mask = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))" for shift in _BLOOM_SHIFTS
    )
    cells = fingerprints.table.groupBy(expr(f"fingerprint & {size - 1}").alias("cell"))
    cell_bits = cells.agg(expr(f"bit_or({mask})").alias("bits")).toArrow()
    bloom_filter = np.zeros(size, dtype=np.int64)
    bloom_filter[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cells = bloom_filter[fingerprints & (len(bloom_filter) - 1)]
    hits = np.flatnonzero(cells != 0)
    for shift in _BLOOM_SHIFTS:
        hits = hits[cells[hits] >> (fingerprints[hits] >> shift & 63) & 1 == 1]
    return hits


def _winnow(words: Words, hashes: np.ndarray, span: int, bloom_filter: np.ndarray):
    """Return each fingerprint that passes the Bloom filter, with the segment its windows cover.

    Also returns the index of the text that contains each segment.
    """
    gram_size = span // 2 + 1
    min_hashes = sliding_minimum(
        gram_hashes(hashes, gram_size), span - gram_size + 1
    ).view(np.int64)
    run_bounds = np.append(np.flatnonzero(run_starts(min_hashes)), len(min_hashes))
    hits = _might_contain(bloom_filter, min_hashes[run_bounds[:-1]])
    windows = concat_ranges(run_bounds[hits], run_bounds[hits + 1] - run_bounds[hits])
    text_idx = np.searchsorted(words.firsts, windows, "right") - 1
    in_bounds = windows + span <= (words.firsts + words.counts)[text_idx]
    windows = windows[in_bounds]
    text_idx = text_idx[in_bounds]

    is_gap = run_starts(windows - np.arange(len(windows)))
    boundaries = np.flatnonzero(
        is_gap | run_starts(min_hashes[windows]) | run_starts(text_idx)
    )
    lengths = np.diff(boundaries, append=len(windows)) + span - 1
    starts = windows[boundaries]
    text_idx = text_idx[boundaries]
    columns = {
        "fingerprint": min_hashes[starts],
        "start": starts - words.firsts[text_idx],
        "span": np.full(len(starts), span),
        "words": list_array(
            lengths, words.spelled(concat_ranges(starts, lengths)).view(pa.string())
        ),
    }
    return pa.record_batch(columns).to_struct_array(), text_idx


def _fingerprint_texts(
    texts: DataFrame, spans: Sequence[int], bloom_filter: np.ndarray
) -> DataFrame:
    """Return ``key``, ``n_words`` and segments (``stretches``) for the given window sizes."""
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches):
            words = Words(chunk, NOT_PUNCTUATION)
            hashes = words.hashes()
            results = [
                _winnow(words, hashes, span, bloom_broadcast.value) for span in spans
            ]
            text_idx = np.concatenate([text_idx for _, text_idx in results])
            segments = pa.concat_arrays([segments for segments, _ in results])
            counts = np.bincount(text_idx, minlength=len(chunk))
            text_segments = list_array(
                counts, segments.take(np.argsort(text_idx, kind="stable"))
            )
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "n_words": words.counts,
                    "stretches": text_segments,
                }
            )

    schema = f"key {get_column_type(texts, 'key')}, n_words long, stretches {_SEGMENTS_SCHEMA}"
    return texts.mapInArrow(winnow_batches, schema)


def _expand_windows(stretches: DataFrame) -> DataFrame:
    """Explode each segment into one row per sliding window."""
    windows = stretches.withColumn(
        "step", expr("explode(sequence(0, size(words) - int(span)))")
    )
    return windows.selectExpr(
        "key",
        "fingerprint",
        "array_join(slice(words, step + 1, int(span)), ' ') AS passage",
        "start + step AS start",
        "start + step + span AS end",
    )


def _find_shared_windows(docs: DataFrame, benchmark: DataFrame, window_words: int):
    """Return all documents with word counts, their matching windows, and the benchmark windows."""
    items = benchmark.select(struct("item_id").alias("key"), text_bytes())
    match_all_filter = np.array([-1])
    item_segments = _fingerprint_texts(
        items, range(1, window_words + 1), match_all_filter
    ).select("key", "n_words", inline("stretches"))
    has_expected_span = col("span") == least("n_words", lit(window_words))
    item_windows = checkpoint(_expand_windows(item_segments.filter(has_expected_span)))
    spans = [
        span for (span,) in item_windows.selectExpr("end - start").distinct().collect()
    ]
    fingerprints = Lookup(
        item_windows.select("fingerprint").distinct(), ["fingerprint"]
    )
    passages = Lookup(item_windows.select("passage").distinct(), ["passage"])

    texts = docs.select(text_key(), text_bytes())
    scanned_df = checkpoint(
        _fingerprint_texts(
            texts, spans or [window_words], _build_bloom_filter(fingerprints)
        )
    )
    candidates = fingerprints.attach(
        scanned_df.select("key", inline("stretches")), "left_semi"
    )
    return (
        scanned_df,
        passages.attach(_expand_windows(candidates), "left_semi"),
        item_windows,
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find all runs of ``window_words`` consecutive words shared with a benchmark item.

    Words are runs of digits, ASCII letters of either case, and non-ASCII characters. Shorter items
    must match in full. Returns ``doc_id``, ``n_words``, the merged ``spans`` of matching words
    (zero-based, end-exclusive), and the sorted distinct ``item_ids`` that match. Texts are scanned
    in full but never shuffled, and the benchmark can be any size.

    Returns one row per row of ``docs``, including duplicates and rows with a null id. A null or
    empty document or item has no words and no matches. Items with a null id still match but are
    omitted from ``item_ids``, and duplicate items count once. Other columns are ignored.
    """
    scanned_df, matches, item_windows = _find_shared_windows(
        docs, benchmark, window_words
    )
    item_lookup = Lookup(
        item_windows.select("passage", "key.item_id").distinct(), ["passage"]
    )
    item_ids = (
        item_lookup.attach(matches.select("key", "passage").distinct(), "inner")
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    contaminated_df = merge_spans(matches).join(item_ids, "key")
    array_cols = [coalesce(name, array()).alias(name) for name in ("spans", "item_ids")]
    result_df = skew_join(
        scanned_df.select("key", "n_words"), contaminated_df, ["key"], "left"
    )
    return result_df.select("key.doc_id", "n_words", *array_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have no match under ``find_contamination``."""
    _, matches, _ = _find_shared_windows(docs, benchmark, window_words)
    contaminated_keys = Lookup(matches.select("key").distinct(), ["key"], skewed=False)
    keyed_docs = docs.select(text_key(), struct("*").alias("row"))
    return contaminated_keys.attach(keyed_docs, "left_anti").select("row.*")
