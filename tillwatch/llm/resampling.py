"""Importance resampling (Xie et al., 2023): sample documents that resemble a target corpus.

Word n-grams are hashed into buckets. Each bucket gets the log ratio of its smoothed frequencies in
the target and source corpora, scaled by 1000, and a document's *weight* is the mean log ratio of
its features. Adding Gumbel noise to the weights and taking the top k samples without replacement.

Each text is tokenized once. Later passes read only its buckets, and scoring never shuffles text.
Only the two fixed-size histograms are collected to the driver.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from tillwatch.llm.texts import (
    iter_text_chunks,
    lengths_to_offsets,
    text_bytes,
    text_key,
    get_column_type,
)
from tillwatch.operators.lookup import skew_join
from tillwatch.operators.ordered import with_row_numbers
from tillwatch.session import checkpoint, run_concurrently

# Word separator: any ASCII character other than a digit or a lowercase letter.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

# The pre-tokenizer uses many times its input size in memory, so long texts are split into sections.
SECTION_BYTES = 2**14


@dataclass(frozen=True)
class ResamplingSettings:
    """Feature hashing and sampling settings.

    Features are n-grams of 1 to ``run_words`` words, hashed into ``buckets`` buckets. ``share`` is
    the fraction of documents with at least ``min_words`` words to sample; the count rounds down.
    """

    run_words: int = 1
    buckets: int = 10_000
    min_words: int = 20
    share: float = 0.1
    seed: int = 2024

    def __post_init__(self) -> None:
        if (
            self.run_words < 1
            or not 1 <= self.buckets <= 2**22
            or not 0 <= self.share <= 1
        ):
            raise ValueError(
                "need run_words >= 1, 1 <= buckets <= 2**22 and 0 <= share <= 1"
            )

    @property
    def bucket_type(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1)


def _split_sections(text: bytes) -> Iterator[str]:
    """Lowercase A-Z and yield the text in sections split at word boundaries."""
    lowered, start = text.lower(), 0
    separator = re.compile(SEPARATOR.encode())
    while start < len(lowered):
        boundary = separator.search(lowered, start + SECTION_BYTES)
        end = boundary.start() if boundary else len(lowered)
        yield lowered[start:end].decode(errors="replace")
        start = end


def hash_features(
    text: bytes, splitter: Split, settings: ResamplingSettings
) -> tuple[int, np.ndarray]:
    """Return the text's word count and the hash bucket of each n-gram feature."""
    n_words, hashes = 0, [np.empty(0, np.uint32)]
    trailing_words: list[bytes] = []
    for section in _split_sections(text):
        pretokenized, encoded = PreTokenizedString(section), section.encode()
        splitter.pre_tokenize(pretokenized)
        splits = pretokenized.get_splits(
            offset_referential="original", offset_type="byte"
        )
        words = [encoded[start:end] for _, (start, end), _ in splits]
        n_words += len(words)
        hashes.append(np.fromiter(map(crc32, words), np.uint32, len(words)))
        if settings.run_words == 1:
            continue
        for width in range(2, settings.run_words + 1):
            context = trailing_words[1 - width :] + words
            ngrams = zip(*(context[offset:] for offset in range(width)))
            hashes.append(np.fromiter(map(crc32, map(b" ".join, ngrams)), np.uint32))
        trailing_words = (trailing_words + words)[1 - settings.run_words :]
    return n_words, (np.concatenate(hashes) % settings.buckets).astype(
        settings.bucket_type
    )


def _featurize_texts(texts: DataFrame, settings: ResamplingSettings) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_features`` and the packed ``buckets`` for each ``text``."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Split(Regex(f"{SEPARATOR}+"), behavior="removed")
        for batch, contents in iter_text_chunks(batches):
            features = [hash_features(text, splitter, settings) for text in contents]
            n_words, buckets = zip(*features)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_features": pa.array(map(len, buckets), pa.int64()),
                    "buckets": pa.array(map(np.ndarray.tobytes, buckets), pa.binary()),
                }
            )

    schema = f"key {get_column_type(texts, 'key')}, n_words long, n_features long, buckets binary"
    return texts.mapInArrow(featurize, schema)


def _unpack_buckets(batch: pa.RecordBatch, settings: ResamplingSettings) -> np.ndarray:
    return np.frombuffer(b"".join(batch["buckets"].to_pylist()), settings.bucket_type)


def _bucket_histogram(
    features_df: DataFrame, settings: ResamplingSettings
) -> np.ndarray:
    """Count features per bucket across all rows, pre-aggregating within each task."""

    def count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                _unpack_buckets(batch, settings), minlength=settings.buckets
            )
        nonempty = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonempty, "features": counts[nonempty]})

    partial_counts = features_df.select("buckets").mapInArrow(
        count_buckets, "bucket long, features long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    histogram = np.zeros(settings.buckets, np.int64)
    histogram[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return histogram


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return target-to-source log frequency ratios, with add-one smoothing and scaled by 1000."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    ratio = (target + 1.0) * source_total / ((source + 1.0) * target_total)
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _with_importance_weights(
    features_df: DataFrame, log_ratios: np.ndarray, settings: ResamplingSettings
) -> DataFrame:
    """Replace ``buckets`` with ``weight``, the mean of their log ratios, rounded down."""

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_features = batch["n_features"].to_numpy()
            prefix_sums = lengths_to_offsets(
                log_ratios[_unpack_buckets(batch, settings)]
            )
            weights = np.diff(
                prefix_sums[lengths_to_offsets(n_features)]
            ) // np.maximum(n_features, 1)
            yield batch.drop_columns("buckets").append_column(
                "weight", pa.array(weights)
            )

    return features_df.mapInArrow(
        compute_weights, f"{features_df.drop('buckets').schema.toDDL()}, weight long"
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return standard Gumbel noise scaled by 1000, deterministic for a given id and seed."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-1000 * log(-log(uniform)))


def _rank_documents(
    docs: DataFrame, target: DataFrame, settings: ResamplingSettings
) -> DataFrame:
    source_features = checkpoint(
        _featurize_texts(docs.select(text_key(), text_bytes()), settings)
    )
    target_features = _featurize_texts(
        target.select(lit(0).alias("key"), text_bytes()), settings
    )
    is_eligible = col("n_words") >= settings.min_words
    *histograms, n_eligible = run_concurrently(
        docs.sparkSession,
        [
            lambda: _bucket_histogram(source_features, settings),
            lambda: _bucket_histogram(target_features, settings),
            source_features.filter(is_eligible).count,
        ],
    )
    # ``copy`` breaks ties between duplicate rows, so many duplicates do not skew the sort.
    scored = checkpoint(
        _with_importance_weights(
            source_features, bucket_log_ratios(*histograms), settings
        ).select(
            "*",
            "key.*",
            (col("weight") + _gumbel_noise(col("key.doc_id"), settings.seed)).alias(
                "score"
            ),
            monotonically_increasing_id().alias("copy"),
        )
    )
    order = [desc("score"), asc_nulls_last("doc_id"), "version", "copy"]
    is_sampled = col("rank") <= int(Fraction(str(settings.share)) * n_eligible)
    return (
        with_row_numbers(scored.filter(is_eligible), "rank", order)
        .withColumn("rank", when(is_sampled, col("rank")))
        .unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
    )


def score_importance(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Score each document against the target corpus and rank the sampled ones.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``. ``rank``
    orders sampled documents by descending score, then ascending id with nulls last, and is null
    for all other documents.

    Texts are never truncated. A null text has no words and a weight of 0, and invalid UTF-8 is
    decoded as replacement characters. Duplicate rows are counted and ranked separately. An empty
    ``target`` is treated as a uniform distribution over buckets, and empty ``docs`` returns no
    rows. Only ``doc_id`` and the two ``text`` columns are read.
    """
    ranked = _rank_documents(docs, target, settings)
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``score_importance``, with their original columns.

    Rows with the same id and text are duplicates: one representative is returned once for each
    duplicate that is sampled.
    """
    sampled_keys = (
        _rank_documents(docs, target, settings).filter("rank IS NOT NULL").select("key")
    )
    deduplicated = docs.select(text_key(), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return skew_join(sampled_keys, deduplicated, ["key"]).select("row.*")
