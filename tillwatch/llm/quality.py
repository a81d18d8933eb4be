"""Document quality scoring: the expected fraction of a text that is in good lines.

A conditional random field gives each line a probability of being good, and the score is the
length-weighted average of these. Features are derived from the text alone.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, size, xxhash64

from tillwatch.llm.chain_field import ChainField, ChainBatch
from tillwatch.llm.line_features import (
    FEATURE_COUNT,
    LineFeatures,
    extract_line_features,
)
from tillwatch.llm.texts import iter_text_chunks, list_array, text_bytes
from tillwatch.session import checkpoint

MIN_SCORE = 0.3


def _extract_line_features(batches):
    for batch, texts in iter_text_chunks(batches):
        lines = extract_line_features(texts)
        features = list_array(lines.counts * FEATURE_COUNT, lines.features.ravel())
        batch = batch.drop_columns("text").append_column("features", features)
        yield batch.append_column("lengths", list_array(lines.counts, lines.lengths))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 300_000,
) -> ChainField:
    """Train on the ``docs`` that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Samples the first ``max_documents`` ordered by id hash, skipping any that would push the total
    above ``max_lines``. Executors extract features from the full texts, and only the features are
    collected. Null ids, null labels and blank texts are ignored, and an id with conflicting labels
    is treated as bad. With no training examples, plain prose scores about 0.5.
    """
    sample = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = checkpoint(
        texts.select(xxhash64("doc_id", "text").alias("draw"), "good", text_bytes())
        .mapInArrow(
            _extract_line_features,
            "draw long, good boolean, features array<float>, lengths array<long>",
        )
        .filter(size("lengths") > 0)
        .dropDuplicates(["draw"])
    )
    line_counts = (
        examples.select("draw", size("lengths")).orderBy("draw").limit(max_documents)
    )
    sample_keys, remaining_lines = [], max_lines
    for key, line_count in line_counts.collect():
        if line_count <= remaining_lines:
            sample_keys.append(key)
            remaining_lines -= line_count
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sample_keys, pa.int64())})
    )
    table = examples.join(broadcast(keys_df), "draw").toArrow().sort_by("draw")
    features, lengths = (
        table[name].combine_chunks() for name in ("features", "lengths")
    )
    lines = LineFeatures(
        features.flatten().to_numpy().reshape(-1, FEATURE_COUNT),
        lengths.flatten().to_numpy(),
        lengths.value_lengths().to_numpy(),
    )
    return ChainField.fit(lines, table["good"].to_numpy())


def _predict_quality(model: ChainField):
    @arrow_udf("score double, line_scores array<float>")
    def predict(text: pa.Array) -> pa.Array:
        results = []
        for _, texts in iter_text_chunks([pa.record_batch({"text": text})]):
            chains = ChainBatch(extract_line_features(texts))
            line_scores = model.marginals(chains)
            scores = np.minimum(chains.per_text(chains.shares * line_scores), 1)
            columns = [
                scores,
                list_array(chains.counts, line_scores.astype(np.float32)),
            ]
            results.append(
                pa.StructArray.from_arrays(columns, ["score", "line_scores"])
            )
        return pa.concat_arrays(results)

    return predict(text_bytes())


def score_quality(docs: DataFrame, model: ChainField) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``line_scores`` for the non-blank lines.

    Reads full texts and does not shuffle. Returns one row per input row, and identical texts get
    identical scores. Null or blank text has no good lines and scores 0. Other columns are
    preserved, but existing ``score`` and ``line_scores`` columns are overwritten.
    """
    prediction = _predict_quality(model)
    return docs.withColumns(
        {name: prediction[name] for name in ("score", "line_scores")}
    )


def drop_low_quality(
    docs: DataFrame, model: ChainField, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter ``docs`` to the rows whose ``score_quality`` score is at least ``min_score``."""
    return docs.filter(_predict_quality(model)["score"] >= min_score)
