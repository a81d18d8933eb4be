"""Per-merchant feature standardization, so that merchants of any size can share models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from tillwatch.functions.numbers import EPSILON
from tillwatch.operators.lookup import Lookup
from tillwatch.vocabulary import SERIES_KEY


def feature_moments(
    df: DataFrame, keys: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Compute ``samples``, ``mean`` and population ``deviation`` per key and feature ``position``.

    Features are aggregated in long format. In wide format they would need more aggregation
    buffers than Spark's code generation supports.
    """
    return (
        df.selectExpr(
            *keys, f"posexplode(array({', '.join(feature_cols)})) AS (position, value)"
        )
        .groupBy(*keys, "position")
        .agg(
            count("*").alias("samples"),
            expr("IF(min(value) = max(value), min(value), avg(value)) AS mean"),
            expr("IF(min(value) = max(value), 0D, stddev_pop(value)) AS deviation"),
        )
    )


def _pivot_to_scaling_lookup(moments: DataFrame, feature_cols: Sequence[str]) -> Lookup:
    # The collected list is bounded: one element per feature.
    sorted_stats = expr("sort_array(collect_list(struct(position, mean, deviation)))")
    columns = [
        f"get(figures, {position}).{stat} AS {stat}_{name}"
        for position, name in enumerate(feature_cols)
        for stat in ("mean", "deviation")
    ]
    scaling_df = (
        moments.groupBy(*SERIES_KEY)
        .agg(F.max("samples").alias("samples"), sorted_stats.alias("figures"))
        .selectExpr(*SERIES_KEY, "samples", *columns)
    )
    return Lookup(scaling_df, SERIES_KEY, training_rows=F.sum("samples"))


def fit_scaling(df: DataFrame, feature_cols: Sequence[str]) -> Lookup:
    """Compute per-merchant ``samples`` and each feature's ``mean_`` and population ``deviation_``."""
    return _pivot_to_scaling_lookup(
        feature_moments(df, SERIES_KEY, feature_cols), feature_cols
    )


def pooled_moments(
    partial_moments: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge finer-grained ``feature_moments`` per key, also computing any ``extra_aggs``.

    Deviations are measured from the pooled mean to avoid losing precision on large counts.
    """
    window = Window.partitionBy(*keys, "position")
    min_mean = F.min("mean").over(window)
    max_mean = F.max("mean").over(window)
    weighted_mean = F.sum(expr("mean * samples")).over(window) / F.sum("samples").over(
        window
    )
    sum_of_squares = "sum(samples * (pow(deviation, 2) + pow(mean - centre, 2)))"
    return (
        partial_moments.repartition(*keys)
        .withColumn(
            "centre", when(min_mean == max_mean, min_mean).otherwise(weighted_mean)
        )
        .groupBy(*keys, "position")
        .agg(
            F.sum("samples").alias("samples"),
            F.max("centre").alias("mean"),
            expr(f"sqrt({sum_of_squares} / sum(samples)) AS deviation"),
            *extra_aggs,
        )
    )


def pooled_scaling(partial_moments: DataFrame, feature_cols: Sequence[str]) -> Lookup:
    """Build the ``fit_scaling`` lookup from daily or monthly moments instead of raw rows."""
    return _pivot_to_scaling_lookup(
        pooled_moments(partial_moments, SERIES_KEY), feature_cols
    )


def training_rows(scaling: Lookup) -> int:
    """Return the training row count of a newly fitted scaling lookup."""
    return scaling.figures["training_rows"] or 0


def standardize_features(
    feature_cols: Sequence[str], out_of_sample: bool = False
) -> Column:
    """Build the standardized feature array for rows already joined to their scaling parameters.

    A feature that was constant in training becomes 0. With ``out_of_sample`` it is centred
    without being scaled, so that a later change is still detectable.
    """

    def standardize_sql(name: str) -> str:
        centred = f"{name} - mean_{name}"
        if_constant = centred if out_of_sample else "0D"
        return f"IF(deviation_{name} < {EPSILON}, {if_constant}, ({centred}) / deviation_{name})"

    return expr(f"array({', '.join(map(standardize_sql, feature_cols))})")
