"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in the memory of one task. This module
counts values in narrow histogram bands and sorts only the bands that contain a target rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

BANDS_PER_UNIT = 65_536

# Spark's quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def value_band(value_col: str) -> str:
    """Return SQL for a monotonic band index: linear near 0, logarithmic at large magnitudes."""
    return f"floor(signum({value_col}) * log1p(abs({value_col})) * {BANDS_PER_UNIT})"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight: str = "1",
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group, with a quantile column for each name in ``probabilities``.

    Each row counts as ``weight`` equal values. Null values are skipped; keys must not be null.
    Quantiles are linearly interpolated, or use the nearest rank if ``interpolate`` is false.
    """
    rank_template = "{}D * (_total - 1)" if interpolate else "rint({}D * (_total - 1))"
    ranks = {
        name: rank_template.format(probability)
        for name, probability in probabilities.items()
    }
    band_filters = (
        f"{rank} > _below - 1 AND {rank} < _below + _size" for rank in ranks.values()
    )

    def contains_rank(rank: str) -> str:
        return f"{rank} BETWEEN _below AND _below + _size - 1"

    def count_preceding(*partition_cols: str, order_col: str) -> Column:
        return F.sum("_size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("_size")

    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, col(value_col).cast("double").alias("_value"))
        .agg(expr(f"sum({weight})").alias("_size"))
        .withColumn("_band", expr(f"coalesce({value_band('_value')}, 0)"))
    )
    target_bands = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_size").alias("_size"))
        .withColumns(
            {
                "_below": count_preceding(*keys, order_col="_band"),
                "_total": F.sum("_size").over(Window.partitionBy(*keys)),
            }
        )
        .filter(" OR ".join(band_filters))
        .drop("_size")
    )
    ranked = value_counts.join(target_bands, [*keys, "_band"]).withColumn(
        "_below", col("_below") + count_preceding(*keys, "_band", order_col="_value")
    )

    def interpolate_at(rank: str) -> Column:
        low = f"max(IF({contains_rank(f'floor({rank})')}, _value, NULL))"
        high = f"max(IF({contains_rank(f'ceil({rank})')}, _value, NULL))"
        return expr(f"{low} + ({high} - {low}) * max({rank} - floor({rank}))")

    return ranked.groupBy(*keys).agg(
        *(interpolate_at(rank).alias(name) for name, rank in ranks.items())
    )
