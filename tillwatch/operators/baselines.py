"""Baseline statistics per merchant and status.

Baselines are computed from the mean count at each exact timestamp, using 0 wherever the merchant
reported only other statuses. These implicit zeros are counted rather than materialized as rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from tillwatch.functions.numbers import sample_stddev
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.pivots import timestamp_means
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.session import checkpoint
from tillwatch.vocabulary import SCORED_STATUSES, SERIES_KEY, STATUSES

BASELINE_KEY = (*SERIES_KEY, "status")


def value_histogram(counts: DataFrame) -> DataFrame:
    """Count occurrences (``weight``) of each ``value`` per merchant and status, including zeros.

    The result is checkpointed. Counts have low cardinality, so it is far smaller than the history.
    """
    # Each timestamp has one row with a null other_status, so the null group counts the timestamps.
    status_values = {f"'{status}'": status for status in STATUSES} | {
        "other_status": "nvl(other_mean, 0D)"
    }
    structs_sql = ", ".join(
        f"({name} AS status, {mean} AS value)" for name, mean in status_values.items()
    )
    value_counts = checkpoint(
        timestamp_means(counts)
        .selectExpr(*SERIES_KEY, f"inline(array({structs_sql}))")
        .filter("value IS NOT NULL")
        .groupBy(*BASELINE_KEY, "value")
        .agg(count("*").alias("weight"))
    )
    sample_counts = value_counts.filter("status IS NULL").selectExpr(
        *SERIES_KEY, "weight AS samples"
    )
    zero_counts = (
        value_counts.filter("status IS NOT NULL")
        .groupBy(*BASELINE_KEY)
        .agg(expr("sum(IF(value = 0, 0, weight)) AS others"))
        .join(sample_counts, list(SERIES_KEY))
        .selectExpr(*BASELINE_KEY, "0D AS value", "samples - others AS weight")
    )
    return checkpoint(
        value_counts.filter("value != 0").unionByName(zero_counts.filter("weight > 0"))
    )


def pooled_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into ``samples``, ``mean`` and ``std`` per key.

    Each input row has a ``weight``, a mean ``value`` and ``scatter``, the sum of squared deviations
    from that mean. Deviations are measured from the pooled mean to keep precision on large counts.
    """
    pooled_means = partial_moments.groupBy(*keys).agg(
        expr(
            "IF(min(value) = max(value), min(value), sum(value * weight) / sum(weight)) AS mean"
        )
    )
    variance = (
        "try_divide(sum(scatter + weight * pow(value - mean, 2)), sum(weight) - 1)"
    )
    return (
        Lookup(pooled_means, keys)
        .attach(partial_moments, "inner")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("samples"),
            F.max("mean").alias("mean"),
            expr(f"sqrt({variance}) AS std"),
        )
    )


def status_baselines(counts: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and exact p99 per merchant and reported status."""
    histogram = value_histogram(counts)
    moments = pooled_moments(histogram.withColumn("scatter", lit(0.0)), BASELINE_KEY)
    quantiles = exact_quantiles(
        histogram, BASELINE_KEY, "value", {"q99": 0.99}, weight="weight"
    )
    return moments.join(quantiles, list(BASELINE_KEY))


def latest_revisions(stored_baselines: DataFrame) -> DataFrame:
    """Return the stored baseline with the highest revision for each merchant and status."""
    latest = expr("max(struct(revision, samples, mean, std, q99)) AS latest")
    deduplicated = stored_baselines.groupBy(*BASELINE_KEY).agg(latest)
    return deduplicated.select(*BASELINE_KEY, "latest.*").drop("revision")


def approx_median_and_p99(counts: DataFrame) -> DataFrame:
    """Return the histogram values nearest the median and p99, without interpolation."""
    histogram = value_histogram(counts)
    probabilities = {"q50": 0.5, "q99": 0.99}
    quantiles = exact_quantiles(
        histogram,
        BASELINE_KEY,
        "value",
        probabilities,
        weight="weight",
        interpolate=False,
    )
    sample_counts = histogram.groupBy(*BASELINE_KEY).agg(
        F.sum("weight").alias("samples")
    )
    return sample_counts.join(quantiles, list(BASELINE_KEY))


def baseline_columns() -> list[Column]:
    """Build the ``mean_<status>`` and ``std_<status>`` aggregates for each scored status column."""
    return [
        aggregate
        for status in SCORED_STATUSES
        for aggregate in (
            avg(status).alias(f"mean_{status}"),
            sample_stddev(status).alias(f"std_{status}"),
        )
    ]


def scoring_baselines(means: DataFrame) -> Lookup:
    """Compute one row of baselines per merchant from its ``mean_pivot``."""
    return Lookup(means.groupBy(*SERIES_KEY).agg(*baseline_columns()), SERIES_KEY)


def to_scoring_baselines(stored_baselines: DataFrame) -> Lookup:
    """Pivot stored ``status_baselines`` to the ``scoring_baselines`` schema; missing statuses are 0."""
    columns = [
        expr(f"sum(IF(status = '{status}', {stat}, 0)) AS {stat}_{status}")
        for status in SCORED_STATUSES
        for stat in ("mean", "std")
    ]
    return Lookup(stored_baselines.groupBy(*SERIES_KEY).agg(*columns), SERIES_KEY)
