"""Baseline statistics per merchant and status."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import baselines, trimming
from tillwatch.plans.counts import STATUS_MEAN_PIVOT_SQL
from tillwatch.sources.tables import read_table
from tillwatch.vocabulary import RISK_STATUSES


def status_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and 99th percentile per merchant and status."""
    return baselines.status_baselines(read_table(spark, data_dir, "status_counts"))


STATUS_BASELINES_SQL = f"""
SELECT merchant_id, status, count(*) AS samples, avg(mean_count) AS mean,
       stddev_samp(mean_count) * (min(mean_count) < max(mean_count))::INT AS std,
       quantile_cont(mean_count, 0.99) AS q99
FROM ({STATUS_MEAN_PIVOT_SQL}) GROUP BY 1, 2"""


def approx_status_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and p99 count per merchant and status without a full sort."""
    return baselines.approx_median_and_p99(read_table(spark, data_dir, "status_counts"))


def trimmed_status_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk baselines without rule-triggering outliers, which could mask later spikes."""
    return trimming.trimmed_baselines(read_table(spark, data_dir, "status_counts"))


TRIMMED_STATUS_BASELINES_SQL = f"""
WITH RECURSIVE trims AS (
    SELECT merchant_id, status, 0 AS rounds, list(mean_count) AS kept, count(*) AS samples
    FROM ({STATUS_MEAN_PIVOT_SQL}) WHERE status IN {RISK_STATUSES} GROUP BY 1, 2
    UNION ALL
    SELECT merchant_id, status, rounds + 1, calm, samples
    FROM (SELECT *, list_filter(kept, lambda v: v <= highest) AS calm
          FROM (SELECT *, list_avg(kept) + (2.5 + 1e-9) * list_stddev_samp(kept) AS highest
                FROM trims))
    WHERE len(calm) < len(kept) AND list_min(calm) < list_max(calm))
SELECT merchant_id, status, rounds, len(trims.kept) AS kept, samples - len(trims.kept) AS removed,
       list_avg(trims.kept) AS mean, list_stddev_samp(trims.kept) AS std
FROM trims QUALIFY rounds = max(rounds) OVER (PARTITION BY merchant_id, status)"""
