"""Lookups and aggregations over raw counts and daily operations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
)

from tillwatch.functions.clock import timestamp_literal, period_start
from tillwatch.operators.ordered import top

TimeBound = datetime | str | None


def filter_time_range(
    df: DataFrame, start: TimeBound = None, end: TimeBound = None
) -> DataFrame:
    """Filter rows to an inclusive ``ts`` range, ignoring bounds that are ``None`` or empty."""
    if start:
        df = df.filter(col("ts") >= timestamp_literal(start))
    if end:
        df = df.filter(col("ts") <= timestamp_literal(end))
    return df


def latest_counts(
    counts: DataFrame,
    status: str | None = None,
    start: TimeBound = None,
    end: TimeBound = None,
    limit: int = 500,
) -> DataFrame:
    """Return the latest raw count rows, optionally filtered by status and time range."""
    if status:
        counts = counts.filter(col("status") == status)
    tiebreakers = map(
        asc_nulls_last, ("merchant_id", "status", "tx_count", "received_at")
    )
    return top(
        filter_time_range(counts, start, end),
        [desc_nulls_last("ts"), *tiebreakers],
        limit,
        max_limit=5000,
    )


def status_summary(counts: DataFrame) -> DataFrame:
    """Return each status's row count, time range, and total, mean and maximum ``tx_count``."""
    mean_expr = "try_divide(CAST(sum(tx_count) AS DECIMAL(20, 0)), count(tx_count))"
    return counts.groupBy("status").agg(
        count("*").alias("total_records"),
        F.sum("tx_count").alias("total_count"),
        expr(f"CAST({mean_expr} AS DECIMAL(12, 2)) AS avg_per_minute"),
        F.max("tx_count").alias("max_per_minute"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def hourly_totals(
    counts: DataFrame, group_col: str, values: Sequence[str]
) -> DataFrame:
    """Return the hourly ``total`` for each of ``values`` in ``group_col``, such as ``status``."""
    return (
        counts.filter(col(group_col).isin(*values))
        .withColumn("hour_ts", period_start("ts", "1 hour"))
        .groupBy(group_col, "hour_ts")
        .agg(F.sum("tx_count").alias("total"))
    )


def daily_volume(operations: DataFrame, days: int = 90) -> DataFrame:
    """Return the total amount transacted on each of the latest ``days`` days with data."""
    return (
        operations.filter("business_day IS NOT NULL")
        .groupBy("business_day")
        .agg(F.sum("amount_transacted").cast("double").alias("volume"))
        .orderBy(desc("business_day"))
        .limit(days)
    )
