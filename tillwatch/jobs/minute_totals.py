"""A materialized per-minute pivot, updated incrementally as late data arrives."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date

from tillwatch.functions.clock import timestamp_literal
from tillwatch.operators.pivots import status_sums, with_minute
from tillwatch.session import checkpoint
from tillwatch.sources.partitioned import Table
from tillwatch.sources.store import Store
from tillwatch.vocabulary import MINUTE_COUNTS, SERIES_KEY

_KEY = [*SERIES_KEY, "minute_ts"]
_ADDITIVE_COLUMNS = [*MINUTE_COUNTS, "batches"]


def _latest_versions(df: DataFrame) -> DataFrame:
    value_cols = [*_ADDITIVE_COLUMNS, "last_received_at"]
    return df.groupBy(_KEY).agg(
        *(expr(f"max_by({name}, batches) AS {name}") for name in value_cols)
    )


def read_current_totals(store: Store) -> DataFrame:
    """Return the latest version of each minute's totals. Updates are stored as appended rows."""
    return _latest_versions(store.read("minute_totals"))


def _upsert_totals(table: Table, updates: DataFrame, label: str) -> None:
    """Add one arrival day's sums to the stored totals of the affected minutes."""
    # Spark can skip files using Parquet statistics on DATE columns, but not on TIMESTAMP_NTZ.
    min_date = updates.agg(F.min(to_date("minute_ts"))).scalar()
    candidates = table.read().filter(col("minute_day") >= min_date)
    existing = _latest_versions(candidates.join(updates, _KEY, "left_semi"))
    merged = updates.alias("new").join(existing.alias("old"), _KEY, "left")
    table.append(
        merged.selectExpr(
            *_KEY,
            *(
                f"new.{name} + coalesce(old.{name}, 0) AS {name}"
                for name in _ADDITIVE_COLUMNS
            ),
            "greatest(new.last_received_at, old.last_received_at) AS last_received_at",
            "to_date(minute_ts) AS minute_day",
        ),
        label,
    )


def merge_daily_arrivals(store: Store, before: date | str | None = None) -> DataFrame:
    """Merge ``status_counts`` one arrival day at a time, skipping days already merged.

    Each day is merged only once, so pass ``before`` to exclude a day that is still receiving rows.
    """
    counts = store.read("status_counts")
    received_at = col("received_at")
    if before:
        counts = counts.filter(received_at < timestamp_literal(before))
    table = store.table("minute_totals")
    arrival_day = to_date(received_at).cast("string").alias("day")
    sums = checkpoint(
        with_minute(counts.filter(~arrival_day.isin(*table.labels())))
        .groupBy(*_KEY, arrival_day)
        .agg(*status_sums(), F.max("received_at").alias("last_received_at"))
        .withColumn("batches", lit(1))
    )
    for [label] in sorted(sums.select("day").distinct().collect()):
        _upsert_totals(table, sums.filter(col("day") == label), label)
    return read_current_totals(store)
