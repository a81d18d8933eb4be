"""Incremental baseline updates that support arbitrarily late counts.

A late row changes the mean for its timestamp, so the underlying sums are stored in
``status_tallies``. Each micro-batch recomputes ``daily_moments`` only for the affected merchant
days, then pools those merchants' baselines from one row per day and status.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, max_by, to_date

from tillwatch.operators.baselines import BASELINE_KEY, pooled_moments
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.pivots import filter_complete_rows
from tillwatch.session import checkpoint
from tillwatch.sources.store import Store
from tillwatch.streaming.stages import Stage, for_each_batch
from tillwatch.vocabulary import SERIES_KEY

_DAY_KEY = [*SERIES_KEY, "day"]

# Updated baselines are appended; compaction drops superseded revisions at this batch interval.
BATCHES_PER_COMPACTION = 64


def _day_column() -> Column:
    return to_date("ts").alias("day")


def _compute_daily_moments(tallies: DataFrame) -> DataFrame:
    """Compute daily moments of the reported means. Null-status rows hold the timestamp count."""
    means = checkpoint(
        tallies.groupBy(*_DAY_KEY, "ts", "status").agg(
            expr("sum(total) / sum(reports) AS mean")
        )
    )
    timestamp_counts = means.groupBy(_DAY_KEY).agg(count_distinct("ts").alias("weight"))
    status_moments = means.groupBy(*_DAY_KEY, "status").agg(
        count("*").alias("weight"),
        expr("IF(min(mean) = max(mean), min(mean), avg(mean)) AS value"),
        expr("IF(min(mean) = max(mean), 0, var_pop(mean) * count(*)) AS scatter"),
    )
    return status_moments.unionByName(timestamp_counts, allowMissingColumns=True)


def _compute_baselines(moments: DataFrame) -> DataFrame:
    moment_columns = ("weight", "value", "scatter")
    latest = checkpoint(
        moments.groupBy(*_DAY_KEY, "status")
        .agg(*(max_by(column, "revision").alias(column) for column in moment_columns))
        .drop("day")
    )
    sample_counts = (
        latest.filter("status IS NULL")
        .groupBy(*SERIES_KEY)
        .agg(F.sum("weight").alias("samples"))
    )
    status_moments = latest.filter("status IS NOT NULL")
    zero_fill = (
        status_moments.groupBy(*BASELINE_KEY)
        .agg(F.sum("weight").alias("reported"))
        .join(sample_counts, list(SERIES_KEY))
        .selectExpr(
            *BASELINE_KEY,
            "samples - reported AS weight",
            "0D AS value",
            "0D AS scatter",
        )
    )
    return pooled_moments(
        status_moments.unionByName(zero_fill.filter("weight > 0")), BASELINE_KEY
    )


def update_baselines(store: Store, counts: DataFrame, batch_id: int) -> None:
    """Update ``status_baselines`` from a micro-batch of counts. Idempotent per ``batch_id``."""
    label = f"batch-{batch_id}"
    tallies = store.table("status_tallies")
    moments = store.table("daily_moments")
    new_tallies = (
        filter_complete_rows(counts)
        .groupBy(*SERIES_KEY, _day_column(), "ts", "status")
        .agg(F.sum("tx_count").alias("total"), count("*").alias("reports"))
    )
    batch = tallies.append(new_tallies, label)
    affected_days = Lookup(
        tallies.scan([batch.path]).select(*SERIES_KEY, _day_column()).distinct(),
        _DAY_KEY,
    )
    new_moments = _compute_daily_moments(
        affected_days.attach(tallies.on_days(tallies.days_of(batch)), "semi")
    )
    moments.append(new_moments.withColumn("revision", lit(batch_id)), label)
    affected_merchants = Lookup(
        affected_days.table.select(*SERIES_KEY).distinct(), SERIES_KEY
    )
    updated = _compute_baselines(affected_merchants.attach(moments.read(), "left_semi"))
    baselines_table = store.table("status_baselines")
    revision = lit(batch_id).alias("revision")
    if batch_id % BATCHES_PER_COMPACTION:
        baselines_table.append(updated.select("*", revision), label)
    else:
        unchanged = affected_merchants.attach(
            store.read("status_baselines"), "left_anti"
        )
        snapshot = (
            updated.union(unchanged.select(updated.columns)) if batch_id else updated
        )
        baselines_table.replace(snapshot.select("*", revision), label)


def track_baselines(counts: DataFrame, store: Store) -> list[Stage]:
    """Update ``status_baselines`` after each micro-batch. Percentiles are not tracked."""
    return [
        for_each_batch(
            counts,
            store,
            "baselines",
            lambda df, batch_id: update_baselines(store, df, batch_id),
        )
    ]
