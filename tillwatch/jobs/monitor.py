"""End-to-end monitoring job: ingest new files, detect anomalies and dispatch alerts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillwatch.jobs import alerts, hybrid, ingest
from tillwatch.operators.verdict_reports import count_level
from tillwatch.settings import AlertSettings, HybridSettings
from tillwatch.sources.store import Store
from tillwatch.vocabulary import SERIES_KEY


def run(
    store: Store,
    detection: HybridSettings = HybridSettings(),
    alerting: AlertSettings = AlertSettings(),
    now: datetime | None = None,
) -> DataFrame:
    """Ingest status files, score new data, enqueue alerts and return a per-merchant summary.

    The store's initial verdicts are left unchanged.
    """
    ingest.load_new_files(store, layouts=("status",))
    hybrid.run_cycle(store, detection, now)
    alerts.dispatch(
        store, alerting, now, verdicts=store.table("hybrid_verdicts").added()
    )
    return summarize_verdicts(store)


def summarize_verdicts(store: Store) -> DataFrame:
    """Summarize the verdicts added by job runs and their notification status per merchant."""
    outbox_counts = store.read("outbox").groupBy(col("anomaly_id").alias("id")).count()
    return (
        store.with_notified(store.table("hybrid_verdicts").added())
        .join(outbox_counts, "id", "left")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("verdicts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            expr("count_if(mandatory_count >= 1) AS rule_verdicts"),
            expr("count_if(mandatory_count >= 2) AS multi_rule_verdicts"),
            count_if("is_anomaly").alias("anomalies"),
            count_level("CRITICAL").alias("criticals"),
            expr("coalesce(sum(count), 0) AS outbox_rows"),
            expr("count_if(is_anomaly AND notified_at IS NULL) AS still_pending"),
        )
    )
