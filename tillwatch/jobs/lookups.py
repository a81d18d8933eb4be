"""Read-only store queries for operators. Results reflect every committed write."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwatch.jobs import pending
from tillwatch.operators import (
    alerts,
    delivery_reports,
    verdict_reports,
    volume_reports,
)
from tillwatch.operators.volume_reports import TimeBound
from tillwatch.sources.schemas import INPUT_SCHEMAS
from tillwatch.sources.store import Store


def _read_public_columns(
    store: Store, table_name: str, start: TimeBound = None, end: TimeBound = None
) -> DataFrame:
    """Read a table for the days in a time range, excluding internal columns added by jobs."""
    df = store.table(table_name).between(start, end)
    return df.select(StructType.fromDDL(INPUT_SCHEMAS[table_name]).names)


def search(
    store: Store,
    level: str | None = None,
    start: TimeBound = None,
    end: TimeBound = None,
    only_anomalies: bool = True,
    limit: int = 100,
) -> DataFrame:
    """List the highest-scoring hybrid verdicts, optionally filtered by level and time range."""
    verdicts = store.with_notified(
        _read_public_columns(store, "hybrid_verdicts", start, end), start, end
    )
    return verdict_reports.search(verdicts, level, start, end, only_anomalies, limit)


def queue(store: Store, min_level: str = "WARNING", limit: int = 50) -> DataFrame:
    """List the most urgent anomalies pending notification."""
    return alerts.top_pending_alerts(pending.current(store), min_level, limit)


def stats(store: Store) -> DataFrame:
    """Summarize hybrid verdicts in one row: volumes, levels, scores, time range, notifications."""
    return verdict_reports.detection_stats(store.read("hybrid_verdicts"))


def attempts(store: Store) -> DataFrame:
    """List all delivery attempts, joined to their verdicts."""
    log = _read_public_columns(store, "notification_log")
    return delivery_reports.with_verdicts(log, store.table("hybrid_verdicts").read())


def history(store: Store, limit: int = 100) -> DataFrame:
    """List the latest delivery attempts."""
    return delivery_reports.latest(attempts(store), limit)


def counts(
    store: Store,
    status: str | None = None,
    start: TimeBound = None,
    end: TimeBound = None,
    limit: int = 500,
) -> DataFrame:
    """List the latest raw counts, optionally filtered by status and time range."""
    df = _read_public_columns(store, "status_counts", start, end)
    return volume_reports.latest_counts(df, status, start, end, limit)


def statuses(store: Store) -> DataFrame:
    """Summarize each status: row count, total, mean, peak and time range."""
    return volume_reports.status_summary(store.read("status_counts"))
