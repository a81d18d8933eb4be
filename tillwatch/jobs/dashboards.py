"""Materialize dashboard data for any BI tool to read. A refresh overwrites one table per card."""

from pyspark.sql import DataFrame

from tillwatch.operators import (
    checkout,
    reconcile,
    rolling,
    verdict_reports,
    volume_reports,
)
from tillwatch.operators.pivots import minute_pivot
from tillwatch.session import checkpoint
from tillwatch.settings import CheckoutSettings
from tillwatch.sources.store import Store
from tillwatch.vocabulary import RISK_STATUSES, WATCHED_AUTH_CODES

VOLUME_STATUSES = ("approved", "denied")


def refresh_hybrid(store: Store) -> DataFrame:
    """Write the hybrid detector's cards and return its counters."""
    hybrid = store.read("hybrid_verdicts")
    store.replace_all(
        {
            "cards/hybrid/counters": verdict_reports.hybrid_counters(hybrid),
            "cards/hybrid/timeline": verdict_reports.score_timeline(hybrid, "hybrid"),
            "cards/hybrid/score_buckets": verdict_reports.score_histogram(hybrid),
            "cards/hybrid/top_criticals": verdict_reports.top_hybrid_criticals(hybrid),
        }
    )
    return store.read("cards/hybrid/counters")


def refresh_volumes(store: Store) -> DataFrame:
    """Write the volume cards and return the four hourly series."""
    counts = store.read("status_counts")
    auth_counts = store.read("auth_code_counts")
    by_status = volume_reports.hourly_totals(counts, "status", VOLUME_STATUSES)
    by_code = volume_reports.hourly_totals(auth_counts, "auth_code", WATCHED_AUTH_CODES)
    hourly = by_status.withColumnRenamed("status", "card").unionByName(
        by_code.selectExpr("concat('code_', auth_code) AS card", "hour_ts", "total")
    )
    store.replace_all(
        {
            "cards/volumes/hourly": hourly,
            "cards/volumes/checkout": checkout.sort_by_sheet_and_hour(
                store.read("checkout_hours")
            ),
            "cards/volumes/daily": volume_reports.daily_volume(
                store.read("daily_operations")
            ),
            "cards/volumes/newest_rows": volume_reports.latest_counts(
                counts, limit=200
            ),
        }
    )
    return store.read("cards/volumes/hourly")


def refresh_minutes(store: Store) -> DataFrame:
    """Write the time series for each risk status and return each merchant's latest minutes."""
    trends = checkpoint(rolling.risk_trends(minute_pivot(store.read("status_counts"))))
    series = {
        f"cards/minutes/{status}": rolling.status_series(trends, status)
        for status in RISK_STATUSES
    }
    store.replace_all(
        {**series, "cards/minutes/latest": rolling.latest_minutes(trends)}
    )
    return store.read("cards/minutes/latest")


def refresh_ensemble(store: Store) -> DataFrame:
    """Write the ensemble detector's cards and return its headline metrics."""
    hybrid = store.read("hybrid_verdicts")
    ensemble = store.read("ensemble_verdicts")
    store.replace_all(
        {
            "cards/ensemble/headline": reconcile.ensemble_headline(hybrid, ensemble),
            "cards/ensemble/levels": verdict_reports.level_counts(ensemble),
            "cards/ensemble/timeline": verdict_reports.score_timeline(
                ensemble, "ensemble"
            ),
            "cards/ensemble/model_means": verdict_reports.mean_model_scores(ensemble),
            "cards/ensemble/model_series": verdict_reports.anomaly_model_scores(
                ensemble
            ),
            "cards/ensemble/top_criticals": verdict_reports.top_ensemble_criticals(
                ensemble
            ),
            "cards/ensemble/hourly_alerts": verdict_reports.hourly_alerts(ensemble),
            "cards/ensemble/comparison": reconcile.hourly_comparison(hybrid, ensemble),
            "cards/ensemble/unreviewed": reconcile.newest_unreviewed(hybrid, ensemble),
        }
    )
    return store.read("cards/ensemble/headline")


def refresh_checkout_report(
    store: Store, settings: CheckoutSettings = CheckoutSettings()
) -> DataFrame:
    """Write the anomalous hours, partitioned by day and sorted for fast single-sheet reads."""
    report = checkout.anomalous_hours(store.read("checkout_hours"), settings)
    sorted_report = report.orderBy("business_day", "terminal_id", "hour_label")
    store.table("checkout_report").replace(sorted_report)
    return store.read("checkout_report")
