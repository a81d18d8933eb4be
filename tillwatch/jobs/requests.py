"""Validate and score a store's ``evaluation_requests`` without persisting verdicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.operators import requests
from tillwatch.operators.baselines import to_scoring_baselines, scoring_baselines
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.pivots import mean_pivot
from tillwatch.session import checkpoint
from tillwatch.settings import HybridSettings
from tillwatch.sources.store import Store
from tillwatch.vocabulary import CHANNELS


def get_baselines(store: Store, use_saved: bool = False) -> Lookup:
    """Compute baselines from the full history, or read ``status_baselines`` if ``use_saved``."""
    if use_saved:
        return to_scoring_baselines(store.read("status_baselines"))
    return scoring_baselines(mean_pivot(store.read("status_counts")))


def _distinct_requests(store: Store) -> DataFrame:
    return store.read("evaluation_requests").distinct()


def _quarantine_rejected(store: Store, validated_df: DataFrame) -> DataFrame:
    validated_df = checkpoint(validated_df)
    store.table("rejected_requests").replace(
        validated_df.filter("reject_reason IS NOT NULL").select(
            "request_id", "merchant_id", "received_at", "body", "reject_reason"
        )
    )
    return validated_df.drop("received_at", "body")


def validate(store: Store) -> DataFrame:
    """Return typed counts per request. Invalid requests also go to ``rejected_requests``."""
    return _quarantine_rejected(
        store, requests.validate_requests(_distinct_requests(store))
    )


def evaluate(
    store: Store,
    settings: HybridSettings = HybridSettings(),
    saved_baselines: bool = False,
) -> DataFrame:
    """Score each request. Invalid requests also go to ``rejected_requests``."""
    baselines = get_baselines(store, saved_baselines)
    scored_df = requests.score_requests(_distinct_requests(store), baselines, settings)
    return _quarantine_rejected(store, scored_df).drop("reject_reason")


def enqueue_immediate_alerts(
    store: Store,
    channels: Sequence[str] = CHANNELS,
    settings: HybridSettings = HybridSettings(),
    saved_baselines: bool = False,
) -> DataFrame:
    """Append each anomalous request to ``request_outbox`` once per channel and return the table."""
    outbox = store.table("request_outbox")
    pending_df = _distinct_requests(store)
    if outbox.batches():
        pending_df = pending_df.join(outbox.read(), "request_id", "left_anti")
    scored_df = requests.score_requests(
        pending_df, get_baselines(store, saved_baselines), settings
    )
    outbox.append(requests.fan_out_alerts(scored_df, channels))
    return outbox.read()
