"""End-to-end alerting drill: inject a synthetic spike per merchant for the workers to detect."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwatch.functions.clock import EPOCH
from tillwatch.jobs import alerts, hybrid
from tillwatch.operators.alerts import pending
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.reconcile import JUDGED
from tillwatch.settings import AlertSettings, HybridSettings
from tillwatch.sources.store import Store
from tillwatch.vocabulary import SERIES_KEY

TIMEOUT_SECONDS = 180

# Transaction counts by status for the injected one-minute spike.
SPIKE = {
    "approved": 40,
    "denied": 120_000,
    "failed": 35_000,
    "reversed": 12_000,
    "backend_reversed": 8_000,
    "refunded": 3,
}


class AlertDrill:
    """Appends a spike to the counts, a minute after each merchant's latest count or verdict."""

    def __init__(self, store: Store):
        self.store = store
        verdicts = store.table("hybrid_verdicts").read()
        [self._last_old_id] = verdicts.agg(F.max("id")).first()
        timestamps = (
            store.read("status_counts").select(JUDGED).union(verdicts.select(JUDGED))
        )
        spike_ts = expr(f"greatest(max(ts), {EPOCH}) + INTERVAL 1 MINUTE AS spike_ts")
        self.spikes = Lookup(timestamps.groupBy(*SERIES_KEY).agg(spike_ts), SERIES_KEY)
        map_entries = ", ".join(
            f"'{status}', {count}" for status, count in SPIKE.items()
        )
        store.table("status_counts").append(
            self.spikes.table.selectExpr(
                *SERIES_KEY,
                "spike_ts AS ts",
                "spike_ts AS received_at",
                f"explode(map({map_entries})) AS (status, tx_count)",
            )
        )

    def _new_verdicts(self) -> DataFrame:
        verdicts = self.store.table("hybrid_verdicts").added()
        if self._last_old_id is not None:
            verdicts = verdicts.filter(col("id") > self._last_old_id)
        return self.spikes.attach(self.store.with_notified(verdicts), "inner")

    def wait(self, timeout_seconds: float = TIMEOUT_SECONDS) -> bool:
        """Poll until every spike has a verdict and no pending alert. Return False on timeout."""
        deadline = time.monotonic() + timeout_seconds
        while True:
            spike_verdicts = self._new_verdicts().filter("ts = spike_ts")
            if (
                spike_verdicts.count() >= self.spikes.size
                and pending(spike_verdicts).isEmpty()
            ):
                return True
            if time.monotonic() >= deadline:
                return False
            time.sleep(min(2, timeout_seconds))

    def report(self) -> DataFrame:
        """Return each merchant's spike verdict (null if not yet scored) and outbox row count."""
        new_verdicts = self._new_verdicts()
        verdict_counts = new_verdicts.groupBy(*SERIES_KEY).agg(
            F.count("*").alias("new_verdicts")
        )
        outbox = self.store.read("outbox").groupBy(col("anomaly_id").alias("id"))
        spike_verdicts = new_verdicts.filter("ts = spike_ts").drop("spike_ts")
        spike_verdicts = spike_verdicts.join(
            outbox.agg(F.count("*").alias("outbox_rows")), "id", "left"
        )
        verdict_cols = (
            "triggered_rules",
            "z_component",
            "anomaly_score",
            "alert_level",
        )
        return (
            self.spikes.table.join(spike_verdicts, list(SERIES_KEY), "left")
            .join(verdict_counts, list(SERIES_KEY), "left")
            .fillna(0, ["new_verdicts", "outbox_rows"])
            .select(
                *SERIES_KEY, "spike_ts", *verdict_cols, "new_verdicts", "outbox_rows"
            )
        )


def run_offline_drill(
    store: Store,
    hybrid_settings: HybridSettings = HybridSettings(),
    alert_settings: AlertSettings = AlertSettings(),
) -> DataFrame:
    """Run a drill without workers: process the backlog, inject spikes, and rerun the cycles."""

    def run_cycles() -> None:
        hybrid.run_cycle(store, hybrid_settings)
        alerts.run_cycle(store, alert_settings)

    run_cycles()
    drill = AlertDrill(store)
    run_cycles()
    return drill.report()
