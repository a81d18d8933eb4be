"""Streams whose records are processed independently: landed files, scoring requests and verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.clock import to_utc_instant
from tillwatch.jobs import alerts, drop_folder
from tillwatch.operators.alerts import pending
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.requests import score_requests
from tillwatch.session import checkpoint
from tillwatch.settings import AlertSettings, HybridSettings
from tillwatch.sources import landing
from tillwatch.sources.follower import stream_files
from tillwatch.sources.store import Store
from tillwatch.streaming.stages import Stage, for_each_batch


def load_files(
    files: DataFrame, store: Store, layouts: tuple[str, ...] = ("status", "auth")
) -> list[Stage]:
    """Append valid files to the table for their layout, and invalid ones to ``rejected_files``."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        table_dfs, invalid_files = landing.sift(
            {name: landing.checked_rows(batch_df, name) for name in layouts}
        )
        table_dfs["rejected_files"] = invalid_files.attach(batch_df, "inner")
        store.append_all(table_dfs, f"files-{batch_id}")

    return [
        for_each_batch(
            files.filter(col("layout").isin(*layouts)), store, "files", load_batch
        )
    ]


def watch_drop_folder(folder: str, store: Store) -> list[Stage]:
    """Ingest files as they arrive in a drop folder; see ``jobs.drop_folder``.

    Each file must appear atomically and under a new name, for example by being renamed into place.
    """

    def load_batch(files: DataFrame, _batch_id: int) -> None:
        drop_folder.load(store, files)

    files = landing.described(stream_files(store.spark, folder, pathGlobFilter="*.csv"))
    return [for_each_batch(files, store, "drop_folder", load_batch)]


def answer_requests(
    requests: DataFrame,
    store: Store,
    baselines: Lookup,
    settings: HybridSettings = HybridSettings(),
    dedup_window: str | None = None,
) -> list[Stage]:
    """Append verdicts to ``answers``, and unscored requests with a reason to ``unanswered_requests``.

    By default, deduplication state is kept indefinitely, so a request id is answered only once
    regardless of arrival order. If duplicates arrive within a known interval, set
    ``dedup_window`` (such as ``"1 day"``) to bound that state with a watermark.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        results = checkpoint(
            score_requests(batch_df, baselines, settings).drop(
                "advice", "recommendation"
            )
        )
        unscored = results.filter("outcome != 'scored'").selectExpr(
            *batch_df.columns, "coalesce(reject_reason, outcome) AS reason"
        )
        table_dfs = {
            "answers": results.filter("outcome = 'scored'"),
            "unanswered_requests": unscored,
        }
        store.append_all(table_dfs, f"requests-{batch_id}")

    if dedup_window:
        timestamped = requests.withColumn("arrived", to_utc_instant("received_at"))
        watermarked = timestamped.withWatermark("arrived", dedup_window)
        deduplicated = watermarked.dropDuplicatesWithinWatermark(["request_id"]).drop(
            "arrived"
        )
    else:
        deduplicated = requests.dropDuplicates(["request_id"])
    return [for_each_batch(deduplicated, store, "requests", score_batch)]


def dispatch_alerts(
    verdicts: DataFrame, store: Store, settings: AlertSettings = AlertSettings()
) -> list[Stage]:
    """Enqueue alerts in the ``outbox`` from a stream of hybrid verdicts.

    The store tracks which verdicts were handled, so the stream needs neither state nor a
    watermark, and late verdicts are never dropped.
    """

    def dispatch_batch(batch_df: DataFrame, _batch_id: int) -> None:
        alerts.dispatch(store, settings, verdicts=batch_df)

    return [for_each_batch(pending(verdicts), store, "alerts", dispatch_batch)]
