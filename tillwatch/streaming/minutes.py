"""Streaming per-minute totals, rolling statistics and authorisation rates."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import concat_ws, expr, isnotnull, lit, timestamp_seconds
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillwatch.functions.clock import YEAR_ONE, seconds_since_year_one
from tillwatch.functions.numbers import share
from tillwatch.operators import pivots
from tillwatch.operators.features import AUTH_FEATURES, trailing_features
from tillwatch.operators.ordered import with_trailing_windows
from tillwatch.operators.rolling import TREND_ROWS, trend_averages
from tillwatch.session import checkpoint, checkpoint_with_metrics
from tillwatch.settings import StreamSettings
from tillwatch.sources.store import Store
from tillwatch.streaming.arrival_clock import Periods
from tillwatch.streaming.stages import Stage, follow_table, for_each_batch
from tillwatch.vocabulary import SERIES_KEY, TREND_STATUSES

# Per-minute columns required by the rolling window frame.
_FRAME_COLUMNS = ["second", *TREND_STATUSES, "total_count"]


def close_minutes(
    counts: DataFrame, store: Store, settings: StreamSettings = StreamSettings()
) -> list[Stage]:
    """Write per-minute totals to ``closed_minutes`` and uncounted rows to ``late_counts``."""
    status_aggs = pivots.status_sums()
    periods = Periods(
        "closed_minutes", "late_counts", SERIES_KEY, "minute_ts", 60, status_aggs
    )
    return [periods.stage(counts, store, settings)]


def recall_frame(
    key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield a merchant's lookback rows from prior batches and save the latest rows to state.

    Chunks may arrive in any order. Only one chunk and one window frame are held in memory at a
    time.
    """
    [state_bytes] = state.get if state.exists else [b""]
    latest = history = np.frombuffer(state_bytes, "<i8").reshape(
        -1, len(_FRAME_COLUMNS)
    )
    for chunk in chunks:
        combined = np.vstack([latest, chunk[_FRAME_COLUMNS].to_numpy("<i8")])
        latest = combined[np.argsort(combined[:, 0])[1 - TREND_ROWS :]]
    state.update((latest.tobytes(),))
    yield pd.DataFrame(
        {**dict(zip(SERIES_KEY, key)), **dict(zip(_FRAME_COLUMNS, history.T))}
    )


def _rolling_statistics(window: WindowSpec) -> dict[str, Column]:
    return trend_averages(window) | trailing_features(window)


def track_rolling_features(
    counts: DataFrame, store: Store, settings: StreamSettings = StreamSettings()
) -> list[Stage]:
    """Append rolling means and standard deviations to ``rolling_features`` as minutes close.

    Spark's keyed state holds one window frame of minutes per merchant, and each micro-batch
    updates only the merchants it contains. The windows are partitioned by day, so a backlog is
    distributed across all tasks.
    """
    closed_df = follow_table(store, "closed_minutes")
    new_df = closed_df.withColumn("second", seconds_since_year_one("minute_ts"))
    new_df = new_df.select(*SERIES_KEY, *_FRAME_COLUMNS)
    history_df = new_df.groupBy(*SERIES_KEY).applyInPandasWithState(
        recall_frame,
        new_df.schema,
        "minutes BINARY",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    combined_df = new_df.withColumn("is_new", lit(True)).union(
        history_df.withColumn("is_new", lit(False))
    )

    def append_features(batch_df: DataFrame, batch_id: int) -> None:
        timestamped_df = batch_df.withColumn(
            "minute_ts", expr(f"{YEAR_ONE} + second * INTERVAL 1 SECOND")
        )
        span_days = expr(
            "datediff(to_date(max(minute_ts)), to_date(min(minute_ts))) + 1"
        )
        minutes_df, metrics = checkpoint_with_metrics(timestamped_df, days=span_days)
        if days := metrics["days"]:
            features_df = with_trailing_windows(
                minutes_df,
                SERIES_KEY,
                "minute_ts",
                TREND_ROWS,
                _rolling_statistics,
                days=days,
            )
            store.table("rolling_features").append(
                features_df.where("is_new"), f"batch-{batch_id}"
            )

    features_stage = for_each_batch(
        combined_df, store, "rolling_features", append_features
    )
    return [*close_minutes(counts, store, settings), features_stage]


def _read_watermarked_stream(store: Store, table: str) -> DataFrame:
    """Stream a feed's closed minutes and clock ticks, with a watermark to track completeness."""
    minute_end = timestamp_seconds(seconds_since_year_one("minute_ts") + 60)
    # Keep the join key non-null, or tick rows are filtered out before they advance the watermark.
    join_key = concat_ws("/", *SERIES_KEY)
    keyed_df = follow_table(store, table).withColumns(
        {"series": join_key, "ended": minute_end}
    )
    return keyed_df.withWatermark("ended", "0 seconds")


def match_auth_rates(
    counts: DataFrame,
    auth_counts: DataFrame,
    store: Store,
    settings: StreamSettings = StreamSettings(),
) -> list[Stage]:
    """Join per-minute denial and authorisation rates and write them to ``minute_rates``.

    Each feed closes minutes on its own clock, and a stream-stream join emits a minute as soon as
    both have closed it. A minute without authorisations is emitted once both watermarks have
    passed it. After a restart, this requires one more closed minute or a heartbeat from each feed.
    Uncounted rows are written to ``unmatched_counts`` and ``unmatched_auth_counts``.
    """
    status_periods = Periods(
        "closed_status_minutes",
        "unmatched_counts",
        SERIES_KEY,
        "minute_ts",
        60,
        pivots.status_sums(),
        lambda df: df.withColumn("denial_rate", share("denied", "total_count")),
    )
    auth_periods = Periods(
        "closed_auth_minutes",
        "unmatched_auth_counts",
        [*SERIES_KEY, "other_code"],
        "minute_ts",
        60,
        pivots.auth_aggregates(),
        pivots.profile_of_sums,
    )
    auth_df = _read_watermarked_stream(store, auth_periods.table).select(
        "series", "ended", *AUTH_FEATURES
    )
    joined_df = _read_watermarked_stream(store, status_periods.table).join(
        auth_df, ["series", "ended"], "left"
    )

    def append_rates(batch_df: DataFrame, batch_id: int) -> None:
        minutes_df = checkpoint(batch_df.dropna(subset=list(SERIES_KEY)))
        if not minutes_df.isEmpty():
            rates_df = minutes_df.withColumn(
                "has_auth", isnotnull("distinct_auth_codes")
            )
            store.table("minute_rates").append(rates_df.fillna(0), f"batch-{batch_id}")

    return [
        status_periods.stage(counts, store, settings),
        auth_periods.stage(pivots.with_code_number(auth_counts), store, settings),
        for_each_batch(joined_df, store, "minute_rates", append_rates),
    ]
