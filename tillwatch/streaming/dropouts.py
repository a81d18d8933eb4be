"""Dropout alarms for terminals with no sales during a normally busy hour.

Spark's keyed state holds each terminal's last month of hourly sales, with an event-time timeout at
its next normally busy hour. An inactive terminal is thus only evaluated when it could raise an alarm.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, timestamp_millis
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillwatch.functions.clock import YEAR_ONE, seconds_since_year_one
from tillwatch.functions.numbers import decimal_literal
from tillwatch.operators.checkout import MONTH_DAYS
from tillwatch.session import checkpoint
from tillwatch.settings import CheckoutSettings, StreamSettings
from tillwatch.sources.store import Store
from tillwatch.streaming.arrival_clock import Periods
from tillwatch.streaming.stages import Stage, follow_table, for_each_batch

# Event time is scaled to one second per hour, so that all years fit the pandas timestamp range.
_MILLIS_PER_HOUR = 1000

_STATE_SCHEMA = "first_hour BIGINT, checked_through BIGINT, hours BINARY"
_EMPTY_HOUR_SCHEMA = (
    "terminal_id BIGINT, hour_no BIGINT, past_sales BIGINT, past_days BIGINT"
)


def _find_empty_hours(
    terminal_id: int,
    pdfs: Iterable[pd.DataFrame],
    state: GroupState,
    busy_threshold: float,
) -> pd.DataFrame:
    """Return zero-sales hours since the last check that may qualify as busy after rounding."""
    first_hour, checked_through, history_bytes = (
        state.get if state.exists else (None, -1, b"")
    )
    history = np.frombuffer(history_bytes, "<i8").reshape(-1, 2)
    # A terminal has at most one row per hour of backlog, regardless of its sales volume.
    for pdf in pdfs:
        if len(pdf):
            history = np.vstack([history, pdf[["hour_no", "sales"]].to_numpy("<i8")])
    hours, sales = history.T
    first_hour = int(hours.min()) if first_hour is None else first_hour
    cutoff = max(state.getCurrentWatermarkMs() // _MILLIS_PER_HOUR, int(hours.max()))

    # An hour's sales are its actual value, and feed the baseline for the same hour on later days.
    candidates, inverse = np.unique(
        hours[:, None] + 24 * np.arange(MONTH_DAYS + 1), return_inverse=True
    )
    actual_sales = np.zeros_like(candidates)
    past_sales = np.zeros_like(candidates)
    actual_sales[inverse[:, 0]] = sales
    np.add.at(past_sales, inverse[:, 1:], sales[:, None])
    past_days = np.minimum(candidates // 24 - first_hour // 24, MONTH_DAYS)
    is_busy = (past_days > 0) & (past_sales > (busy_threshold - 0.01) * past_days)

    retained_history = history[hours > cutoff - 24 * MONTH_DAYS]
    state.update((first_hour, cutoff, retained_history.tobytes()))
    if len(next_busy_hours := candidates[is_busy & (candidates > cutoff)]):
        state.setTimeoutTimestamp(int(next_busy_hours[0]) * _MILLIS_PER_HOUR - 1)
    is_dropout = (
        is_busy
        & (actual_sales == 0)
        & (candidates > checked_through)
        & (candidates <= cutoff)
    )
    dropouts = {
        "hour_no": candidates[is_dropout],
        "past_sales": past_sales[is_dropout],
        "past_days": past_days[is_dropout],
    }
    return pd.DataFrame({"terminal_id": terminal_id, **dropouts})


def _detect_dropouts(closed_hours: DataFrame, busy_threshold: float) -> DataFrame:
    def check_terminal(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        yield _find_empty_hours(*key, pdfs, state, busy_threshold)

    mean_sql = "CAST(past_sales AS DECIMAL(20, 0)) / int(past_days)"
    return (
        closed_hours.withColumn(
            "hour_no", floor(seconds_since_year_one("hour_ts") / 3600)
        )
        .withColumn("clock", timestamp_millis(col("hour_no") * _MILLIS_PER_HOUR))
        .drop("hour_ts")
        .withWatermark("clock", "0 seconds")
        .groupBy("terminal_id")
        .applyInPandasWithState(
            check_terminal,
            _EMPTY_HOUR_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .selectExpr(
            "terminal_id",
            f"{YEAR_ONE} + hour_no * INTERVAL 1 HOUR AS hour_ts",
            f"CAST({mean_sql} AS DECIMAL(20, 2)) AS expected_sales",
        )
        .where(f"expected_sales > {decimal_literal(busy_threshold)}")
    )


def watch_terminals(
    sales: DataFrame,
    store: Store,
    settings: CheckoutSettings = CheckoutSettings(),
    waits: StreamSettings = StreamSettings(),
) -> list[Stage]:
    """Aggregate hourly sales, and append to ``dropout_alarms`` once a busy hour closes with none.

    An hour is checked once any terminal has closed that window or a later one, so a permanently
    inactive terminal keeps raising alarms until its sales history ages out. Uploads excluded from
    the aggregation go to ``late_sales``.
    """

    def write_alarms(batch_df: DataFrame, batch_id: int) -> None:
        if not (new_alarms := checkpoint(batch_df)).isEmpty():
            store.table("dropout_alarms").append(new_alarms, f"batch-{batch_id}")

    total_sales = expr("coalesce(sum(sale_count), 0) AS sales")
    hours = Periods(
        "closed_hours", "late_sales", ["terminal_id"], "hour_ts", 3600, [total_sales]
    )
    alarms = _detect_dropouts(follow_table(store, hours.table), settings.busy_sales)
    return [
        hours.stage(sales, store, waits),
        for_each_batch(alarms, store, "dropouts", write_alarms),
    ]
