"""Rolling averages over the minute pivot."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, least, lit, row_number

from tillwatch.functions.clock import epoch_seconds
from tillwatch.functions.frames import trailing_mean
from tillwatch.operators.ordered import day_slices, with_trailing_windows
from tillwatch.vocabulary import RISK_STATUSES, SERIES_KEY, TREND_STATUSES

TREND_ROWS = 60
TREND_COLUMNS = {status: f"{status}_rolling_avg_60m" for status in TREND_STATUSES}


def trend_averages(
    window: WindowSpec, frame_rows: int = TREND_ROWS
) -> dict[str, Column]:
    """Return rolling averages of denied, failed and reversed counts over an ordered window."""
    return {
        name: trailing_mean(status, window, frame_rows)
        for status, name in TREND_COLUMNS.items()
    }


def with_trends(
    minute_counts: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    frame_rows: int = TREND_ROWS,
) -> DataFrame:
    """Add rolling averages of denied, failed and reversed counts for each series.

    Frames are row-based, so they skip missing minutes and span time gaps of any length.
    """
    build_averages = partial(trend_averages, frame_rows=frame_rows)
    return with_trailing_windows(
        minute_counts, keys, "minute_ts", frame_rows, build_averages
    )


def risk_trends(
    minute_counts: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the four risk status counts per minute, with the rolling average columns."""
    return with_trends(minute_counts.select(*keys, "minute_ts", *RISK_STATUSES), keys)


def status_series(trends: DataFrame, status: str) -> DataFrame:
    """Select one status from ``risk_trends``, including zeros, and its rolling average if any."""
    average_cols = [TREND_COLUMNS[status]] if status in TREND_COLUMNS else []
    return trends.select(*SERIES_KEY, "minute_ts", status, *average_cols)


def latest_minutes(trends: DataFrame, limit: int = 60) -> DataFrame:
    """Return each merchant's latest ``limit`` rows, with ``place`` 1 for the most recent.

    Spark applies a rank limit of up to 1000 within each partition before it shuffles.
    """
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("minute_ts"))
    value_cols = [
        name for name in trends.columns if name not in (*SERIES_KEY, "minute_ts")
    ]
    rank = row_number().over(newest_first).alias("place")
    return trends.select(*SERIES_KEY, "minute_ts", rank, *value_cols).filter(
        col("place") <= limit
    )


def time_window_averages(
    minute_counts: DataFrame, frame_minutes: int = 60
) -> DataFrame:
    """Compute time-based rolling averages, counting missing minutes as zero.

    The frame never starts before the merchant's first minute. No rows are generated to fill gaps.
    """

    def build_averages(window: WindowSpec) -> dict[str, Column]:
        cumulative_window = window.rangeBetween(Window.unboundedPreceding, 0)
        expired_window = window.rangeBetween(
            Window.unboundedPreceding, -60 * frame_minutes
        )

        def rolling_sum(column: Column | str) -> Column:
            return F.sum(column).over(cumulative_window) - coalesce(
                F.sum(column).over(expired_window), lit(0)
            )

        # The window begins either at the start of the series or at least one full frame earlier.
        elapsed_minutes = (
            col("_second") - F.min("_second").over(cumulative_window)
        ) / 60
        frame_length = least(elapsed_minutes + 1, lit(frame_minutes)).cast("int")
        return {
            "frame_minutes": frame_length,
            "silent_minutes": (frame_length - rolling_sum(lit(1))).cast("int"),
            **{
                f"{status}_avg": rolling_sum(status) / frame_length
                for status in TREND_STATUSES
            },
        }

    with_epoch = minute_counts.select(
        *SERIES_KEY,
        "minute_ts",
        *TREND_STATUSES,
        epoch_seconds("minute_ts").alias("_second"),
    )
    slices = day_slices("minute_ts")
    averaged = with_trailing_windows(
        with_epoch, SERIES_KEY, "_second", frame_minutes, build_averages, slices
    )
    return averaged.drop("_second", *TREND_STATUSES)
