"""Arithmetic on zone-less timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` pass through the session's time zone and
shift times that fall into a daylight-saving gap. Nothing here does.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, timestamp_seconds, window

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_SECONDS_BEFORE_EPOCH = 62_135_596_800


def utc_now() -> datetime:
    """The present on the clock that all tables use."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime | str) -> Column:
    """A timestamp literal, from a ``datetime`` or ISO text."""
    return lit(str(value)).cast("timestamp_ntz")


def period_start(time: str, width: str) -> Column:
    """The start of the period, such as ``"1 minute"``, that contains ``time``.

    As with any tumbling window, selecting it drops the rows whose time is null, and one
    projection can hold only one.
    """
    return window(time, width).start


def epoch_seconds(time: str) -> Column:
    """Whole seconds since 1970."""
    return expr(f"CAST(({time}) - {EPOCH} AS BIGINT)")


def seconds_since_year_one(time: str) -> Column:
    """Whole seconds on a clock that is never negative, as a watermark, which starts at 0, needs."""
    # Subtracting times goes through the calendar. ``unix_timestamp`` only divides, towards 1970.
    divided = f"unix_timestamp({time}) + {_SECONDS_BEFORE_EPOCH}"
    return expr(
        f"IF(({time}) >= {EPOCH}, {divided}, CAST(({time}) - {YEAR_ONE} AS BIGINT))"
    )


def to_utc_instant(time: str) -> Column:
    """``time`` read as UTC, to the second. Watermarks need a timestamp with a zone."""
    return timestamp_seconds(epoch_seconds(time))


def seconds_between(later: str, earlier: str) -> Column:
    """The exact difference in seconds, as a decimal."""
    return expr(f"CAST({later} - {earlier} AS DECIMAL(20, 6))")


def minutes_between(later: str, earlier: str) -> Column:
    """The difference in whole minutes, halves away from zero."""
    return F.round(seconds_between(later, earlier) / 60).cast("bigint")


def time_text(time: str, separator: str = " ") -> Column:
    """Text like ``2026-03-02 09:05:00``, without fractions of a second."""
    return expr(f"replace(substring_index(string({time}), '.', 1), ' ', '{separator}')")
