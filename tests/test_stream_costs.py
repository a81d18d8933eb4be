"""Tests that streaming optimizations for timestamps and window frames do not change results."""

from datetime import datetime, timedelta

from tests.support import count
from tillwatch.functions.clock import seconds_since_year_one


def test_seconds_are_floored_before_and_after_epoch_and_ignore_time_zone(spark):
    timestamps = [
        "0001-01-01 00:00:00.5",
        "1969-12-31 23:59:59.5",
        "1970-01-01 00:00:00.5",
        "2026-03-08 02:30:00.999999",
        "9999-12-31 23:59:59",
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "text STRING")
    result_df = df.select(
        seconds_since_year_one("CAST(text AS TIMESTAMP_NTZ)").alias("second")
    )
    assert sorted(row.second for row in result_df.collect()) == [
        (datetime.fromisoformat(ts) - datetime.min) // timedelta(seconds=1)
        for ts in timestamps
    ]
