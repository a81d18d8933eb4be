"""Pivots, rolling averages and lookups over raw counts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import lookups, minute_totals
from tillwatch.operators import pivots, progress, rolling, volume_reports
from tillwatch.plans.sql_parts import (
    expand_template,
    exact_ratio_sql,
    top_n_sql,
    trailing_window_sql,
)
from tillwatch.sources.store import Store
from tillwatch.sources.tables import read_table
from tillwatch.vocabulary import RISK_STATUSES, STATUSES, TREND_STATUSES

STATUS_SUMS_SQL = f"""{expand_template("coalesce(sum(tx_count) FILTER (status = '#'), 0)::BIGINT AS #", STATUSES)},
    coalesce(sum(tx_count), 0)::BIGINT AS total_count"""


def minute_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot counts to one row per merchant and minute, with one column per status."""
    return pivots.minute_pivot(read_table(spark, data_dir, "status_counts"))


MINUTE_STATUS_PIVOT_SQL = f"""
SELECT merchant_id, date_trunc('minute', ts) AS minute_ts, {STATUS_SUMS_SQL}
FROM status_counts WHERE ts IS NOT NULL GROUP BY 1, 2"""


def status_mean_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average counts for each merchant's observed timestamps and statuses, zero-filling gaps."""
    return pivots.filled_status_means(read_table(spark, data_dir, "status_counts"))


STATUS_MEAN_PIVOT_SQL = """
WITH cells AS (
    SELECT merchant_id, ts, status, avg(tx_count) AS mean_count FROM status_counts
    WHERE ts IS NOT NULL AND status IS NOT NULL AND tx_count IS NOT NULL GROUP BY 1, 2, 3)
SELECT merchant_id, ts, status, coalesce(mean_count, 0) AS mean_count
FROM (SELECT DISTINCT merchant_id, ts FROM cells)
JOIN (SELECT DISTINCT merchant_id, status FROM cells) USING (merchant_id)
LEFT JOIN cells USING (merchant_id, ts, status)"""


def auth_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct auth codes, totals and monitored code rates per merchant and minute."""
    return pivots.auth_profile(read_table(spark, data_dir, "auth_code_counts"))


AUTH_CODE_PROFILE_SQL = """
SELECT *, coalesce(auth_51 / nullif(total_auth, 0), 0) AS auth_51_rate,
          coalesce(auth_59 / nullif(total_auth, 0), 0) AS auth_59_rate
FROM (SELECT merchant_id, date_trunc('minute', ts) AS minute_ts,
             count(DISTINCT auth_code) AS distinct_auth_codes,
             coalesce(sum(tx_count), 0)::BIGINT AS total_auth,
             coalesce(sum(tx_count) FILTER (auth_code = '51'), 0)::BIGINT AS auth_51,
             coalesce(sum(tx_count) FILTER (auth_code = '59'), 0)::BIGINT AS auth_59
      FROM auth_code_counts WHERE ts IS NOT NULL GROUP BY 1, 2)"""


def minute_rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk counts per merchant and minute with their 60-row rolling averages."""
    return rolling.risk_trends(minute_status_pivot(spark, data_dir))


ROLLING_AVERAGES_SQL = expand_template(
    f"avg(#) OVER {trailing_window_sql(60)} AS #_rolling_avg_60m", TREND_STATUSES
)
MINUTE_ROLLING_AVERAGES_SQL = f"""
SELECT merchant_id, minute_ts, {expand_template("#", RISK_STATUSES)}, {ROLLING_AVERAGES_SQL}
FROM ({MINUTE_STATUS_PIVOT_SQL})"""


def gap_filled_rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average risk counts over a trailing 60-minute window, treating missing minutes as zero."""
    return rolling.time_window_averages(minute_status_pivot(spark, data_dir))


GAP_FILLED_ROLLING_AVERAGES_SQL = f"""
SELECT merchant_id, minute_ts, frame_minutes,
       (frame_minutes - count(*) OVER clock)::INT AS silent_minutes,
       {expand_template("sum(#) OVER clock / frame_minutes AS #_avg", TREND_STATUSES)}
FROM (SELECT *, least(60, 1 + date_diff(
                'minute', min(minute_ts) OVER (PARTITION BY merchant_id), minute_ts))::INT
                AS frame_minutes
      FROM ({MINUTE_STATUS_PIVOT_SQL}))
WINDOW clock AS (PARTITION BY merchant_id ORDER BY minute_ts RANGE INTERVAL 59 MINUTES PRECEDING)"""


def merge_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert counts into the minute pivot table in one batch per arrival date."""
    return minute_totals.merge_daily_arrivals(Store.fresh(spark, data_dir))


MERGE_LATE_COUNTS_SQL = f"""
SELECT merchant_id, date_trunc('minute', ts) AS minute_ts, {STATUS_SUMS_SQL},
       count(DISTINCT received_at::DATE)::INT AS batches, max(received_at) AS last_received_at
FROM status_counts WHERE ts IS NOT NULL GROUP BY 1, 2"""


def filter_status_counts(
    spark: SparkSession,
    data_dir: str,
    status: str | None = "denied",
    start: str | None = "2026-03-03 00:00:00",
    end: str | None = "2026-03-06 14:00:00",
    limit: int = 500,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the latest raw counts, filtered by status and time range."""
    return lookups.counts(
        Store.at(spark, store_dir, data_dir), status, start, end, limit
    )


_LATEST_FIRST_ORDER = "ts DESC NULLS LAST, merchant_id, status, tx_count, received_at"
FILTER_STATUS_COUNTS_SQL = top_n_sql(
    "*",
    "status_counts WHERE status = 'denied' AND ts BETWEEN '2026-03-03' AND '2026-03-06 14:00:00'",
    _LATEST_FIRST_ORDER,
    500,
)


def latest_status_counts(
    spark: SparkSession, data_dir: str, limit: int = 200, store_dir: str | None = None
) -> DataFrame:
    """Return the latest raw count rows."""
    return lookups.counts(Store.at(spark, store_dir, data_dir), limit=limit)


LATEST_STATUS_COUNTS_SQL = top_n_sql("*", "status_counts", _LATEST_FIRST_ORDER, 200)


def status_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each status's row count, time range, and total, mean and maximum ``tx_count``."""
    return lookups.statuses(Store.at(spark, store_dir, data_dir))


STATUS_SUMMARY_SQL = f"""
SELECT status, count(*) AS total_records, sum(tx_count)::BIGINT AS total_count,
       {exact_ratio_sql("sum(tx_count)", "count(tx_count)", 12, 2)} AS avg_per_minute,
       max(tx_count) AS max_per_minute, min(ts) AS first_seen, max(ts) AS last_seen
FROM status_counts GROUP BY 1"""


def daily_amount_volume(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Return the total amount transacted on each of the latest ``days`` days with data."""
    return volume_reports.daily_volume(
        read_table(spark, data_dir, "daily_operations"), days
    )


DAILY_AMOUNT_VOLUME_SQL = """
SELECT business_day, sum(amount_transacted)::DOUBLE AS volume FROM daily_operations
WHERE business_day IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 90"""


def unscored_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per merchant that the next hybrid run will score or skip."""
    return progress.backlog(
        read_table(spark, data_dir, "status_counts"),
        read_table(spark, data_dir, "hybrid_verdicts"),
    )


HYBRID_WATERMARKS_SQL = (
    "(SELECT merchant_id, max(ts) AS mark FROM hybrid_verdicts GROUP BY 1)"
)
_NEW_ROWS_FILTER = "FILTER (ts > coalesce(mark, '-infinity'))"
UNSCORED_BACKLOG_SQL = f"""
SELECT merchant_id, mark, count(*) {_NEW_ROWS_FILTER} AS new_rows,
       count(DISTINCT ts) {_NEW_ROWS_FILTER} AS new_timestamps,
       min(ts) {_NEW_ROWS_FILTER} AS first_new_ts, max(ts) {_NEW_ROWS_FILTER} AS last_new_ts,
       count(*) FILTER (ts <= mark) AS passed_rows, count(*) FILTER (ts IS NULL) AS undated_rows
FROM status_counts LEFT JOIN {HYBRID_WATERMARKS_SQL} USING (merchant_id) GROUP BY 1, 2"""


def late_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts at or before each merchant's watermark (latest verdict) to a late-data table."""
    store = Store.fresh(spark, data_dir)
    late_df = progress.late_rows(
        read_table(spark, data_dir, "status_counts"), store.read("hybrid_verdicts")
    )
    store.table("late_status_rows").replace(late_df)
    return store.read("late_status_rows")


LATE_STATUS_ROWS_SQL = f"""
SELECT c.*, mark, (epoch_us(mark) - epoch_us(ts)) // 1000000 AS seconds_behind,
       EXISTS (FROM hybrid_verdicts v WHERE v.merchant_id = c.merchant_id AND v.ts = c.ts)
       AS has_verdict
FROM status_counts c JOIN {HYBRID_WATERMARKS_SQL} USING (merchant_id) WHERE ts <= mark"""
