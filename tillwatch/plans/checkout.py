"""Queries that compare hourly checkout sales with same-hour baselines."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import dashboards
from tillwatch.jobs.checkout import review_files
from tillwatch.operators import checkout
from tillwatch.plans.ingest import BULK_LOAD_INPUTS_SQL, STACK_CHECKOUT_FILES_SQL
from tillwatch.plans.sql_parts import exact_ratio_sql
from tillwatch.sources.store import Store
from tillwatch.sources.tables import read_table


def checkout_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each checkout hour as a dropout, a spike, below normal or normal."""
    return checkout.with_flags(read_table(spark, data_dir, "checkout_hours"))


_MONTHLY_AVG_HUNDREDTHS = "(avg_last_month * 100)::BIGINT"
CHECKOUT_FLAGS_SQL = f"""
SELECT *, {exact_ratio_sql(f"100 * (100 * today::BIGINT - {_MONTHLY_AVG_HUNDREDTHS})", _MONTHLY_AVG_HUNDREDTHS, 16, 1)} AS deviation_pct,
       CASE WHEN avg_last_month > 3 AND today = 0 THEN 'DROPOUT'
            WHEN today > 1.5 * avg_last_month THEN 'SPIKE'
            WHEN avg_last_month > 3 AND today < 0.5 * avg_last_month THEN 'BELOW_NORMAL'
            ELSE 'NORMAL' END AS anomaly_flag
FROM checkout_hours"""


def checkout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sales and their four baselines, sorted by terminal, day and hour label."""
    return checkout.sort_by_sheet_and_hour(
        read_table(spark, data_dir, "checkout_hours")
    )


CHECKOUT_COMPARISON_SQL = """
SELECT * FROM checkout_hours ORDER BY terminal_id, business_day, hour_label NULLS FIRST"""


def checkout_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flagged hours with signed percentage labels, partitioned by day, and return them."""
    return dashboards.refresh_checkout_report(Store.fresh(spark, data_dir))


CHECKOUT_ANOMALY_REPORT_SQL = f"""
SELECT terminal_id, business_day, hour_label, today, avg_last_month,
       printf('%+.1f%%', coalesce(deviation_pct, 0)::DOUBLE) AS deviation_label, anomaly_flag
FROM ({CHECKOUT_FLAGS_SQL}) WHERE anomaly_flag != 'NORMAL'"""


def checkout_dropout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive zero-sales hours per terminal and day, and estimate missed sales."""
    return checkout.dropout_runs(read_table(spark, data_dir, "checkout_hours"))


_BUSY_HOURS_SQL = """(
SELECT *, TRY_CAST(hour_label[:2] AS INT) AS h FROM checkout_hours
WHERE regexp_full_match(hour_label, '([01][0-9]|2[0-3])h') AND avg_last_month > 3)"""
CHECKOUT_DROPOUT_RUNS_SQL = f"""
SELECT terminal_id, business_day, min(h) AS first_hour, max(h) AS last_hour,
       count(*)::INT AS hours, sum(expected)::DECIMAL(20, 2) AS missed_sales
FROM (SELECT terminal_id, business_day, h, max(avg_last_month) AS expected,
             h - row_number() OVER (PARTITION BY terminal_id, business_day ORDER BY h) AS run
      FROM {_BUSY_HOURS_SQL} WHERE today = 0 GROUP BY 1, 2, 3)
GROUP BY terminal_id, business_day, run"""


def checkout_spike_then_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a terminal had a sales spike followed by a dropout."""
    return checkout.spikes_before_dropouts(
        read_table(spark, data_dir, "checkout_hours")
    )


CHECKOUT_SPIKE_THEN_DROPOUT_SQL = f"""
WITH kept AS (
    SELECT *, today > 1.5 * avg_last_month AS spike FROM {_BUSY_HOURS_SQL} WHERE today IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY terminal_id, business_day, h
                               ORDER BY today DESC, avg_last_month DESC) = 1),
spiked AS (
    SELECT terminal_id, business_day, min(h) AS first_spike_hour
    FROM kept WHERE spike GROUP BY ALL),
stalled AS (
    SELECT terminal_id, business_day, first_spike_hour, min(h) AS first_dropout_hour
    FROM kept JOIN spiked USING (terminal_id, business_day)
    WHERE today = 0 AND h > first_spike_hour GROUP BY ALL)
SELECT terminal_id, business_day, first_spike_hour, first_dropout_hour,
       (sum(today - avg_last_month) FILTER (spike AND h < first_dropout_hour))::DECIMAL(20, 2)
       AS extra_sales,
       (sum(avg_last_month) FILTER (today = 0 AND h >= first_dropout_hour))::DECIMAL(20, 2)
       AS missed_sales
FROM stalled JOIN kept USING (terminal_id, business_day) GROUP BY 1, 2, 3, 4"""


def checkout_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw terminal sales into hourly checkout totals and baselines."""
    return checkout.sheets_from_sales(read_table(spark, data_dir, "terminal_sales"))


def same_hour_mean_sql(lookback_days: int) -> str:
    """Build SQL for a terminal's same-hour mean of ``today`` over the prior ``lookback_days``."""
    window_spec = f"""(PARTITION BY terminal_id, hour(hour_ts) ORDER BY hour_ts
                 ROWS BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"""
    return exact_ratio_sql(
        f"sum(today) OVER {window_spec}", f"count(*) OVER {window_spec}", 20, 2
    )


_HOURLY_BASELINES_SQL = f"""
SELECT *, lag(today, 24) OVER own AS yesterday, lag(today, 168) OVER own AS same_day_last_week,
       {same_hour_mean_sql(7)} AS avg_last_week, {same_hour_mean_sql(30)} AS avg_last_month
FROM (SELECT terminal_id, hour_ts, coalesce(sold, 0)::BIGINT AS today
      FROM (SELECT terminal_id, unnest(generate_series(
                min(ts)::DATE, max(ts)::DATE + INTERVAL 23 HOURS, INTERVAL 1 HOUR)) AS hour_ts
            FROM terminal_sales GROUP BY 1)
      LEFT JOIN (SELECT terminal_id, date_trunc('hour', ts) AS hour_ts, sum(sale_count) AS sold
                 FROM terminal_sales GROUP BY 1, 2) USING (terminal_id, hour_ts))
WINDOW own AS (PARTITION BY terminal_id ORDER BY hour_ts)"""
CHECKOUT_BASELINES_SQL = f"""
SELECT terminal_id, hour_ts::DATE AS business_day, strftime(hour_ts, '%Hh') AS hour_label,
       * EXCLUDE (terminal_id, hour_ts)
FROM ({_HOURLY_BASELINES_SQL})"""


def terminal_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages in raw terminal sales and estimate missed sales."""
    return checkout.outages(read_table(spark, data_dir, "terminal_sales"))


TERMINAL_OUTAGES_SQL = f"""
SELECT terminal_id, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, count(*)::INT AS hours,
       sum(avg_last_month)::DECIMAL(25, 2) AS missed_sales
FROM (SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY terminal_id ORDER BY hour_ts))
                AS run
      FROM ({_HOURLY_BASELINES_SQL}) WHERE today = 0 AND avg_last_month > 3)
GROUP BY terminal_id, run"""


def checkout_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flagged hours, largest spike and missed sales for each checkout landing file."""
    return review_files(Store.fresh(spark, data_dir))


CHECKOUT_END_TO_END_SQL = f"""
WITH checkout_hours AS MATERIALIZED (
    SELECT *, file_id AS terminal_id, 0 AS business_day FROM ({STACK_CHECKOUT_FILES_SQL})),
flags AS ({CHECKOUT_FLAGS_SQL}),
runs AS ({CHECKOUT_DROPOUT_RUNS_SQL})
SELECT file_id, merchant_id, outcome, rows_loaded, coalesce(spikes, 0) AS spikes,
       coalesce(dropouts, 0) AS dropouts, coalesce(weak, 0) AS below_normal,
       hour_label AS top_spike_label, deviation_pct AS top_spike_pct,
       coalesce(outages, 0) AS outages, coalesce(missed, 0)::DECIMAL(20, 2) AS missed_sales,
       first_hour AS longest_outage_start, longest AS longest_outage_hours
FROM ({BULK_LOAD_INPUTS_SQL}) JOIN landing_files USING (file_id, layout)
LEFT JOIN (SELECT file_id, count(*) FILTER (anomaly_flag = 'SPIKE') AS spikes,
                  count(*) FILTER (anomaly_flag = 'DROPOUT') AS dropouts,
                  count(*) FILTER (anomaly_flag = 'BELOW_NORMAL') AS weak
           FROM flags GROUP BY 1) USING (file_id)
LEFT JOIN (SELECT DISTINCT ON (file_id) file_id, hour_label, deviation_pct FROM flags
           WHERE anomaly_flag = 'SPIKE' AND deviation_pct IS NOT NULL
           ORDER BY deviation_pct DESC, line_no) USING (file_id)
LEFT JOIN (SELECT terminal_id AS file_id, count(*) AS outages, sum(missed_sales) AS missed,
                  first(first_hour ORDER BY hours DESC, first_hour) AS first_hour,
                  max(hours) AS longest
           FROM runs GROUP BY 1) USING (file_id)
WHERE layout = 'checkout'"""
