"""Queries that refresh dashboards and register views for ad-hoc SQL."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import dashboards, views
from tillwatch.operators.rolling import TREND_COLUMNS
from tillwatch.plans.counts import MINUTE_ROLLING_AVERAGES_SQL, STATUS_SUMS_SQL
from tillwatch.plans.sql_parts import expand_template, exact_ratio_sql
from tillwatch.sources.store import Store


def publish_monitoring_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the two platform-wide per-minute views and return their joined results."""
    views.register_views(Store.fresh(spark, data_dir))
    return views.compare_views(spark)


_PLATFORM_ROLLING_AVG_TEMPLATE = (
    "avg(#) OVER (ORDER BY minute_ts ROWS 59 PRECEDING) AS #_rolling_avg_60m"
)
PUBLISH_MONITORING_VIEWS_SQL = f"""
SELECT *, {expand_template(_PLATFORM_ROLLING_AVG_TEMPLATE, TREND_COLUMNS)}
FROM (SELECT date_trunc('minute', ts) AS minute_ts, {STATUS_SUMS_SQL}
      FROM status_counts WHERE ts IS NOT NULL GROUP BY 1)"""


def hybrid_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the hybrid detector's dashboard and return its counters."""
    return dashboards.refresh_hybrid(Store.fresh(spark, data_dir))


HYBRID_DASHBOARD_REFRESH_SQL = """
SELECT 'alerts_by_level' AS card, alert_level AS label, count(*) AS total
FROM hybrid_verdicts WHERE is_anomaly GROUP BY 2
UNION ALL SELECT 'pending_notifications', 'all', count(*)
FROM hybrid_verdicts WHERE is_anomaly AND notified_at IS NULL
UNION ALL SELECT 'total_rows', 'all', count(*) FROM hybrid_verdicts"""


def volume_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the volume dashboard and return its four hourly series."""
    return dashboards.refresh_volumes(Store.fresh(spark, data_dir))


VOLUME_DASHBOARD_REFRESH_SQL = """
SELECT card, date_trunc('hour', ts) AS hour_ts, sum(tx_count)::BIGINT AS total
FROM (SELECT status AS card, ts, tx_count FROM status_counts WHERE status IN ('approved', 'denied')
      UNION ALL
      SELECT 'code_' || auth_code, ts, tx_count FROM auth_code_counts
      WHERE auth_code IN ('51', '59'))
WHERE ts IS NOT NULL GROUP BY 1, 2"""


def minute_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the per-minute dashboard and return each merchant's latest 60 minutes with data."""
    return dashboards.refresh_minutes(Store.fresh(spark, data_dir))


MINUTE_DASHBOARD_REFRESH_SQL = f"""
SELECT merchant_id, minute_ts,
       (row_number() OVER (PARTITION BY merchant_id ORDER BY minute_ts DESC))::INT AS place,
       * EXCLUDE (merchant_id, minute_ts)
FROM ({MINUTE_ROLLING_AVERAGES_SQL}) QUALIFY place <= 60"""


def ensemble_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ensemble detector's dashboard and return its summary metrics."""
    return dashboards.refresh_ensemble(Store.fresh(spark, data_dir))


_ENSEMBLE_LAG_MICROS_SQL = (
    "epoch_us((SELECT max(ts) FROM hybrid_verdicts)) - epoch_us(last_analysis)"
)
ENSEMBLE_DASHBOARD_REFRESH_SQL = f"""
SELECT *, {exact_ratio_sql(_ENSEMBLE_LAG_MICROS_SQL, "60000000", 18, 0)}::BIGINT AS lag_minutes,
       (SELECT count(*) FROM hybrid_verdicts
        WHERE alert_level = 'CRITICAL' AND ts > coalesce(last_analysis, '1970-01-01'))
       AS unreviewed_criticals
FROM (SELECT count(*) AS minutes_evaluated, count(*) FILTER (is_anomaly) AS anomalies,
             {exact_ratio_sql("100 * anomalies", "minutes_evaluated", 5, 2)} AS anomaly_rate_pct,
             count(*) FILTER (alert_level = 'NORMAL') AS normal_count,
             count(*) FILTER (alert_level = 'WARNING') AS warning_count,
             count(*) FILTER (alert_level = 'CRITICAL') AS critical_count,
             minutes_evaluated - normal_count - warning_count - critical_count AS other_count,
             max(ts) AS last_analysis
      FROM ensemble_verdicts)"""
