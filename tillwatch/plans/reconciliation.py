"""Reconcile the stored verdicts of the hybrid and ensemble detectors."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import reconcile
from tillwatch.plans.sql_parts import exact_ratio_sql, top_n_sql, json_object_sql
from tillwatch.sources.tables import read_table


def _verdicts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, f"{name}_verdicts")
        for name in ("hybrid", "ensemble")
    ]


def verdict_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hybrid verdicts with no ensemble verdict for the same merchant and timestamp."""
    return reconcile.gaps(*_verdicts(spark, data_dir))


VERDICT_GAPS_SQL = """
SELECT id, merchant_id, ts, anomaly_score, alert_level, is_anomaly, counts
FROM hybrid_verdicts ANTI JOIN ensemble_verdicts USING (merchant_id, ts)"""


def detector_hourly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two detectors' mean scores per merchant and hour."""
    return reconcile.hourly_comparison(*_verdicts(spark, data_dir))


DETECTOR_HOURLY_COMPARISON_SQL = """
SELECT merchant_id, date_trunc('hour', ts) AS hour_ts,
       avg(by_hybrid) AS hybrid_score, avg(by_ensemble) AS ensemble_score
FROM (SELECT merchant_id, ts, anomaly_score AS by_hybrid FROM hybrid_verdicts UNION ALL BY NAME
      SELECT merchant_id, ts, anomaly_score AS by_ensemble FROM ensemble_verdicts)
GROUP BY 1, 2"""


def detector_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble's watermark lag and unreviewed critical verdict count per merchant."""
    return reconcile.lag_by_merchant(*_verdicts(spark, data_dir))


_ENSEMBLE_WATERMARKS_SQL = (
    "(SELECT merchant_id, max(ts) AS ensemble_mark FROM ensemble_verdicts GROUP BY 1)"
)
_UNREVIEWED_CRITICAL_PREDICATE = (
    "alert_level = 'CRITICAL' AND ts > coalesce(ensemble_mark, '1970-01-01')"
)
DETECTOR_LAG_SQL = f"""
SELECT merchant_id, max(ts) AS hybrid_mark, ensemble_mark,
       {exact_ratio_sql("epoch_us(max(ts)) - epoch_us(ensemble_mark)", "60000000", 18, 0)}::BIGINT
       AS lag_minutes,
       count(*) FILTER ({_UNREVIEWED_CRITICAL_PREDICATE}) AS unreviewed_criticals
FROM hybrid_verdicts FULL JOIN {_ENSEMBLE_WATERMARKS_SQL} USING (merchant_id)
GROUP BY merchant_id, ensemble_mark"""


def unreviewed_criticals(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the latest critical hybrid verdicts past their merchant's ensemble watermark."""
    return reconcile.newest_unreviewed(*_verdicts(spark, data_dir), limit)


UNREVIEWED_CRITICALS_SQL = top_n_sql(
    "id, merchant_id, ts, anomaly_score, triggered_rules",
    f"hybrid_verdicts LEFT JOIN {_ENSEMBLE_WATERMARKS_SQL} USING (merchant_id) WHERE {_UNREVIEWED_CRITICAL_PREDICATE}",
    "ts DESC, id",
    50,
)


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the alert levels that the two detectors assigned to the same minutes."""
    return reconcile.agreement(*_verdicts(spark, data_dir))


_QUALIFY_LATEST_VERDICT = "QUALIFY id = max(id) OVER (PARTITION BY merchant_id, ts)"
DETECTOR_AGREEMENT_SQL = f"""
SELECT h.alert_level AS hybrid_level, e.alert_level AS ensemble_level, count(*) AS pairs,
       count(*) / sum(count(*)) OVER () AS share,
       avg(abs(h.anomaly_score - e.anomaly_score)) AS mean_score_gap
FROM (SELECT * FROM hybrid_verdicts {_QUALIFY_LATEST_VERDICT}) h
JOIN (SELECT * FROM ensemble_verdicts {_QUALIFY_LATEST_VERDICT}) e USING (merchant_id, ts)
WHERE NOT coalesce(json_exists({json_object_sql("model_scores")}, '$.synced_from'), false)
GROUP BY 1, 2"""
