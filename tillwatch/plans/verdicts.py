"""Reports on the stored verdicts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import lookups
from tillwatch.operators import incidents, tuning, verdict_reports
from tillwatch.plans.sql_parts import (
    expand_template,
    exact_ratio_sql,
    top_n_sql,
    json_number_sql,
    json_object_sql,
)
from tillwatch.settings import HybridSettings
from tillwatch.sources.store import Store
from tillwatch.sources.tables import read_table
from tillwatch.vocabulary import MODEL_LABELS, MODELS, RISK_STATUSES, SCORED_STATUSES

_ALL_VERDICTS_SQL = """(SELECT 'hybrid' AS detector, * FROM hybrid_verdicts UNION ALL BY NAME
                      SELECT 'ensemble' AS detector, * FROM ensemble_verdicts)"""
_MODEL_SCORES_SQL = expand_template(
    f"{json_number_sql('model_scores', '#')} AS #", MODELS
)


def _read_hybrid_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hybrid_verdicts")


def _read_ensemble_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ensemble_verdicts")


def search_anomalies(
    spark: SparkSession,
    data_dir: str,
    level: str | None = "warning",
    start: str | None = "2026-02-24 00:00:00",
    end: str | None = "2026-03-03 14:00:00",
    only_anomalies: bool = True,
    limit: int = 100,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the highest-scoring hybrid anomalies, filtered by alert level and time range."""
    store = Store.at(spark, store_dir, data_dir)
    return lookups.search(store, level, start, end, only_anomalies, limit)


SEARCH_ANOMALIES_SQL = top_n_sql(
    "*",
    """hybrid_verdicts WHERE is_anomaly AND alert_level = 'WARNING'
                         AND ts BETWEEN '2026-02-24' AND '2026-03-03 14:00:00'""",
    "anomaly_score DESC, ts DESC, id",
    100,
)


def verdicts_with_pending_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hybrid verdicts referenced by pending commands, for review before the commands run."""
    commands_df = read_table(spark, data_dir, "alert_commands")
    return verdict_reports.filter_by_ids(
        _read_hybrid_verdicts(spark, data_dir), commands_df
    )


VERDICTS_WITH_PENDING_COMMANDS_SQL = """
SELECT * FROM hybrid_verdicts WHERE id IN (SELECT anomaly_id FROM alert_commands)"""


def detection_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize hybrid verdict counts, levels, scores, time range and notifications in one row."""
    return lookups.stats(Store.at(spark, store_dir, data_dir))


DETECTION_STATS_SQL = f"""
SELECT count(*) AS total_evaluated, sum(is_anomaly::INT)::BIGINT AS total_anomalies,
       sum((alert_level = 'CRITICAL')::INT)::BIGINT AS critical_count,
       sum((alert_level = 'WARNING')::INT)::BIGINT AS warning_count,
       {exact_ratio_sql("sum(anomaly_score) * 1000", "count(*) * 1000", 8, 4)} AS avg_score,
       max(anomaly_score) AS max_score, min(ts) AS first_evaluation, max(ts) AS last_evaluation,
       sum((notified_at IS NOT NULL)::INT)::BIGINT AS notified_count,
       sum((is_anomaly AND notified_at IS NULL)::INT)::BIGINT AS pending_notifications
FROM hybrid_verdicts"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hybrid scores in 20 equal-width buckets between 0 and 1."""
    return verdict_reports.score_histogram(_read_hybrid_verdicts(spark, data_dir))


SCORE_HISTOGRAM_SQL = """
SELECT CASE WHEN anomaly_score < 0 THEN 0 WHEN anomaly_score >= 1 THEN 21
            ELSE (anomaly_score * 1000)::INT // 50 + 1 END AS bucket, count(*) AS verdicts
FROM hybrid_verdicts GROUP BY 1"""


def score_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's full score time series, with rows numbered chronologically."""
    hybrid_df = verdict_reports.score_timeline(
        _read_hybrid_verdicts(spark, data_dir), "hybrid"
    )
    ensemble_df = verdict_reports.score_timeline(
        _read_ensemble_verdicts(spark, data_dir), "ensemble"
    )
    return hybrid_df.unionByName(ensemble_df)


SCORE_TIMELINES_SQL = f"""
SELECT detector, row_number() OVER (PARTITION BY detector ORDER BY ts, id) AS place,
       id, merchant_id, ts, anomaly_score::DOUBLE AS score
FROM {_ALL_VERDICTS_SQL}"""


def newest_hybrid_scores(
    spark: SparkSession, data_dir: str, limit: int = 3000
) -> DataFrame:
    """Return the most recent hybrid scores for a live chart."""
    return verdict_reports.timeline_head_or_tail(
        _read_hybrid_verdicts(spark, data_dir), limit, newest=True
    )


NEWEST_HYBRID_SCORES_SQL = top_n_sql(
    "id, merchant_id, ts, anomaly_score::DOUBLE AS score",
    "hybrid_verdicts",
    "ts DESC, id DESC",
    3000,
)


def top_critical_hybrid(
    spark: SparkSession, data_dir: str, limit: int = 40
) -> DataFrame:
    """Return the highest-scoring critical hybrid verdicts with their notification status."""
    return verdict_reports.top_hybrid_criticals(
        _read_hybrid_verdicts(spark, data_dir), limit
    )


TOP_CRITICAL_HYBRID_SQL = top_n_sql(
    "id, merchant_id, ts, anomaly_score, triggered_rules, notified_at IS NOT NULL AS notified",
    "hybrid_verdicts WHERE alert_level = 'CRITICAL'",
    "anomaly_score DESC, id",
    40,
)


def top_critical_ensemble(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the highest-scoring critical ensemble verdicts with their model scores and counts."""
    return verdict_reports.top_ensemble_criticals(
        _read_ensemble_verdicts(spark, data_dir), limit
    )


TOP_CRITICAL_ENSEMBLE_SQL = top_n_sql(
    f"id, merchant_id, ts, anomaly_score, {_MODEL_SCORES_SQL}, counts",
    "ensemble_verdicts WHERE alert_level = 'CRITICAL'",
    "anomaly_score DESC, id",
    50,
)


def model_score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four model scores for each ensemble anomaly."""
    return verdict_reports.anomaly_model_scores(
        _read_ensemble_verdicts(spark, data_dir)
    )


MODEL_SCORE_SERIES_SQL = f"""
SELECT id, merchant_id, ts, {_MODEL_SCORES_SQL} FROM ensemble_verdicts WHERE is_anomaly"""


def mean_score_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean score over ensemble anomalies to show which contributes most."""
    return verdict_reports.mean_model_scores(_read_ensemble_verdicts(spark, data_dir))


MEAN_SCORE_BY_MODEL_SQL = " UNION ALL ".join(f"""SELECT '{label}' AS model,
               {exact_ratio_sql(f"sum(({model} * 1e9)::BIGINT)", f"count({model}) * 1000000000", 12, 4)}
               AS avg_score
        FROM ({MODEL_SCORE_SERIES_SQL})""" for model, label in MODEL_LABELS.items())


def hourly_ensemble_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ensemble's critical and warning anomalies per hour."""
    return verdict_reports.hourly_alerts(_read_ensemble_verdicts(spark, data_dir))


_LEVEL_COUNTS_SQL = """count(*) FILTER (alert_level = 'CRITICAL') AS critical,
                   count(*) FILTER (alert_level = 'WARNING') AS warning"""
HOURLY_ENSEMBLE_ALERTS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_ts, {_LEVEL_COUNTS_SQL}
FROM ensemble_verdicts WHERE is_anomaly GROUP BY 1"""


def scoring_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize verdict and anomaly counts per detector and scoring run."""
    hybrid_df = verdict_reports.run_summaries(
        _read_hybrid_verdicts(spark, data_dir), "hybrid"
    )
    return hybrid_df.unionByName(
        verdict_reports.run_summaries(
            _read_ensemble_verdicts(spark, data_dir), "ensemble"
        )
    )


SCORING_RUN_SUMMARY_SQL = f"""
SELECT detector, evaluated_at, count(*) AS verdicts, count(*) FILTER (is_anomaly) AS anomalies,
       {exact_ratio_sql("100 * anomalies", "verdicts", 4, 1)} AS anomaly_pct, {_LEVEL_COUNTS_SQL},
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {_ALL_VERDICTS_SQL} WHERE evaluated_at IS NOT NULL GROUP BY 1, 2"""


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each merchant's closely spaced hybrid anomalies into incidents."""
    return incidents.group_into_incidents(_read_hybrid_verdicts(spark, data_dir))


ANOMALY_INCIDENTS_SQL = """
SELECT merchant_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS verdicts,
       count(*) FILTER (alert_level = 'CRITICAL') AS criticals,
       count(*) FILTER (notified_at IS NULL) AS pending,
       max(anomaly_score) AS peak_score, first(ts ORDER BY anomaly_score DESC, ts) AS peak_ts
FROM (SELECT *, count(*) FILTER (ts > previous + INTERVAL 5 MINUTES)
                OVER (PARTITION BY merchant_id ORDER BY ts, id) AS incident
      FROM (SELECT *, lag(ts) OVER (PARTITION BY merchant_id ORDER BY ts, id) AS previous
            FROM hybrid_verdicts WHERE is_anomaly))
GROUP BY merchant_id, incident"""


def retune_hybrid_levels(
    spark: SparkSession,
    data_dir: str,
    z_threshold: float = 3.0,
    z_weight: float = 0.7,
    warning_score: float = 0.55,
    critical_score: float = 0.8,
) -> DataFrame:
    """Recompute stored alert levels with stricter hybrid settings and flag those that differ."""
    settings = HybridSettings(z_threshold, z_weight, warning_score, critical_score)
    return tuning.regrade_hybrid(_read_hybrid_verdicts(spark, data_dir), settings)


RETUNE_HYBRID_LEVELS_SQL = f"""
SELECT id, {expand_template("coalesce(# > 3, false)::INT", RISK_STATUSES, " + ")} AS mandatory_count,
       greatest(round(0.07 * least(greatest({expand_template("abs(#)", SCORED_STATUSES)}, 0), 10)
                             ::DECIMAL(14, 12) + 0.3 * iso_score, 3),
                CASE WHEN mandatory_count > 1 THEN 0.8 WHEN mandatory_count = 1 THEN 0.55 END
       )::DECIMAL(6, 3) AS new_score,
       alert_level AS stored_level,
       CASE WHEN new_score >= 0.8 THEN 'CRITICAL' WHEN new_score >= 0.55 THEN 'WARNING'
            ELSE 'NORMAL' END AS new_level,
       new_level != alert_level AS changed
FROM (SELECT *, {expand_template(f"{json_number_sql('z_scores', '#')} AS #", SCORED_STATUSES)}
      FROM hybrid_verdicts WHERE iso_score IS NOT NULL AND {json_object_sql("z_scores")} IS NOT NULL)"""


def recalibrate_ensemble_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify stored ensemble verdicts using per-merchant min-max scaling and thresholds."""
    return tuning.regrade_ensemble(_read_ensemble_verdicts(spark, data_dir))


_MIN_MAX_SCALE_TEMPLATE = """if(max(#) OVER own - min(#) OVER own < 1e-10, 0,
                  (# - min(#) OVER own) / (max(#) OVER own - min(#) OVER own))"""
RECALIBRATE_ENSEMBLE_LEVELS_SQL = f"""
SELECT id, merchant_id, score,
       quantile_cont(score, 0.75) OVER (PARTITION BY merchant_id) AS warning_threshold,
       quantile_cont(score, 0.9) OVER (PARTITION BY merchant_id) AS critical_threshold,
       alert_level AS stored_level,
       CASE WHEN score > critical_threshold - 1e-9 THEN 'CRITICAL'
            WHEN score > warning_threshold - 1e-9 THEN 'WARNING' ELSE 'NORMAL' END AS new_level
FROM (SELECT *, ({expand_template(_MIN_MAX_SCALE_TEMPLATE, MODELS, " + ")}) / 4 AS score
      FROM (SELECT *, {_MODEL_SCORES_SQL} FROM ensemble_verdicts)
      WHERE {expand_template("# IS NOT NULL", MODELS, " AND ")}
      WINDOW own AS (PARTITION BY merchant_id))"""


def approx_adaptive_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ensemble's alert thresholds per day to monitor drift."""
    return tuning.daily_thresholds(_read_ensemble_verdicts(spark, data_dir))
