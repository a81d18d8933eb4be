"""Z-scores and mandatory rules over historical data, and the analyses built on them."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import incidents, rules, tuning
from tillwatch.plans.baselines import STATUS_BASELINES_SQL
from tillwatch.plans.counts import (
    AUTH_CODE_PROFILE_SQL,
    MINUTE_STATUS_PIVOT_SQL,
    STATUS_MEAN_PIVOT_SQL,
)
from tillwatch.plans.sql_parts import expand_template
from tillwatch.sources.tables import read_table
from tillwatch.vocabulary import RISK_STATUSES, SCORED_STATUSES, SERIES_KEY, STATUSES

MEAN_PIVOT_SQL = f"""
SELECT merchant_id, ts, sum(mean_count) AS total,
       {expand_template("coalesce(max(mean_count) FILTER (status = '#'), 0) AS #", STATUSES)}
FROM ({STATUS_MEAN_PIVOT_SQL}) GROUP BY 1, 2"""

_Z_SCORES_SQL = f"""
SELECT merchant_id, ts, {
    expand_template("max((mean_count - mean) / nullif(std, 0)) FILTER (status = '#') AS z_#", SCORED_STATUSES)
}
FROM ({STATUS_MEAN_PIVOT_SQL}) JOIN ({STATUS_BASELINES_SQL}) USING (merchant_id, status)
GROUP BY 1, 2"""

_TRIGGERED_RULE_COUNT_SQL = expand_template(
    "coalesce(z_# > 2.5 + 1e-9, false)::INT", RISK_STATUSES, " + "
)

RULE_SIGNALS_SQL = f"""
list_filter([{expand_template("if(z_# > 2.5, upper('ALERT_#_ABOVE_NORMAL'), NULL)", RISK_STATUSES)},
             if(z_approved < -2.5,
                printf('approved_drop_zscore_%.1f', round(z_approved, 1)), NULL)],
            lambda rule: rule IS NOT NULL) AS triggered_rules,
{_TRIGGERED_RULE_COUNT_SQL} AS mandatory_count,
least(greatest({expand_template("abs(round(z_#, 2))", SCORED_STATUSES)}, 0) / 10, 1)::DECIMAL(6, 3)
AS z_component"""

RULE_ONLY_VERDICT_SQL = """
greatest(round(0.6 * z_component + 0.2, 3),
         CASE WHEN mandatory_count > 1 THEN 0.75 WHEN mandatory_count = 1 THEN 0.5 END
)::DECIMAL(6, 3) AS anomaly_score,
CASE WHEN anomaly_score >= 0.75 THEN 'CRITICAL' WHEN anomaly_score >= 0.5 THEN 'WARNING'
     ELSE 'NORMAL' END AS alert_level"""


def _compute_history_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.history_z_scores(read_table(spark, data_dir, "status_counts"))


def status_zscore_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores per merchant and timestamp, flagging triggered rules and approval drops."""
    return rules.with_signals(_compute_history_z_scores(spark, data_dir)).select(
        *SERIES_KEY,
        "ts",
        *rules.Z_COLUMNS,
        "triggered_rules",
        "mandatory_count",
        "z_component",
    )


STATUS_ZSCORE_RULES_SQL = f"""
SELECT * REPLACE ({expand_template("round(z_#, 2) AS z_#", SCORED_STATUSES)})
FROM (SELECT *, {RULE_SIGNALS_SQL} FROM ({_Z_SCORES_SQL}))"""


def rule_score_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute for abnormal denials, failures or reversals and assign an alert level."""
    return rules.rule_verdicts(_compute_history_z_scores(spark, data_dir)).select(
        *SERIES_KEY,
        "ts",
        "triggered_rules",
        "anomaly_score",
        "alert_level",
        "is_anomaly",
    )


RULE_SCORE_MINUTES_SQL = f"""
SELECT merchant_id, ts, triggered_rules, {RULE_ONLY_VERDICT_SQL}, alert_level != 'NORMAL' AS is_anomaly
FROM ({STATUS_ZSCORE_RULES_SQL})"""


def replay_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the mandatory rules, comparing point-in-time and full-history baselines."""
    return tuning.replay_rules(read_table(spark, data_dir, "status_counts"))


_EXPANDING_Z_SCORE_TEMPLATE = """if(min(#) OVER past < max(#) OVER past,
                  (# - avg(#) OVER past) / stddev_samp(#) OVER past, NULL) AS z_#"""
REPLAY_RULE_ALERTS_SQL = f"""
SELECT so_far.*, {_TRIGGERED_RULE_COUNT_SQL} AS mandatory_count, hindsight_count
FROM (SELECT merchant_id, ts, {expand_template(_EXPANDING_Z_SCORE_TEMPLATE, RISK_STATUSES)} FROM ({MEAN_PIVOT_SQL})
      WINDOW past AS (PARTITION BY merchant_id ORDER BY ts)) so_far
JOIN (SELECT merchant_id, ts, {_TRIGGERED_RULE_COUNT_SQL} AS hindsight_count FROM ({_Z_SCORES_SQL}))
USING (merchant_id, ts)"""


def z_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each candidate z-score threshold would raise."""
    return tuning.threshold_sweep(_compute_history_z_scores(spark, data_dir))


_THRESHOLD_COUNTS_TEMPLATE = f"""
SELECT ?::DECIMAL(2, 1) AS threshold, count(*) AS timestamps,
       {expand_template("count(*) FILTER (z_# > ? + 1e-9) AS #", RISK_STATUSES)},
       count(*) FILTER (fired = 1) AS one_rule, count(*) FILTER (fired > 1) AS several_rules,
       count(*) FILTER (-z_approved > ? + 1e-9) AS approved_drops,
       count(DISTINCT merchant_id) FILTER (fired > 0) AS merchants_alerted
FROM (SELECT *, {_TRIGGERED_RULE_COUNT_SQL.replace("2.5", "?")} AS fired FROM z)""".replace(
    "?", "#"
)
Z_THRESHOLD_SWEEP_SQL = f"""
WITH z AS MATERIALIZED ({_Z_SCORES_SQL})
{expand_template(_THRESHOLD_COUNTS_TEMPLATE, ["1.5", "2.0", "2.5", "3.0", "4.0", "5.0"], " UNION ALL ")}"""


def denial_spike_auth_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each denial spike with its more likely cause: insufficient funds or suspected fraud."""
    return incidents.denial_causes(
        read_table(spark, data_dir, "status_counts"),
        read_table(spark, data_dir, "auth_code_counts"),
    )


DENIAL_SPIKE_AUTH_CODES_SQL = f"""
WITH profile AS ({AUTH_CODE_PROFILE_SQL})
SELECT merchant_id, minute_ts, denied, auth_51, auth_59, usual_51, usual_59,
       CASE sign(auth_59 - auth_51) WHEN 1 THEN 'suspected_fraud' WHEN -1 THEN 'insufficient_funds'
                                    WHEN 0 THEN 'undecided' ELSE 'no_auth_data' END AS cause
FROM (SELECT DISTINCT merchant_id, date_trunc('minute', ts) AS minute_ts
      FROM ({_Z_SCORES_SQL}) WHERE z_denied > 2.5)
JOIN ({MINUTE_STATUS_PIVOT_SQL}) USING (merchant_id, minute_ts)
LEFT JOIN profile USING (merchant_id, minute_ts)
LEFT JOIN (SELECT merchant_id, avg(auth_51) AS usual_51, avg(auth_59) AS usual_59
           FROM profile GROUP BY 1) USING (merchant_id)"""


def platform_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all merchants as one series to separate platform-wide from merchant-level incidents."""
    return incidents.platform_verdicts(read_table(spark, data_dir, "status_counts"))


_PLATFORM_Z_SCORE_TEMPLATE = (
    "(sum(#) - avg(sum(#)) OVER ()) / nullif(stddev_samp(sum(#)) OVER (), 0) AS z_#"
)
PLATFORM_RULE_ALERTS_SQL = f"""
SELECT minute_ts, merchants, coalesce(alerting, 0) AS merchants_alerting, triggered_rules,
       {RULE_ONLY_VERDICT_SQL}
FROM (SELECT *, {RULE_SIGNALS_SQL}
      FROM (SELECT minute_ts, count(*) AS merchants, {expand_template(_PLATFORM_Z_SCORE_TEMPLATE, SCORED_STATUSES)}
            FROM ({MINUTE_STATUS_PIVOT_SQL}) GROUP BY 1))
LEFT JOIN (SELECT date_trunc('minute', ts) AS minute_ts, count(DISTINCT merchant_id) AS alerting
           FROM ({STATUS_ZSCORE_RULES_SQL}) WHERE mandatory_count > 0 GROUP BY 1)
USING (minute_ts)"""
