"""Batch processing of evaluation requests, each covering a single minute."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import requests
from tillwatch.plans.alerts import ADVICE_SQL, RECOMMENDATION_SQL
from tillwatch.plans.baselines import STATUS_BASELINES_SQL
from tillwatch.plans.rules import RULE_ONLY_VERDICT_SQL, RULE_SIGNALS_SQL
from tillwatch.plans.sql_parts import expand_template, json_object_sql
from tillwatch.sources.store import Store
from tillwatch.vocabulary import SCORED_STATUSES, STATUSES


def validate_evaluation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw request into six typed counts, or a rejection reason if it is invalid."""
    return requests.validate(Store.fresh(spark, data_dir))


_PARSE_COUNT_TEMPLATE = r"""CASE
    WHEN NOT json_exists(j, '$.#') THEN 0
    WHEN json_type(j, '$.#') = 'VARCHAR' AND NOT regexp_full_match(j ->> '$.#', '\d+') THEN NULL
    WHEN TRY_CAST(j ->> '$.#' AS DOUBLE) >= 0 AND TRY_CAST(j ->> '$.#' AS DOUBLE) % 1 = 0
    THEN TRY_CAST(TRY_CAST(j ->> '$.#' AS DOUBLE) AS INT) END AS #"""
VALIDATE_EVALUATION_REQUESTS_SQL = f"""
SELECT request_id, merchant_id, reject_reason,
       {expand_template("if(reject_reason IS NULL, #, NULL) AS #", ["ts_text", *STATUSES])}
FROM (SELECT *, CASE WHEN j IS NULL THEN 'bad_body'
                     WHEN json_type(j, '$.timestamp') NOT IN ('VARCHAR', 'NULL')
                     THEN 'bad_timestamp'
                     WHEN {expand_template("# IS NULL", STATUSES, " OR ")} THEN 'bad_count'
                END AS reject_reason
      FROM (SELECT *, {expand_template(_PARSE_COUNT_TEMPLATE, STATUSES)},
                   coalesce(nullif(j ->> '$.timestamp', ''),
                            strftime(received_at, '%Y-%m-%dT%H:%M:%S')) AS ts_text
            FROM (SELECT DISTINCT *, {json_object_sql("body")} AS j FROM evaluation_requests)))"""


def evaluate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request against its merchant's baselines and add an operator recommendation."""
    return requests.evaluate(Store.fresh(spark, data_dir))


_Z_SCORE_TEMPLATE = "max((# - mean) / nullif(std, 0)) FILTER (status = '#') AS z_#"
EVALUATE_REQUESTS_SQL = f"""
WITH checked AS ({VALIDATE_EVALUATION_REQUESTS_SQL}),
z AS (SELECT request_id, ts_text, {expand_template(_Z_SCORE_TEMPLATE, SCORED_STATUSES)}
      FROM checked JOIN ({STATUS_BASELINES_SQL}) USING (merchant_id)
      WHERE reject_reason IS NULL GROUP BY 1, 2),
judged AS (SELECT *, triggered_rules AS rules, {RULE_ONLY_VERDICT_SQL} FROM (SELECT *, {RULE_SIGNALS_SQL} FROM z)),
advised AS (SELECT *, {RECOMMENDATION_SQL} FROM (SELECT *, {ADVICE_SQL} FROM judged))
SELECT request_id, merchant_id,
       CASE WHEN reject_reason IS NOT NULL THEN 'rejected' WHEN advice IS NULL THEN 'no_model'
            ELSE 'scored' END AS outcome,
       advised.ts_text, triggered_rules, z_component, anomaly_score, alert_level,
       alert_level != 'NORMAL' AS is_anomaly, advice, recommendation
FROM checked LEFT JOIN advised USING (request_id)"""


def immediate_alert_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue one alert per anomalous request and channel, skipping gating, routing and logging."""
    return requests.enqueue_immediate_alerts(Store.fresh(spark, data_dir))


IMMEDIATE_ALERT_FANOUT_SQL = f"""
SELECT request_id, unnest(['console', 'slack', 'email']) AS channel, merchant_id, ts_text,
       anomaly_score, alert_level, triggered_rules
FROM ({EVALUATE_REQUESTS_SQL}) WHERE is_anomaly"""
