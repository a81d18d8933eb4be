"""Queries for alert formatting, dispatch and delivery tracking."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.functions.clock import timestamp_literal
from tillwatch.functions.messages import ADVICE_SENTENCES, rule_list
from tillwatch.jobs import alerts as alert_jobs
from tillwatch.jobs import lookups, pending
from tillwatch.operators import alerts, delivery_reports
from tillwatch.plans.sql_parts import top_n_sql, json_object_sql
from tillwatch.plans.verdicts import search_anomalies
from tillwatch.sources.store import Store
from tillwatch.sources.tables import read_table
from tillwatch.vocabulary import MANDATORY_RULES

_RULE_LIST = (
    "list_filter(string_split(coalesce(triggered_rules, ''), ', '), lambda r: r != '')"
)
_RULES_TEXT = f"coalesce(nullif(array_to_string({_RULE_LIST}, ', '), ''), 'N/A')"
_TIME_TEXT = "strftime(ts, '%Y-%m-%d %H:%M:%S')"
_MANDATORY = list(MANDATORY_RULES.values())
PENDING_FILTER = (
    "is_anomaly AND notified_at IS NULL AND alert_level IN ('CRITICAL', 'WARNING')"
)


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hybrid_verdicts")


def _read_notification_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notification_log")


def pending_alert_queue(
    spark: SparkSession,
    data_dir: str,
    min_level: str = "WARNING",
    limit: int = 50,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the highest-priority anomalies pending notification."""
    return lookups.queue(Store.at(spark, store_dir, data_dir), min_level, limit)


PENDING_ALERT_QUEUE_SQL = top_n_sql(
    "id, merchant_id, ts, alert_level, anomaly_score, triggered_rules, counts",
    f"hybrid_verdicts WHERE {PENDING_FILTER}",
    "alert_level, anomaly_score DESC, id",
    50,
)


def operator_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend actions for each hybrid verdict based on its alert level and triggered rules."""
    verdicts = _verdicts(spark, data_dir).withColumn(
        "rules", rule_list("triggered_rules")
    )
    return alerts.with_advice(verdicts, "rules").select(
        "id", "alert_level", "advice", "other_signals", "recommendation"
    )


_ADVICE_MAP_ENTRIES = ", ".join(
    f"'{code}': '{sentence}'" for code, sentence in ADVICE_SENTENCES.items()
)
ADVICE_SQL = f"""
if(alert_level = 'NORMAL', ['no_action'], list_filter([
    if('ALERT_DENIED_ABOVE_NORMAL' IN rules, 'review_denials', NULL),
    if('ALERT_FAILED_ABOVE_NORMAL' IN rules, 'check_connectivity', NULL),
    if(list_has_any(rules, {_MANDATORY[2:]}), 'review_reversals', NULL),
    if(list_has_any(rules, {_MANDATORY}), NULL, 'review_model_signals'),
    CASE alert_level WHEN 'CRITICAL' THEN 'escalate' WHEN 'WARNING' THEN 'monitor' END
], lambda code: code IS NOT NULL)) AS advice,
list_filter(rules, lambda r: alert_level != 'NORMAL' AND r NOT IN {_MANDATORY})[:5]
AS other_signals"""
RECOMMENDATION_SQL = f"""
array_to_string(list_transform(advice, lambda code: MAP {{{_ADVICE_MAP_ENTRIES}}}[code]), ' ')
|| if(len(other_signals) = 0, '', ' Other signals: ' || array_to_string(other_signals, ', ') || '.')
AS recommendation"""
OPERATOR_RECOMMENDATIONS_SQL = f"""
SELECT *, {RECOMMENDATION_SQL}
FROM (SELECT id, alert_level, {ADVICE_SQL}
      FROM (SELECT *, {_RULE_LIST} AS rules FROM hybrid_verdicts))"""


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert subject and plain-text body for each hybrid anomaly."""
    anomalies = _verdicts(spark, data_dir).filter("is_anomaly")
    return alerts.with_subject_and_body(anomalies).select("id", "subject", "body")


ALERT_MESSAGES_SQL = f"""
SELECT id, '[' || alert_level || '] Transaction Alert - ' || {_TIME_TEXT} AS subject,
       concat_ws(chr(10), '[' || alert_level || '] Transaction Anomaly Detected',
                 'Timestamp: ' || {_TIME_TEXT},
                 printf('Anomaly Score: %.3f', anomaly_score::DOUBLE),
                 'Triggered Rules: ' || {_RULES_TEXT},
                 if(len(json_keys({json_object_sql("counts")})) > 0, 'Counts: ' || counts, NULL)
       ) AS body
FROM hybrid_verdicts WHERE is_anomaly"""


def alert_chat_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a structured, colour-coded chat payload for each hybrid anomaly."""
    return alerts.with_chat_message(
        _verdicts(spark, data_dir).filter("is_anomaly")
    ).select(
        "id",
        "color",
        "title",
        "time_text",
        "score_text",
        "rules_text",
        "counts_text",
        "payload",
    )


def alert_dispatch_cycle(
    spark: SparkSession, data_dir: str, now: str = "2026-03-12 00:00:00"
) -> DataFrame:
    """Filter and route pending alerts, log each delivery and mark the verdicts as notified."""
    store = Store.fresh(spark, data_dir)
    alert_jobs.run_cycle(store, now=now)
    return store.read("deliveries").selectExpr(
        "anomaly_id",
        "channel",
        "alert_level",
        "outcome",
        "error_message",
        "handled_at AS notified_at",
    )


_LAST_RECEIPTS_SQL = """(
SELECT anomaly_id, lower(channel) AS medium, if(delivered, 'sent', 'error') AS result,
       error_message AS reply
FROM delivery_receipts
QUALIFY row_number() OVER (PARTITION BY anomaly_id, lower(channel)
                           ORDER BY received_at DESC, receipt_id DESC) = 1)"""
ALERT_DISPATCH_CYCLE_SQL = f"""
SELECT anomaly_id, medium AS channel, alert_level,
       CASE WHEN medium = 'none' THEN 'skipped' ELSE coalesce(result, 'queued') END AS outcome,
       if(outcome = 'error', reply, NULL) AS error_message, TIMESTAMP '2026-03-12' AS notified_at
FROM (SELECT id AS anomaly_id, alert_level,
             unnest(if(anomaly_score < 0.5, ['none'], ['console', 'email'])) AS medium
      FROM hybrid_verdicts WHERE {PENDING_FILTER})
LEFT JOIN {_LAST_RECEIPTS_SQL} USING (anomaly_id, medium)"""


def send_requested_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process operator requests to send specific verdicts through specific channels."""
    store = Store.fresh(spark, data_dir)
    alert_jobs.send_requested(store)
    attempts = store.read("deliveries").filter("outcome != 'no_channels'")
    return attempts.select(
        "command_id",
        "channel_no",
        "anomaly_id",
        "channel",
        "alert_level",
        "outcome",
        "error_message",
    )


SEND_REQUESTED_NOTIFICATIONS_SQL = f"""
WITH asked AS (
    SELECT DISTINCT command_id, anomaly_id, alert_level, coalesce(channels, ['console']) AS listed
    FROM alert_commands LEFT JOIN hybrid_verdicts ON id = anomaly_id WHERE kind = 'send')
SELECT command_id, channel_no::INT AS channel_no, anomaly_id, channel, alert_level,
       CASE WHEN medium = 'slack' THEN 'not_configured'
            WHEN coalesce(medium, '') NOT IN ('console', 'email') THEN 'unknown_channel'
            ELSE coalesce(result, 'queued') END AS outcome,
       if(outcome = 'error', reply, NULL) AS error_message
FROM (SELECT *, generate_subscripts(listed, 1) AS channel_no, unnest(listed) AS channel,
             lower(unnest(listed)) AS medium
      FROM asked WHERE alert_level IS NOT NULL)
LEFT JOIN {_LAST_RECEIPTS_SQL} USING (anomaly_id, medium)
UNION ALL
SELECT command_id, 0, anomaly_id, NULL, NULL, 'not_found', NULL
FROM asked WHERE alert_level IS NULL"""


def acknowledge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge operator acknowledgements into the hybrid verdicts and return the result."""
    store = Store.fresh(spark, data_dir)
    alert_jobs.acknowledge(store)
    ack_counts = (
        store.read("acknowledgements").groupBy(col("anomaly_id").alias("id")).count()
    )
    return (
        store.read("hybrid_verdicts")
        .join(ack_counts, "id", "left")
        .selectExpr(
            "id",
            "merchant_id",
            "ts",
            "alert_level",
            "notified_at",
            "coalesce(count, 0) AS acknowledgements",
            "is_anomaly AND notified_at IS NULL AS pending",
        )
    )


ACKNOWLEDGE_ALERTS_SQL = """
SELECT id, merchant_id, ts, alert_level, coalesce(latest, v.notified_at) AS notified_at,
       coalesce(commands, 0) AS acknowledgements,
       is_anomaly AND coalesce(latest, v.notified_at) IS NULL AS pending
FROM hybrid_verdicts v
LEFT JOIN (SELECT anomaly_id AS id, count(DISTINCT command_id) AS commands,
                  max(requested_at) AS latest
           FROM alert_commands WHERE kind = 'acknowledge' GROUP BY 1) USING (id)"""


def notification_history(
    spark: SparkSession, data_dir: str, limit: int = 100, store_dir: str | None = None
) -> DataFrame:
    """Return the latest delivery attempts joined to their verdicts."""
    return lookups.history(Store.at(spark, store_dir, data_dir), limit)


NOTIFICATION_HISTORY_SQL = top_n_sql(
    "n.*, merchant_id, alert_level, anomaly_score, ts AS anomaly_ts",
    "notification_log n JOIN hybrid_verdicts v ON v.id = anomaly_id",
    "sent_at DESC NULLS LAST, n.id DESC",
    100,
)


def dispatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of notified anomalies by severity and of failed delivery attempts."""
    return delivery_reports.daily_attempts(
        _read_notification_log(spark, data_dir), _verdicts(spark, data_dir)
    )


DISPATCH_SUMMARY_SQL = """
SELECT sent_at::DATE AS sent_day, count(DISTINCT v.id) AS notified,
       count(DISTINCT v.id) FILTER (alert_level = 'CRITICAL') AS critical,
       notified - critical AS warning, count(*) AS attempts,
       count(*) FILTER (status = 'error') AS failed_attempts
FROM notification_log JOIN hybrid_verdicts v ON v.id = anomaly_id
WHERE sent_at IS NOT NULL GROUP BY 1"""


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure alert delivery latency against the two-minute target."""
    return delivery_reports.delivery_latencies(
        _read_notification_log(spark, data_dir), _verdicts(spark, data_dir)
    )


ALERT_LATENCY_SQL = """
SELECT merchant_id, alert_level, count(*) AS anomalies, count(waited) AS delivered,
       count(*) FILTER (waited <= 120) AS within_two_minutes,
       quantile_cont(waited, 0.5) AS median_seconds, quantile_cont(waited, 0.95) AS p95_seconds,
       max(waited) AS max_seconds
FROM (SELECT *, (epoch_us((SELECT min(sent_at) FROM notification_log
                           WHERE anomaly_id = v.id AND status = 'sent')) - epoch_us(ts)) / 1e6
                AS waited
      FROM hybrid_verdicts v WHERE is_anomaly)
GROUP BY 1, 2"""


def settle_queued_deliveries(
    spark: SparkSession, data_dir: str, now: str = "2026-03-12 00:00:00"
) -> DataFrame:
    """Reconcile previously queued messages with new delivery receipts and return their outcomes."""
    store = Store.fresh(spark, data_dir)
    queued_df = alert_jobs.queued_messages(store.read("alert_outbox"))
    alert_jobs.settle_outbox(store, now)
    receipts = store.read("settled_messages").select("message_id", "receipt_id")
    new_log_entries = (
        store.table("notification_log").added().drop("anomaly_id", "channel")
    )
    return queued_df.join(
        receipts.join(new_log_entries, "message_id"), "message_id", "left"
    ).selectExpr(
        "message_id",
        "anomaly_id",
        "channel",
        "coalesce(status, 'queued') AS outcome",
        "receipt_id",
        "error_message",
        "id AS log_id",
        "sent_at",
    )


def _collect_ordered_ids(ranked_df: DataFrame) -> Column:
    return ranked_df.selectExpr(
        "sort_array(collect_list(struct(place, id))).id"
    ).scalar()


def queue_after_batch(
    store: Store, pending_before: DataFrame, batch_day: date | None
) -> DataFrame:
    """Return one row with a daily batch's pending-alert changes, queue IDs and search results."""
    search_results = search_anomalies(
        store.spark, store.data_dir, store_dir=store.root
    ).selectExpr(
        "sort_array(collect_list(struct(place, id, notified_at IS NULL AS unhandled)))"
    )
    return (
        pending.turnover(pending_before, pending.current(store))
        .select(
            lit(batch_day).cast("date").alias("batch_day"),
            "*",
            _collect_ordered_ids(lookups.queue(store)).alias("queue_ids"),
            search_results.scalar().alias("hits"),
        )
        .selectExpr(
            "* EXCEPT (hits)",
            "hits.id AS search_ids",
            "bigint(size(filter(hits, hit -> hit.unhandled))) AS search_unhandled",
        )
    )


def _snapshot_operator_lookups(store: Store, stage: str, now: str) -> DataFrame:
    def count_rows(df: DataFrame) -> Column:
        return df.selectExpr("count(*)").scalar()

    search_results = search_anomalies(store.spark, store.data_dir, store_dir=store.root)
    attempts = lookups.attempts(store)
    return lookups.stats(store).select(
        lit(stage).alias("stage"),
        "notified_count",
        "pending_notifications",
        _collect_ordered_ids(lookups.queue(store)).alias("queue_ids"),
        _collect_ordered_ids(search_results.filter("notified_at IS NULL")).alias(
            "unnotified_hits"
        ),
        count_rows(
            lookups.history(store).filter(col("sent_at") == timestamp_literal(now))
        ).alias("history_new"),
        count_rows(attempts).alias("attempts"),
        count_rows(attempts.filter("status = 'error'")).alias("failed_attempts"),
    )


def serve_live_lookups(
    spark: SparkSession, data_dir: str, now: str = "2026-03-12 00:00:00"
) -> DataFrame:
    """Snapshot one store's operator lookups initially and after acknowledge, send and dispatch."""
    store = Store.fresh(spark, data_dir)
    snapshots = [_snapshot_operator_lookups(store, "start", now)]
    alert_jobs.acknowledge(store)
    snapshots.append(_snapshot_operator_lookups(store, "acknowledged", now))
    alert_jobs.send_requested(store, now=now)
    snapshots.append(_snapshot_operator_lookups(store, "sent", now))
    alert_jobs.run_cycle(store, now=now)
    snapshots.append(_snapshot_operator_lookups(store, "dispatched", now))
    return reduce(DataFrame.union, snapshots)
