"""Alerting transformations: build deliveries from verdicts and commands, then apply receipts.

A *delivery* is one alert on one channel. Its ``outcome`` is ``queued`` until a receipt updates it
to ``sent`` or ``error``. Deliveries that cannot be attempted are ``unknown_channel`` or
``not_configured``. ``skipped``, ``no_channels`` and ``not_found`` mean no delivery was made.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    format_string,
    isnotnull,
    lit,
    lower,
    nullif,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillwatch.functions import messages
from tillwatch.functions.clock import time_text
from tillwatch.functions.json_text import format_entries
from tillwatch.operators.lookup import skew_join
from tillwatch.operators.ordered import top
from tillwatch.settings import AlertSettings
from tillwatch.vocabulary import CHANNELS

DEFAULT_CHANNEL = "console"
_ALERT_COLUMNS = (
    "merchant_id",
    "ts",
    "alert_level",
    "anomaly_score",
    "triggered_rules",
    "counts",
)


def with_latest_notified_at(
    verdicts: DataFrame, handled_alerts: DataFrame
) -> DataFrame:
    """Overwrite ``notified_at`` with the most recently written ``handled_at``, if any.

    An acknowledgement carries the ``write_no`` of the preceding delivery write. Among
    acknowledgements with the same ``write_no``, the most recently requested takes precedence.
    """
    latest_sql = (
        "max(struct(write_no, command_id IS NOT NULL, handled_at)).handled_at AS at"
    )
    latest = handled_alerts.groupBy(col("anomaly_id").alias("id")).agg(expr(latest_sql))
    joined = verdicts.join(latest, "id", "left")
    return joined.withColumn("notified_at", coalesce("at", "notified_at")).drop("at")


def with_settled_state(outbox: DataFrame, resolved_messages: DataFrame) -> DataFrame:
    """Overwrite each message's ``state`` with its resolved outcome, if any."""
    joined = outbox.join(
        resolved_messages.select("message_id", "outcome"), "message_id", "left"
    )
    return joined.withColumn("state", coalesce("outcome", "state")).drop("outcome")


def resolve_queued_messages(
    queued_messages: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return messages with a receipt at or after ``queued_at``, resolved by their latest receipt."""
    return (
        _with_last_receipt(queued_messages, receipts, "message_id")
        .filter("receipt.received_at >= queued_at")
        .withColumns(_receipt_columns())
    )


def pending(verdicts: DataFrame, min_level: str = "WARNING") -> DataFrame:
    """Return unnotified anomalies. Any ``min_level`` other than WARNING selects CRITICAL only."""
    levels = ["CRITICAL", "WARNING"] if min_level.upper() == "WARNING" else ["CRITICAL"]
    unnotified = verdicts.filter("is_anomaly AND notified_at IS NULL")
    return unnotified.filter(col("alert_level").isin(levels))


def top_pending_alerts(
    verdicts: DataFrame, min_level: str = "WARNING", limit: int = 50
) -> DataFrame:
    """Return the top pending alerts: critical first, then by descending score."""
    order = [(col("alert_level") == "CRITICAL").desc(), desc("anomaly_score"), "id"]
    return top(
        pending(verdicts, min_level).select("id", *_ALERT_COLUMNS), order, limit, 500
    )


def with_subject_and_body(verdicts: DataFrame) -> DataFrame:
    """Add the ``subject`` and plain-text ``body`` of each verdict's alert."""
    return verdicts.withColumns(
        {"subject": messages.subject(), "body": messages.body()}
    )


def with_chat_message(verdicts: DataFrame) -> DataFrame:
    """Add each verdict's chat message fields and the JSON ``payload`` built from them."""
    is_critical = col("alert_level") == "CRITICAL"
    severity = when(is_critical, "CRITICAL").otherwise("WARNING")
    return verdicts.withColumns(
        {
            "color": when(is_critical, messages.CRITICAL_COLOR).otherwise(
                messages.WARNING_COLOR
            ),
            "title": format_string("[%s] Transaction Anomaly", severity),
            "time_text": time_text("ts"),
            "score_text": col("anomaly_score").cast("string"),
            "rules_text": messages.rules_for_display("triggered_rules"),
            "counts_text": nullif(array_join(format_entries("counts"), " | "), lit("")),
        }
    ).withColumn("payload", messages.chat_payload())


def with_advice(verdicts: DataFrame, rules_col: str) -> DataFrame:
    """Add ``advice``, ``other_signals`` and ``recommendation`` from an array column of rules."""
    return verdicts.withColumns(
        {
            "advice": messages.advice("alert_level", rules_col),
            "other_signals": messages.other_signals("alert_level", rules_col),
        }
    ).withColumn("recommendation", messages.recommendation("advice", "other_signals"))


def _explode_channels(alerts: DataFrame, source: str, source_id_col: str) -> DataFrame:
    """Explode ``channels`` into deliveries. An alert with none gets one row with ``channel_no`` 0."""
    return (
        alerts.selectExpr("*", "posexplode_outer(channels) AS (position, channel)")
        .withColumn("channel_no", expr("coalesce(position + 1, 0)"))
        .withColumns(
            {
                "delivery_key": concat_ws(
                    "/", lit(source), source_id_col, "channel_no"
                ),
                "outcome": expr(
                    "coalesce(outcome, IF(channel_no = 0, 'no_channels', NULL))"
                ),
            }
        )
        .drop("channels", "position")
    )


def route_alerts(alerts: DataFrame, settings: AlertSettings) -> DataFrame:
    """Route pending verdicts to channels by level, marking those below ``min_score`` as skipped."""

    def to_channel_array(channels: Sequence[str]) -> Column:
        unique_names = dict.fromkeys(name.strip() for name in channels if name.strip())
        return array(*map(lit, unique_names)).cast("array<string>")

    meets_threshold = col("anomaly_score") >= settings.min_score
    by_level = when(
        col("alert_level") == "CRITICAL", to_channel_array(settings.critical_channels)
    )
    routed = alerts.select(
        col("id").alias("anomaly_id"),
        *_ALERT_COLUMNS,
        when(
            meets_threshold,
            by_level.otherwise(to_channel_array(settings.warning_channels)),
        ).alias("channels"),
        when(~meets_threshold, "skipped").alias("outcome"),
    )
    return _explode_channels(routed, "alert", "anomaly_id").fillna("none", "channel")


def commands_of_kind(commands: DataFrame, kind: str) -> DataFrame:
    """Return the commands of the given kind, deduplicated by ``command_id``."""
    return commands.filter(col("kind") == kind).dropDuplicates(["command_id"])


def build_requested_deliveries(
    send_commands: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Build the deliveries requested by operators, regardless of the verdict's level or score."""
    alert_details = verdicts.select(col("id").alias("anomaly_id"), *_ALERT_COLUMNS)
    has_verdict = isnotnull("alert_level")
    routed = skew_join(
        send_commands, alert_details, ["anomaly_id"], "left", "command_id"
    ).withColumns(
        {
            "channels": when(
                has_verdict, coalesce("channels", array(lit(DEFAULT_CHANNEL)))
            ),
            "outcome": when(~has_verdict, "not_found"),
        }
    )
    return _explode_channels(routed, "command", "command_id")


def _with_last_receipt(
    deliveries: DataFrame, receipts: DataFrame, id_col: str
) -> DataFrame:
    latest_receipts = receipts.groupBy(
        "anomaly_id", lower("channel").alias("medium")
    ).agg(
        expr(
            "max(struct(received_at, receipt_id, delivered, error_message)) AS receipt"
        )
    )
    normalized = deliveries.withColumn("medium", lower("channel"))
    return skew_join(
        normalized, latest_receipts, ["anomaly_id", "medium"], "left", spread_by=id_col
    )


def _receipt_columns() -> dict[str, Column]:
    return {
        "outcome": _receipt_outcome(),
        "receipt_id": col("receipt.receipt_id"),
        "error_message": expr("IF(receipt.delivered, NULL, receipt.error_message)"),
    }


def _receipt_outcome() -> Column:
    return expr(
        "CASE receipt.delivered WHEN true THEN 'sent' WHEN false THEN 'error' END"
    )


def build_initial_steps(
    deliveries: DataFrame, receipts: DataFrame, settings: AlertSettings
) -> DataFrame:
    """Build step 0 of each new delivery, with its message and current outcome."""
    is_configured = col("medium").isin(list(settings.configured_channels))
    channel_error = when(
        col("medium").isin(*CHANNELS), when(~is_configured, "not_configured")
    ).otherwise("unknown_channel")
    outcome = coalesce("outcome", channel_error, _receipt_outcome(), lit("queued"))
    with_receipts = _with_last_receipt(deliveries, receipts, "delivery_key")
    steps = with_subject_and_body(with_receipts).withColumn("outcome", outcome)
    if "slack" in settings.configured_channels:
        steps = with_chat_message(steps).withColumn(
            "body", expr("IF(medium = 'slack', payload, body)")
        )
    return steps.selectExpr(
        "*",
        "0 AS step",
        "outcome IN ('queued', 'sent', 'error') AS enqueued",
        "receipt.receipt_id",
        "IF(outcome = 'error', receipt.error_message, NULL) AS error_message",
    )


def get_unfinished_steps(steps: DataFrame, settings: AlertSettings) -> DataFrame:
    """Return the latest step of each delivery that is queued, or has failed and is due a retry."""
    superseded = steps.filter("step > 0").selectExpr("delivery_key", "step - 1 AS step")
    outcomes = ["queued", "error"] if settings.retry_failed else ["queued"]
    candidates = steps.filter(col("outcome").isin(outcomes))
    return candidates.join(superseded, ["delivery_key", "step"], "left_anti")


def build_next_steps(
    steps: DataFrame, receipts: DataFrame, settings: AlertSettings
) -> DataFrame:
    """Apply new receipts to the output of ``get_unfinished_steps``; optionally requeue failures."""
    updated = (
        _with_last_receipt(steps.filter("outcome = 'queued'"), receipts, "delivery_key")
        .filter("receipt IS NOT NULL AND NOT receipt.receipt_id <=> receipt_id")
        .withColumns(_receipt_columns())
        .select(steps.columns)
    )
    if settings.retry_failed:
        retry_cols = {"outcome": lit("queued"), "error_message": lit(None)}
        updated = updated.unionByName(
            steps.filter("outcome = 'error'").withColumns(retry_cols)
        )
    return updated.withColumns(
        {"step": col("step") + 1, "enqueued": col("outcome") == "queued"}
    )


def log_id(*key_cols: str) -> Column:
    """Derive an attempt's log entry ID by hashing its key, so the ID is stable across reruns.

    IDs start at 2^62 to avoid collisions with the sequential IDs of a legacy log.
    """
    return (shiftrightunsigned(xxhash64(*key_cols), 2) + 2**62).alias("id")


def to_log_entries(steps: DataFrame) -> DataFrame:
    """Select finished delivery attempts and convert them to the notification log schema."""
    finished = steps.filter(
        "outcome IN ('sent', 'error', 'unknown_channel', 'not_configured')"
    )
    return finished.selectExpr(
        "delivery_key",
        "step",
        "anomaly_id",
        "coalesce(channel, '') AS channel",
        "IF(outcome = 'sent', 'sent', 'error') AS status",
        "handled_at AS sent_at",
        "IF(outcome IN ('sent', 'error'), error_message, outcome) AS error_message",
    ).withColumn("id", log_id("delivery_key", "step"))
