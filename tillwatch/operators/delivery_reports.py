"""Reports on the notification log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, expr, to_date

from tillwatch.functions.clock import seconds_between
from tillwatch.operators.lookup import skew_join
from tillwatch.operators.ordered import top
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.session import checkpoint
from tillwatch.vocabulary import SERIES_KEY


def with_verdicts(log: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join each delivery attempt to its verdict."""
    verdict_details = verdicts.selectExpr(
        "id AS anomaly_id",
        "merchant_id",
        "alert_level",
        "anomaly_score",
        "ts AS anomaly_ts",
    )
    joined = skew_join(log, verdict_details, ["anomaly_id"], spread_by="id")
    return joined.select(*log.columns, *verdict_details.columns[1:])


def latest(attempts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recent attempts, ordered by ``sent_at`` descending with nulls last."""
    return top(attempts, [desc_nulls_last("sent_at"), desc("id")], limit, max_limit=500)


def daily_attempts(log: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count each day's delivery attempts, and the distinct verdicts they cover by severity."""
    attempts_per_verdict = (
        log.filter("sent_at IS NOT NULL")
        .groupBy(to_date("sent_at").alias("sent_day"), col("anomaly_id").alias("id"))
        .agg(
            count("*").alias("attempts"), expr("count_if(status = 'error') AS failures")
        )
    )
    return (
        attempts_per_verdict.join(verdicts, "id")
        .groupBy("sent_day")
        .agg(
            count("*").alias("notified"),
            expr("count_if(alert_level = 'CRITICAL') AS critical"),
            expr("count_if(alert_level != 'CRITICAL') AS warning"),
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failed_attempts"),
        )
    )


def delivery_latencies(log: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Summarize the seconds from anomaly to first successful delivery, per merchant and level."""
    keys = [*SERIES_KEY, "alert_level"]
    first_sent = (
        log.filter("status = 'sent'")
        .groupBy(col("anomaly_id").alias("id"))
        .agg(F.min("sent_at").alias("sent_at"))
    )
    latencies = checkpoint(
        verdicts.filter("is_anomaly")
        .join(first_sent, "id", "left")
        .select(*keys, seconds_between("sent_at", "ts").cast("double").alias("seconds"))
    )
    totals = latencies.groupBy(keys).agg(
        count("*").alias("anomalies"),
        count("seconds").alias("delivered"),
        expr("count_if(seconds <= 120) AS within_two_minutes"),
        F.max("seconds").alias("max_seconds"),
    )
    percentiles = {"median_seconds": 0.5, "p95_seconds": 0.95}
    return totals.join(
        exact_quantiles(latencies, keys, "seconds", percentiles), keys, "left"
    ).select(
        *keys,
        "anomalies",
        "delivered",
        "within_two_minutes",
        *percentiles,
        "max_seconds"
    )
