"""Lookups and aggregations over stored hybrid and ensemble verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, expr, get, lit

from tillwatch.functions.clock import period_start
from tillwatch.functions.json_text import extract_doubles
from tillwatch.functions.numbers import percentage
from tillwatch.operators.ordered import with_row_numbers, top
from tillwatch.operators.volume_reports import TimeBound, filter_time_range
from tillwatch.vocabulary import MODEL_LABELS, MODELS


def count_level(level: str) -> Column:
    """Return an aggregate expression that counts rows with exactly this alert level."""
    return expr(f"count_if(alert_level = '{level}')")


def with_model_scores(verdicts: DataFrame) -> DataFrame:
    """Parse ``model_scores`` into one column per model; missing or non-numeric scores are null."""
    return (
        verdicts.withColumn("_scores", extract_doubles("model_scores", MODELS))
        .withColumns(
            {model: get("_scores", index) for index, model in enumerate(MODELS)}
        )
        .drop("_scores")
    )


def filter_by_ids(verdicts: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return verdicts whose ``id`` is in ``ids_df.anomaly_id``, without duplicating rows."""
    return verdicts.join(
        ids_df.selectExpr("anomaly_id AS id").distinct(), "id", "left_semi"
    )


def search(
    verdicts: DataFrame,
    level: str | None = None,
    start: TimeBound = None,
    end: TimeBound = None,
    only_anomalies: bool = True,
    limit: int = 100,
) -> DataFrame:
    """Return the top-scoring verdicts, optionally filtered by level (case-insensitive) and time."""
    if only_anomalies:
        verdicts = verdicts.filter("is_anomaly")
    if level:
        verdicts = verdicts.filter(col("alert_level") == level.upper())
    sort_keys = [desc("anomaly_score"), desc("ts"), "id"]
    return top(
        filter_time_range(verdicts, start, end), sort_keys, limit, max_limit=2000
    )


def _top_criticals(verdicts: DataFrame, limit: int) -> DataFrame:
    return top(
        verdicts.filter("alert_level = 'CRITICAL'"),
        [desc("anomaly_score"), "id"],
        limit,
    )


def top_hybrid_criticals(verdicts: DataFrame, limit: int = 40) -> DataFrame:
    """Return the top-scoring critical hybrid verdicts with their notification status."""
    return _top_criticals(verdicts, limit).selectExpr(
        "place",
        "id",
        "merchant_id",
        "ts",
        "anomaly_score",
        "triggered_rules",
        "notified_at IS NOT NULL AS notified",
    )


def top_ensemble_criticals(verdicts: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top-scoring critical ensemble verdicts with model scores and feature snapshots."""
    return with_model_scores(_top_criticals(verdicts, limit)).select(
        "place", "id", "merchant_id", "ts", "anomaly_score", *MODELS, "counts"
    )


def detection_stats(verdicts: DataFrame) -> DataFrame:
    """Summarise hybrid verdicts in one row. For empty input, only the row count is non-null."""

    def count_matching(condition: str) -> Column:
        return expr(f"sum(IF({condition}, 1, 0))")

    mean_score_expr = "try_divide(sum(anomaly_score), count(*))"
    return verdicts.agg(
        count("*").alias("total_evaluated"),
        count_matching("is_anomaly").alias("total_anomalies"),
        count_matching("alert_level = 'CRITICAL'").alias("critical_count"),
        count_matching("alert_level = 'WARNING'").alias("warning_count"),
        expr(f"CAST({mean_score_expr} AS DECIMAL(8, 4)) AS avg_score"),
        F.max("anomaly_score").alias("max_score"),
        F.min("ts").alias("first_evaluation"),
        F.max("ts").alias("last_evaluation"),
        count_matching("notified_at IS NOT NULL").alias("notified_count"),
        count_matching("is_anomaly AND notified_at IS NULL").alias(
            "pending_notifications"
        ),
    )


def level_counts(verdicts: DataFrame, only_anomalies: bool = False) -> DataFrame:
    """Count verdicts per stored alert level as ``total``."""
    filtered_df = verdicts.filter("is_anomaly") if only_anomalies else verdicts
    return filtered_df.groupBy("alert_level").agg(count("*").alias("total"))


def hybrid_counters(verdicts: DataFrame) -> DataFrame:
    """Return labelled counts of anomalies per level, pending notifications and total rows."""
    by_level_df = level_counts(verdicts, only_anomalies=True).selectExpr(
        "'alerts_by_level' AS card", "alert_level AS label", "total"
    )
    totals_df = verdicts.selectExpr(
        "'all' AS label",
        "count_if(is_anomaly AND notified_at IS NULL) AS pending_notifications",
        "count(*) AS total_rows",
    )
    return by_level_df.unionByName(totals_df.unpivot("label", None, "card", "total"))


def score_histogram(verdicts: DataFrame, num_buckets: int = 20) -> DataFrame:
    """Count scores in 1-based, equal-width buckets over [0, 1), plus underflow and overflow."""
    bucket_expr = f"int(least(greatest(floor(anomaly_score * {num_buckets}), -1), {num_buckets}) + 1) AS bucket"
    return verdicts.groupBy(expr(bucket_expr)).agg(count("*").alias("verdicts"))


def _timeline_points(verdicts: DataFrame) -> DataFrame:
    return verdicts.selectExpr(
        "id", "merchant_id", "ts", "double(anomaly_score) AS score"
    )


def score_timeline(verdicts: DataFrame, detector: str) -> DataFrame:
    """Return all scores with chronological row numbers for chart pagination."""
    points_df = _timeline_points(verdicts)
    return with_row_numbers(points_df, "place", ["ts", "id"]).select(
        lit(detector).alias("detector"), "place", *points_df.columns
    )


def timeline_head_or_tail(
    verdicts: DataFrame, limit: int = 3000, newest: bool = False
) -> DataFrame:
    """Return the oldest or newest ``limit`` scores without a full sort."""
    direction = desc if newest else asc
    return top(_timeline_points(verdicts), [direction("ts"), direction("id")], limit)


def anomaly_model_scores(verdicts: DataFrame) -> DataFrame:
    """Return the four model scores for each ensemble anomaly."""
    return with_model_scores(verdicts.filter("is_anomaly")).select(
        "id", "merchant_id", "ts", *MODELS
    )


def mean_model_scores(verdicts: DataFrame) -> DataFrame:
    """Average each model's score over ensemble anomalies in one scan. Always returns four rows."""

    def mean_score(model: str) -> Column:
        # Sum as decimals so that rounding does not depend on row order.
        sum_expr = f"sum(try_cast({model} AS DECIMAL(22, 12)))"
        return expr(
            f"try_cast(try_divide({sum_expr}, count({model})) AS DECIMAL(12, 4))"
        )

    agg_exprs = [
        mean_score(model).alias(label) for model, label in MODEL_LABELS.items()
    ]
    return (
        anomaly_model_scores(verdicts)
        .agg(*agg_exprs)
        .unpivot([], None, "model", "avg_score")
    )


def hourly_alerts(verdicts: DataFrame) -> DataFrame:
    """Count critical and warning anomalies per hour."""
    return (
        verdicts.filter("is_anomaly")
        .withColumn("hour_ts", period_start("ts", "1 hour"))
        .groupBy("hour_ts")
        .agg(
            count_level("CRITICAL").alias("critical"),
            count_level("WARNING").alias("warning"),
        )
    )


def run_metrics() -> list[Column]:
    """Return aggregate expressions for a scoring run's verdict counts and anomaly rate."""
    return [
        count("*").alias("verdicts"),
        count_if("is_anomaly").alias("anomalies"),
        percentage("count_if(is_anomaly)", "count(*)", places=1).alias("anomaly_pct"),
        count_level("CRITICAL").alias("critical"),
        count_level("WARNING").alias("warning"),
    ]


def run_summaries(verdicts: DataFrame, detector: str) -> DataFrame:
    """Return ``run_metrics`` and the time range of each past run, keyed by ``evaluated_at``."""
    return (
        verdicts.filter("evaluated_at IS NOT NULL")
        .groupBy(lit(detector).alias("detector"), "evaluated_at")
        .agg(
            *run_metrics(), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        )
    )
