"""Analyze anomalies: incident duration, likely cause and platform-wide impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, expr, lit

from tillwatch.functions import scoring
from tillwatch.functions.clock import period_start
from tillwatch.operators.baselines import baseline_columns, scoring_baselines
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.ordered import merge_adjacent_spans
from tillwatch.operators.pivots import auth_profile, means_and_sums
from tillwatch.operators.rules import rule_verdicts, with_z_scores
from tillwatch.session import checkpoint
from tillwatch.settings import HybridSettings
from tillwatch.vocabulary import SCORED_STATUSES, SERIES_KEY


def group_into_incidents(verdicts: DataFrame, max_gap: str = "5 minutes") -> DataFrame:
    """Sessionize each merchant's anomalies into incidents, splitting on gaps over ``max_gap``."""
    # Anomalies in the same ``max_gap``-long period always belong to the same incident, so
    # pre-aggregate them and sort only the periods.
    periods = (
        verdicts.filter("is_anomaly")
        .withColumn("period", period_start("ts", max_gap))
        .groupBy(*SERIES_KEY, "period")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("verdicts"),
            expr("count_if(alert_level = 'CRITICAL') AS criticals"),
            expr("count_if(notified_at IS NULL) AS pending"),
            expr("min(struct(-anomaly_score AS negated, anomaly_score, ts)) AS peak"),
        )
    )
    agg_funcs = {"verdicts": F.sum, "criticals": F.sum, "pending": F.sum, "peak": F.min}
    return (
        merge_adjacent_spans(
            periods, SERIES_KEY, "first_ts", "last_ts", max_gap, agg_funcs
        )
        .selectExpr("*", "peak.anomaly_score AS peak_score", "peak.ts AS peak_ts")
        .drop("peak")
    )


def _evaluate_rule_per_minute(
    counts: DataFrame, sum_statuses: Sequence[str], rule: Column
) -> DataFrame:
    """Sum the given statuses per merchant and minute, and flag minutes where the rule ``fired``."""
    timestamp_stats = checkpoint(means_and_sums(counts, sum_statuses))
    baselines = scoring_baselines(timestamp_stats.filter("complete"))
    return (
        with_z_scores(baselines.attach(timestamp_stats))
        .groupBy(*SERIES_KEY, "minute_ts")
        .agg(
            *(F.sum(f"sum_{status}").alias(status) for status in sum_statuses),
            bool_or(col("complete") & rule).alias("fired"),
        )
    )


def denial_causes(
    counts: DataFrame, auth_counts: DataFrame, z_threshold: float = 2.5
) -> DataFrame:
    """Join denial-spike minutes to their authorisation code counts and label the likely cause."""
    join_keys = [*SERIES_KEY, "minute_ts"]
    spikes = _evaluate_rule_per_minute(
        counts, ["denied"], col("z_denied") > z_threshold
    ).filter("fired")
    profile = checkpoint(
        auth_profile(auth_counts).select(*join_keys, "auth_51", "auth_59")
    )
    auth_means = profile.groupBy(*SERIES_KEY).agg(
        avg("auth_51").alias("usual_51"), avg("auth_59").alias("usual_59")
    )
    return (
        Lookup(auth_means, SERIES_KEY)
        .attach(spikes.join(profile, join_keys, "left"))
        .selectExpr(
            *join_keys,
            "denied",
            "auth_51",
            "auth_59",
            "usual_51",
            "usual_59",
            """CASE WHEN auth_51 IS NULL THEN 'no_auth_data'
                    WHEN auth_59 > auth_51 THEN 'suspected_fraud'
                    WHEN auth_51 > auth_59 THEN 'insufficient_funds'
                    ELSE 'undecided' END AS cause""",
        )
    )


def platform_verdicts(
    counts: DataFrame, settings: HybridSettings = HybridSettings()
) -> DataFrame:
    """Compute rule verdicts on platform-wide totals and count the merchants alerting per minute."""
    any_rule_fired = scoring.mandatory_count(f"{settings.z_threshold}D") > 0
    platform_totals = checkpoint(
        _evaluate_rule_per_minute(counts, SCORED_STATUSES, any_rule_fired)
        .groupBy("minute_ts")
        .agg(
            count("*").alias("merchants"),
            count_if("fired").alias("merchants_alerting"),
            *(F.sum(status).alias(status) for status in SCORED_STATUSES),
        )
    )
    baseline_stats = platform_totals.agg(*baseline_columns()).first().asDict()
    baselines = {
        name: lit(value).cast("double") for name, value in baseline_stats.items()
    }
    return rule_verdicts(
        with_z_scores(platform_totals.withColumns(baselines)), settings
    ).select(
        "minute_ts",
        "merchants",
        "merchants_alerting",
        "triggered_rules",
        "anomaly_score",
        "alert_level",
    )
