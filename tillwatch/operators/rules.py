"""Compute z-scores, evaluate mandatory rules and derive verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions import scoring
from tillwatch.functions.numbers import decimal_literal, fast_round
from tillwatch.operators.baselines import scoring_baselines
from tillwatch.operators.pivots import mean_pivot
from tillwatch.session import checkpoint
from tillwatch.settings import HybridSettings
from tillwatch.vocabulary import SCORED_STATUSES

Z_COLUMNS = tuple(f"z_{status}" for status in SCORED_STATUSES)

# Placeholder for the isolation forest score when a single minute is scored on its own.
NEUTRAL_ISO_SCORE = 0.5


def with_z_scores(df: DataFrame) -> DataFrame:
    """Add unrounded ``z_<status>`` columns and drop the joined baseline columns."""
    scores = {
        f"z_{status}": scoring.z_score(status, f"mean_{status}", f"std_{status}")
        for status in SCORED_STATUSES
    }
    baseline_cols = [
        f"{stat}_{status}" for status in SCORED_STATUSES for stat in ("mean", "std")
    ]
    return df.withColumns(scores).drop(*baseline_cols)


def history_z_scores(counts: DataFrame) -> DataFrame:
    """Compute z-scores for each timestamp against the merchant's full history."""
    means = checkpoint(mean_pivot(counts))
    return with_z_scores(scoring_baselines(means).attach(means))


def with_signals(
    z_scores: DataFrame, settings: HybridSettings = HybridSettings()
) -> DataFrame:
    """Add ``triggered_rules``, ``mandatory_count`` and ``z_component``; round the z-scores.

    Rules use the unrounded z-scores, while ``z_component`` rounds them to two decimal places.
    """
    threshold = f"{settings.z_threshold}D"
    max_abs_z = f"greatest({', '.join(f'abs({z})' for z in Z_COLUMNS)}, 0D)"
    hundredths = f"int(least({max_abs_z}, {scoring.SATURATING_Z}) * 100 + 0.5D)"
    scale_factor = decimal_literal(0.01 / scoring.SATURATING_Z)
    return z_scores.withColumns(
        {
            "triggered_rules": scoring.triggered_rules(threshold),
            "mandatory_count": scoring.mandatory_count(threshold),
            "z_component": expr(
                f"CAST({hundredths} * {scale_factor} AS DECIMAL(6, 3))"
            ),
            **{z: fast_round(z, 2) for z in Z_COLUMNS},
        }
    )


def with_verdict(
    signals: DataFrame, settings: HybridSettings = HybridSettings()
) -> DataFrame:
    """Add ``anomaly_score``, ``alert_level`` and ``is_anomaly`` from signals and ``iso_score``."""
    score = scoring.hybrid_score(
        "z_component", "iso_score", "mandatory_count", settings
    )
    return (
        signals.withColumn("anomaly_score", score)
        .withColumn("alert_level", scoring.hybrid_level("anomaly_score", settings))
        .withColumn("is_anomaly", expr("alert_level != 'NORMAL'"))
    )


def rule_verdicts(
    z_scores: DataFrame, settings: HybridSettings = HybridSettings()
) -> DataFrame:
    """Compute verdicts from z-scores alone. Scoring is stateless, so it also works on streams."""
    neutral_score = expr(decimal_literal(NEUTRAL_ISO_SCORE))
    return with_verdict(
        with_signals(z_scores, settings).withColumn("iso_score", neutral_score),
        settings,
    )
