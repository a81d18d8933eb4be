"""Expressions for z-scores, triggered rules, anomaly scores and alert levels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillwatch.functions.numbers import decimal_literal
from tillwatch.settings import HybridSettings
from tillwatch.vocabulary import (
    APPROVAL_DROP_PREFIX,
    MANDATORY_RULES,
    MODELS,
    RISK_STATUSES,
)

# A z-score of this magnitude makes the maximum contribution to the anomaly score.
SATURATING_Z = 10


def z_score(value: str, mean: str, stddev: str) -> Column:
    """Return the z-score, or null unless the standard deviation is positive."""
    return expr(f"IF({stddev} > 0, ({value} - {mean}) / {stddev}, NULL)")


def count_above(scores: Iterable[str], threshold: str) -> Column:
    """Count the scores that exceed the threshold, ignoring nulls."""
    return expr(" + ".join(f"IF({score} > {threshold}, 1, 0)" for score in scores))


def mandatory_count(threshold: str, prefix: str = "z_") -> Column:
    """Count the risk statuses with a z-score above the threshold."""
    return count_above((prefix + status for status in RISK_STATUSES), threshold)


def triggered_rules(threshold: str) -> Column:
    """List the mandatory rules triggered by the ``z_`` columns, followed by any approval drop."""
    rule_exprs = [
        f"IF(z_{status} > {threshold}, '{rule}', NULL)"
        for status, rule in MANDATORY_RULES.items()
    ]
    drop_label = f"concat('{APPROVAL_DROP_PREFIX}-', string(floor(0.5D - z_approved * 10) * 0.1BD))"
    rule_exprs.append(f"IF(z_approved < -{threshold}, {drop_label}, NULL)")
    return expr(f"array_except(array({', '.join(rule_exprs)}), array(string(NULL)))")


def hybrid_score(
    z_component: str, iso_score: str, rule_count: str, settings: HybridSettings
) -> Column:
    """Return the weighted average of two decimal scores, with a floor set by ``rule_count``.

    One triggered mandatory rule guarantees at least a warning score and two guarantee a critical
    score, regardless of the model scores.
    """
    weight = decimal_literal(settings.z_weight)
    weighted_score = (
        f"round({weight} * {z_component} + (1BD - {weight}) * {iso_score}, 3)"
    )
    min_score = (
        f"CASE WHEN {rule_count} > 1 THEN least({decimal_literal(settings.critical_score)}, 1BD)"
        f" WHEN {rule_count} = 1 THEN {decimal_literal(settings.warning_score)} END"
    )
    return expr(f"CAST(greatest({weighted_score}, {min_score}) AS DECIMAL(6, 3))")


def ensemble_score() -> Column:
    """Return the unweighted mean of the four model score columns."""
    return expr(f"({' + '.join(MODELS)}) / {len(MODELS)}")


def alert_level(score: str, warning_threshold: str, critical_threshold: str) -> Column:
    """Return the highest alert level whose threshold the score reaches."""
    return expr(
        f"CASE WHEN {score} >= {critical_threshold} THEN 'CRITICAL'"
        f" WHEN {score} >= {warning_threshold} THEN 'WARNING' ELSE 'NORMAL' END"
    )


def hybrid_level(score: str, settings: HybridSettings) -> Column:
    """Return the alert level for a hybrid score."""
    return alert_level(
        score,
        decimal_literal(settings.warning_score),
        decimal_literal(settings.critical_score),
    )
