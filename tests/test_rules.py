"""Hand-computed test cases for the scoring rules, and tests for their baselines."""

from decimal import Decimal

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    count,
    make_input_df,
    to_sorted_pandas,
    collect_sorted_rows,
    run_duckdb_query,
)
from tillwatch.operators import rules, trimming
from tillwatch.plans import baselines, verdicts
from tillwatch.plans.counts import STATUS_MEAN_PIVOT_SQL
from tillwatch.settings import AlertSettings, EnsembleSettings, HybridSettings
from tillwatch.vocabulary import MANDATORY_RULES, STATUSES

DENIED, FAILED, REVERSED, _ = MANDATORY_RULES.values()

# Mean and standard deviation per status.
BASELINE = {
    "approved": (100, 10),
    "denied": (5, 2),
    "failed": (1, 1),
    "reversed": (1, 1),
    "backend_reversed": (0, 0),
}

CASES = {
    "at the mean": ((100, 5, 1, 1, 0, 1), [], "0.2", "NORMAL"),
    "exactly at the threshold": ((100, 10, 1, 1, 0, 1), [], "0.35", "NORMAL"),
    "one rule lifts the score": ((100, 11, 1, 1, 0, 1), [DENIED], "0.5", "WARNING"),
    "two rules lift it further": (
        (100, 11, 4, 1, 0, 1),
        [DENIED, FAILED],
        "0.75",
        "CRITICAL",
    ),
    "a drop sets no floor": (
        (70, 5, 1, 1, 0, 1),
        ["approved_drop_zscore_-3.0"],
        "0.38",
        "NORMAL",
    ),
    "a surge fires no rule": ((160, 5, 1, 1, 0, 1), [], "0.56", "WARNING"),
    "evidence saturates": ((100, 45, 1, 1, 0, 1), [DENIED], "0.8", "CRITICAL"),
    "refunds and flat statuses are ignored": (
        (100, 5, 1, 1, 50, 500),
        [],
        "0.2",
        "NORMAL",
    ),
    "everything at once": (
        (40, 90_000, 20_000, 5_000, 3_000, 0),
        [DENIED, FAILED, REVERSED, "approved_drop_zscore_-6.0"],
        "0.8",
        "CRITICAL",
    ),
}


def judge(spark, counts, settings=HybridSettings()) -> tuple:
    minute_df = spark.range(1).selectExpr(
        *(f"{value} AS {status}" for status, value in zip(STATUSES, counts)),
        *(f"{mean}D AS mean_{status}" for status, (mean, _) in BASELINE.items()),
        *(f"{std}D AS std_{status}" for status, (_, std) in BASELINE.items()),
    )
    scored_df = rules.rule_verdicts(rules.with_z_scores(minute_df), settings)
    [row] = collect_sorted_rows(
        scored_df, "triggered_rules", "anomaly_score", "alert_level"
    )
    return row


@pytest.mark.parametrize("case", CASES)
def test_minute_gets_expected_rules_score_and_level(spark, case):
    counts, triggered_rules, score, level = CASES[case]
    assert judge(spark, counts) == (triggered_rules, Decimal(score), level)


def test_settings_override_threshold_weight_and_score_floors(spark):
    settings = HybridSettings(
        z_threshold=1.5, z_weight=0.9, warning_score=0.3, critical_score=0.6
    )
    assert judge(spark, (100, 9, 1, 1, 0, 0), settings) == (
        [DENIED],
        Decimal("0.3"),
        "WARNING",
    )
    assert judge(spark, (170, 5, 1, 1, 0, 0), settings) == (
        [],
        Decimal("0.68"),
        "CRITICAL",
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (HybridSettings, {"z_weight": 1.1}),
        (HybridSettings, {"warning_score": 0.9}),
        (EnsembleSettings, {"contamination": 0}),
        (EnsembleSettings, {"refit_every": 0}),
        (AlertSettings, {"configured_channels": ("pager",)}),
    ],
)
def test_invalid_settings_are_rejected(kind, values):
    with pytest.raises(ValueError):
        kind(**values)


def test_trimming_removes_outliers_iteratively(spark):
    values = [1, 2] * 20 + [10**power for power in range(2, 9)]
    rows = [count(1, minute, "denied", value) for minute, value in enumerate(values)]
    trimmed_df = trimming.trimmed_baselines(make_input_df(spark, "status_counts", rows))
    assert collect_sorted_rows(trimmed_df, "rounds", "kept", "removed", "mean") == [
        (7, 40, 7, 1.5)
    ]


def test_trimmed_baselines_are_unchanged_with_fewer_cuts_per_pass(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(trimming, "CUTS_PER_PASS", 6)
    assert_same_rows(
        baselines.trimmed_status_baselines(spark, sample_dir).toArrow(),
        run_duckdb_query(baselines.TRIMMED_STATUS_BASELINES_SQL, sample_dir),
    )


def assert_approx_quantile(values, estimate, quantile):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_status_percentiles_are_observed_values_within_rank_tolerance(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    group_keys = ["merchant_id", "status"]
    groups = (
        to_sorted_pandas(run_duckdb_query(STATUS_MEAN_PIVOT_SQL, data_dir), *group_keys)
        .groupby(group_keys)
        .mean_count
    )
    estimates = collect_sorted_rows(
        baselines.approx_status_percentiles(spark, data_dir)
    )

    assert len(estimates) == groups.ngroups
    for merchant_id, status, sample_count, q50, q99 in estimates:
        values = groups.get_group((merchant_id, status))
        assert sample_count == len(values)
        assert_approx_quantile(values, q50, 0.5)
        assert_approx_quantile(values, q99, 0.99)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_daily_thresholds_are_observed_scores_within_rank_tolerance(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    reference_sql = (
        "SELECT ts::DATE, list(anomaly_score) FROM ensemble_verdicts GROUP BY 1"
    )
    scores_by_day = dict(collect_sorted_rows(run_duckdb_query(reference_sql, data_dir)))
    estimates = collect_sorted_rows(
        verdicts.approx_adaptive_thresholds(spark, data_dir)
    )

    assert len(estimates) == len(scores_by_day)
    for day, sample_count, warning, critical in estimates:
        assert sample_count == len(scores_by_day[day])
        assert_approx_quantile(scores_by_day[day], warning, 0.75)
        assert_approx_quantile(scores_by_day[day], critical, 0.9)
