"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tests.support import assert_same_rows, get_executed_plan, run_duckdb_query
from tillwatch.operators import lookup, rolling
from tillwatch.plans import counts, ingest, rules, verdicts


def test_lookup_pushes_down_filters_and_avoids_shuffle(spark, sample_dir):
    plan = get_executed_plan(counts.filter_status_counts(spark, sample_dir))
    assert "EqualTo(status,denied)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_pivot_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(counts.minute_status_pivot(spark, sample_dir))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "partial_sum" in pre_shuffle_plan and "received_at" not in plan


def test_latest_minutes_are_limited_before_the_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        rolling.latest_minutes(counts.minute_status_pivot(spark, sample_dir))
    )
    assert re.search(r"WindowGroupLimit .* 60, Partial", plan)


def test_stored_scores_are_parsed_once_per_row(spark, sample_dir):
    assert (
        get_executed_plan(verdicts.model_score_series(spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [rules.rule_score_minutes, rules.z_threshold_sweep, rules.platform_rule_alerts],
)
def test_rules_avoid_python_udfs_and_cartesian_joins(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (rules.rule_score_minutes, rules.RULE_SCORE_MINUTES_SQL),
        (counts.late_status_rows, counts.LATE_STATUS_ROWS_SQL),
        (ingest.stack_checkout_files, ingest.STACK_CHECKOUT_FILES_SQL),
    ],
    ids=["rules", "late rows", "files"],
)
def test_results_stay_the_same_with_salted_lookups(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        query(spark, odd_dir).toArrow(), run_duckdb_query(statement, odd_dir)
    )
