"""Hand-computed test cases for the dashboard cards and operator shortlists."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support import MINUTES_PER_DAY, at, count, collect_sorted_rows, verdict
from tillwatch.jobs import dashboards
from tillwatch.plans import counts, verdicts


def card(store, name: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(store.read(f"cards/{name}"), *columns)


def test_minute_cards_keep_zeros_and_skip_minutes_without_data(store_of):
    store = store_of(
        status_counts=[
            count(1, 0, "denied", 2),
            count(1, 0.5, "denied", 4),
            count(1, 0, "backend_reversed", 3),
            count(1, 1, "approved", 9),
            count(1, 1, "Failed", 50),
            count(1, MINUTES_PER_DAY, "failed", 6),
            count(1, MINUTES_PER_DAY, "reversed", None),
            count(2, 1, "reversed", 5),
        ]
    )

    latest_df = dashboards.refresh_minutes(store)

    minute_keys = [(1, at(0)), (1, at(1)), (1, at(MINUTES_PER_DAY)), (2, at(1))]
    expected = {
        "denied": [(6, 6.0), (0, 3.0), (0, 2.0), (0, 0.0)],
        "failed": [(0, 0.0), (0, 0.0), (6, 2.0), (0, 0.0)],
        "reversed": [(0, 0.0), (0, 0.0), (0, 0.0), (5, 5.0)],
        "backend_reversed": [(3,), (0,), (0,), (0,)],
    }
    for status, values in expected.items():
        assert card(store, f"minutes/{status}") == [
            key + metrics for key, metrics in zip(minute_keys, values)
        ]
    assert collect_sorted_rows(latest_df, "merchant_id", "minute_ts", "place") == [
        (*key, rank) for key, rank in zip(minute_keys, [3, 2, 1, 1])
    ]


def test_latest_minutes_rolling_average_includes_rows_beyond_the_limit(store_of):
    store = store_of(
        status_counts=[
            count(1, MINUTES_PER_DAY - 30 + n, "denied", n) for n in range(62)
        ]
    )

    latest_rows = collect_sorted_rows(
        dashboards.refresh_minutes(store), "place", "denied", "denied_rolling_avg_60m"
    )

    assert len(latest_rows) == 60
    assert latest_rows[:3] == [(1, 61, 31.5), (2, 60, 30.5), (3, 59, 29.5)]
    assert latest_rows[-1] == (60, 2, 1.0)


def test_hourly_volumes_match_labels_exactly_and_omit_empty_hours(store_of):
    store = store_of(
        status_counts=[
            *[count(1, 59.99, "approved", 2**31 - 1)] * 2,
            count(2, 0, "approved", 2),
            count(1, 60, "approved", 7),
            count(1, 60, "Approved", 100),
            count(1, 180, "denied", None),
            (1, None, "denied", 5, at(0)),
        ],
        auth_code_counts=[
            count(1, 5, "51", 3),
            count(2, 6, "051", 9),
            count(1, 61, "59", -1),
        ],
    )

    assert collect_sorted_rows(dashboards.refresh_volumes(store)) == [
        ("approved", at(0), 2**32),
        ("approved", at(60), 7),
        ("code_51", at(0), 3),
        ("code_59", at(60), -1),
        ("denied", at(180), None),
    ]
    latest_rows = card(store, "volumes/newest_rows", "place", "tx_count")
    assert [tx_count for _, tx_count in latest_rows] == [
        None,
        100,
        7,
        2**31 - 1,
        2**31 - 1,
        2,
        5,
    ]


def test_daily_volume_returns_latest_days_with_data(spark, store_of):
    days = [date(2026, 3, 8) - timedelta(days=2 * n) for n in range(91)]
    amounts = [
        (days[0], "0.10"),
        (days[0], "0.10"),
        (days[0], "0.20"),
        (days[0], "-0.10"),
    ]
    amounts += [(days[1], None), (None, "9.00"), *((day, "1.00") for day in days[2:])]
    rows = [
        {"business_day": day, "amount_transacted": amount and Decimal(amount)}
        for day, amount in amounts
    ]

    volumes_df = counts.daily_amount_volume(
        spark, store_of(daily_operations=rows).data_dir
    )

    assert dict(collect_sorted_rows(volumes_df)) == {
        days[0]: 0.3,
        days[1]: None,
    } | dict.fromkeys(days[2:90], 1.0)


def test_ensemble_headline_rounds_half_away_from_zero(store_of):
    store = store_of(
        ensemble_verdicts=[
            verdict(1, 1, 10, level="NORMAL"),
            verdict(2, 2, 4, level="CRITICAL"),
            verdict(3, 2, 4, level="critical"),
        ],
        hybrid_verdicts=[
            verdict(1, 2, 10, level="CRITICAL"),
            verdict(2, 1, 10.01, level="CRITICAL"),
            verdict(3, 1, 12.5),
        ],
    )

    headline_df = dashboards.refresh_ensemble(store)

    assert collect_sorted_rows(headline_df) == [
        (3, 2, Decimal("66.67"), 1, 0, 1, 1, at(10), 3, 1)
    ]
    assert card(store, "ensemble/levels") == [
        ("CRITICAL", 1),
        ("NORMAL", 1),
        ("critical", 1),
    ]
    assert card(store, "ensemble/unreviewed", "place", "id") == [(1, 2), (2, 1)]


def test_top_critical_hybrid_filters_only_on_level_and_breaks_ties_by_id(
    spark, store_of
):
    store = store_of(
        hybrid_verdicts=[
            *(verdict(id, score="0.8", level="CRITICAL") for id in range(45, 0, -1)),
            verdict(
                50, score="0.9", level="CRITICAL", is_anomaly=False, notified_at=at(1)
            ),
            verdict(51, score="1", level="critical"),
        ]
    )

    actual = collect_sorted_rows(
        verdicts.top_critical_hybrid(spark, store.data_dir), "place", "id", "notified"
    )

    assert actual == [(1, 50, True), *((id + 1, id, False) for id in range(1, 40))]


def test_top_critical_ensemble_extracts_only_numeric_model_scores(spark, store_of):
    score_payloads = [
        '{"lof": 0.25, "ocsvm": "0.5"}',
        '{"LOF": 1, "ocsvm": 1}',
        '{"lof": 0.5',
        None,
    ]
    rows = [
        verdict(
            id,
            score=f"0.{9 - id // 2}",
            level="CRITICAL",
            model_scores=payload,
            counts="{}",
        )
        for id, payload in enumerate(score_payloads)
    ]
    store = store_of(ensemble_verdicts=[*rows[::-1], verdict(9, score="1")])

    result_df = verdicts.top_critical_ensemble(spark, store.data_dir)

    assert collect_sorted_rows(result_df, "place", "id", "lof", "ocsvm", "counts") == [
        (1, 0, 0.25, None, "{}"),
        (2, 1, None, 1.0, "{}"),
        (3, 2, None, None, "{}"),
        (4, 3, None, None, "{}"),
    ]


def test_verdicts_with_pending_commands_returns_no_duplicates(spark, store_of):
    command_targets = enumerate([2, 2, 3, 77, None])
    store = store_of(
        hybrid_verdicts=[verdict(1), verdict(2), verdict(3, level="NORMAL")],
        alert_commands=[
            (i, at(i), "acknowledge", id, None) for i, id in command_targets
        ],
    )

    result_df = verdicts.verdicts_with_pending_commands(spark, store.data_dir)

    assert collect_sorted_rows(result_df, "id", "alert_level") == [
        (2, "WARNING"),
        (3, "NORMAL"),
    ]
