"""Example-based tests for the checkout classifier."""

from datetime import date
from decimal import Decimal

from tests.support import make_input_df, collect_sorted_rows
from tillwatch.jobs import dashboards
from tillwatch.operators import checkout
from tillwatch.settings import CheckoutSettings

# (today's sales, monthly average, expected deviation in percent, expected flag)
CASES = [
    (1, "0.40", "150.0", "SPIKE"),
    (1, "0.00", None, "SPIKE"),
    (0, "3.00", "-100.0", "NORMAL"),
    (0, "3.01", "-100.0", "DROPOUT"),
    (1, "2.50", "-60.0", "NORMAL"),
    (1, "16.00", "-93.8", "BELOW_NORMAL"),
    (5, "10.00", "-50.0", "NORMAL"),
    (15, "10.00", "50.0", "NORMAL"),
    (15, "9.99", "50.2", "SPIKE"),
    (None, "9.00", None, "NORMAL"),
]


def make_checkout_rows(hourly_sales, day=date(2026, 3, 2)) -> list[tuple]:
    return [
        (1, day, f"{hour:02}h", today, None, None, None, Decimal(average))
        for hour, (today, average, *_) in enumerate(hourly_sales)
    ]


def test_flags_and_deviations(spark):
    flagged_df = checkout.with_flags(
        make_input_df(spark, "checkout_hours", make_checkout_rows(CASES))
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            flagged_df, "hour_label", "deviation_pct", "anomaly_flag"
        )
    ] == [(deviation and Decimal(deviation), flag) for *_, deviation, flag in CASES]


def test_thresholds_are_configurable(spark):
    hourly_df = make_input_df(
        spark, "checkout_hours", make_checkout_rows([(12, "10"), (7, "10"), (0, "2")])
    )
    flagged_df = checkout.with_flags(hourly_df, CheckoutSettings(1.1, 0.8, 1))
    assert collect_sorted_rows(flagged_df, "today", "anomaly_flag") == [
        (0, "DROPOUT"),
        (7, "BELOW_NORMAL"),
        (12, "SPIKE"),
    ]


def test_low_baseline_hour_ends_dropout_run(spark):
    hourly_rows = make_checkout_rows(
        [(0, "20.5"), (0, "30.25"), (0, "2"), (0, "4"), (9, "9")]
    )
    runs_df = checkout.dropout_runs(make_input_df(spark, "checkout_hours", hourly_rows))
    assert collect_sorted_rows(
        runs_df, "first_hour", "last_hour", "hours", "missed_sales"
    ) == [
        (0, 1, 2, Decimal("50.75")),
        (3, 3, 1, Decimal("4")),
    ]


def test_filtered_report_reads_from_matching_day_partition(store_of):
    store = store_of(
        checkout_hours=make_checkout_rows(CASES)
        + make_checkout_rows(CASES, date(2026, 3, 3))
    )
    report_df = dashboards.refresh_checkout_report(store)

    terminal_day_df = report_df.filter(
        "business_day = DATE '2026-03-03' AND terminal_id = 1"
    )

    report_rows = collect_sorted_rows(
        terminal_day_df, "hour_label", "deviation_label", "input_file_name()"
    )
    labels = [label for _, label, _ in report_rows]
    assert labels == ["+150.0%", "+0.0%", "-100.0%", "-93.8%", "+50.2%"]
    assert all("business_day=2026-03-03" in path for *_, path in report_rows)
