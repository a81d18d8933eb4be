"""Tests for exactly-once alert processing across job failures and reruns."""

import json

import pytest

from tests.support import at, collect_sorted_rows, make_normal_traffic, verdict
from tillwatch.jobs import requests
from tillwatch.plans.alerts import serve_live_lookups, settle_queued_deliveries

VERDICTS = [
    verdict(1, score="0.9", level="CRITICAL"),
    verdict(2, score="0.5"),
    verdict(3, score="0.499"),
    verdict(4, notified_at=at(1)),
    verdict(5, level="NORMAL"),
]
RECEIPTS = [
    (1, 1, "console", at(2), True, None),
    (2, 1, "EMAIL", at(2), False, "mailbox full"),
]


def notified(store) -> list:
    return [
        notified_at
        for _, notified_at in collect_sorted_rows(
            store.read("hybrid_verdicts"), "id", "notified_at"
        )
    ]


def read_delivery_log(store) -> list:
    log_df = store.read("notification_log")
    return collect_sorted_rows(
        log_df, "anomaly_id", "channel", "status", "error_message"
    )


def read_outbox(store) -> list:
    return collect_sorted_rows(store.read("outbox"), "anomaly_id", "channel")


def test_live_lookups_reflect_state_after_each_stage(spark, store_of):
    commands = [
        (1, at(9), "acknowledge", 2, None),
        (2, at(5), "send", 3, ["slack", "console"]),
    ]
    store = store_of(
        hybrid_verdicts=VERDICTS,
        alert_commands=commands,
        delivery_receipts=RECEIPTS,
        notification_log=[
            (70, 4, "email", "sent", at(1), None),
            (71, 404, "x", "error", None, None),
        ],
    )
    assert collect_sorted_rows(serve_live_lookups(spark, store.data_dir)) == [
        ("acknowledged", 2, 2, [1, 3], [3], 0, 1, 0),
        ("dispatched", 4, 0, [], [], 3, 4, 2),
        ("sent", 3, 1, [1], [], 1, 2, 1),
        ("start", 1, 3, [1, 2, 3], [2, 3], 0, 1, 0),
    ]


def test_request_alerts_are_idempotent_and_write_no_verdict_or_log_entry(store_of):
    # Synthetic request bodies.
    request_rows = [(1, 1, at(0), '{"denied": 500}'), (2, 1, at(0), '{"denied": -1}')]
    store = store_of(
        status_counts=make_normal_traffic(1, range(30)),
        evaluation_requests=request_rows,
    )

    requests.evaluate(store)
    for _ in range(2):
        outbox_df = requests.enqueue_immediate_alerts(store, channels=["email"])

    assert collect_sorted_rows(outbox_df, "request_id", "channel") == [(1, "email")]
    rejected_rows = collect_sorted_rows(
        store.read("rejected_requests"), "request_id", "body", "reject_reason"
    )
    assert rejected_rows == [(2, '{"denied": -1}', "bad_count")]
    assert store.read("hybrid_verdicts").isEmpty() and read_delivery_log(store) == []
