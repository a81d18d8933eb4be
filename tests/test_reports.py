"""Tests for report query options, alert messages and dashboard tables."""

import json

import pytest

from tests.support import (
    append_input_rows,
    at,
    count,
    make_input_df,
    collect_sorted_rows,
    stop_while_writing,
    verdict,
)
from tillwatch.jobs import dashboards, views
from tillwatch.operators import (
    alerts,
    delivery_reports,
    requests,
    verdict_reports,
    volume_reports,
)
from tillwatch.plans.alerts import alert_chat_payloads
from tillwatch.sources.store import Store


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        count(1, 1, "denied", 1),
        count(1, 2, "failed", 2),
        (1, None, "denied", 3, at(0)),
    ]
    return make_input_df(spark, "status_counts", rows)


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        verdict(1, minute=1, score="0.1", level="NORMAL"),
        verdict(2, minute=2),
        verdict(3, minute=3, score="0.9", level="CRITICAL"),
    ]
    return make_input_df(spark, "hybrid_verdicts", rows)


def collect_ranked_values(df, column: str) -> list:
    return [value for _, value in collect_sorted_rows(df, "place", column)]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"status": "", "start": "", "end": None}, [2, 1, 3]),
        ({"status": "denied"}, [1, 3]),
        ({"status": "Denied"}, []),
        ({"start": at(2)}, [2]),
        ({"end": "2026-03-02T00:01:00"}, [1]),
    ],
)
def test_count_filters_are_optional_and_inclusive(counts, options, expected):
    assert (
        collect_ranked_values(
            volume_reports.latest_counts(counts, **options), "tx_count"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [3, 2]),
        ({"only_anomalies": False}, [3, 2, 1]),
        ({"level": "critical"}, [3]),
        ({"start": at(2), "end": at(2)}, [2]),
    ],
)
def test_verdict_filters_are_optional_and_inclusive(verdicts, options, expected):
    assert (
        collect_ranked_values(verdict_reports.search(verdicts, **options), "id")
        == expected
    )


@pytest.mark.parametrize(
    ("level", "expected"), [("warning", [3, 2]), ("NORMAL", [3]), ("", [3])]
)
def test_min_level_other_than_warning_returns_only_critical_alerts(
    verdicts, level, expected
):
    assert (
        collect_ranked_values(alerts.top_pending_alerts(verdicts, level), "id")
        == expected
    )


def test_timeline_returns_earliest_or_latest_rows(verdicts):
    assert collect_ranked_values(
        verdict_reports.timeline_head_or_tail(verdicts, 2), "id"
    ) == [1, 2]
    assert collect_ranked_values(
        verdict_reports.timeline_head_or_tail(verdicts, 2, newest=True), "id"
    ) == [3, 2]


def test_each_query_enforces_its_max_limit(spark, counts, verdicts):
    log_df = make_input_df(spark, "notification_log", [])
    cases = [
        (5000, lambda limit: volume_reports.latest_counts(counts, limit=limit)),
        (2000, lambda limit: verdict_reports.search(verdicts, limit=limit)),
        (500, lambda limit: alerts.top_pending_alerts(verdicts, limit=limit)),
        (500, lambda limit: delivery_reports.latest(log_df, limit)),
    ]
    for max_limit, query in cases:
        query(max_limit)
        with pytest.raises(ValueError, match=str(max_limit)):
            query(max_limit + 1)


# Maps stored counts JSON (some deliberately malformed) to the expected chat message text.
COUNTS_TEXTS = {
    '{"z": 1.50, "a": 1e3, "b": -0, "c": 7}': "z: 1.50 | a: 1e3 | b: -0 | c: 7",
    '{"é \\"5\\"": "x 1", "n": null, "l": [1,2], "t": true}': (
        'é "5": x 1 | n: null | l: [1,2] | t: true'
    ),
    "{}": None,
    "[1]": None,
    '{"a": 01}': None,
    '{"a": 1} x': None,
    None: None,
}


def test_chat_payloads_preserve_count_formatting_and_are_valid_json(spark, store_of):
    rules = 'say "olá", , back\\slash'
    rows = [
        verdict(
            i,
            minute=9.51,
            level="CRITICAL" if i else "odd",
            counts=text,
            triggered_rules=rules,
        )
        for i, text in enumerate(COUNTS_TEXTS)
    ]
    data_dir = store_of(hybrid_verdicts=[*rows, verdict(99, level="NORMAL")]).data_dir

    messages = collect_sorted_rows(alert_chat_payloads(spark, data_dir))

    assert [message[6] for message in messages] == list(COUNTS_TEXTS.values())
    assert messages[0][1:3] == ("#f39c12", "[WARNING] Transaction Anomaly")
    assert messages[1][1:3] == ("#e74c3c", "[CRITICAL] Transaction Anomaly")
    for _, color, title, *field_values, counts_text, payload in messages:
        assert field_values == [
            "2026-03-02 00:09:30",
            "0.600",
            'say "olá", back\\slash',
        ]
        [attachment] = json.loads(payload)["attachments"]
        header, section, *counts_blocks = attachment["blocks"]
        assert (attachment["color"], header["text"]["text"]) == (color, title)
        assert [
            field["text"].split("\n")[1] for field in section["fields"]
        ] == field_values
        rendered_counts = [
            block["text"]["text"].removeprefix("*Counts:* ") for block in counts_blocks
        ]
        assert rendered_counts == ([counts_text] if counts_text else [])


def test_request_counts_are_parsed_exactly_and_duplicate_keys_use_last_value(spark):
    # Synthetic request bodies.
    expected_by_body = {
        '{"denied": 1, "denied": 2}': (None, 2),
        '{"denied": 7.0000000000000000000001}': ("bad_count", None),
        '{"denied": -0.0}': (None, 0),
        '{"denied": 1e-40}': ("bad_count", None),
        '{"denied": 1e-400}': ("bad_count", None),
        '{"denied": 7.00000000000000000000000000000001}': ("bad_count", None),
        '{"denied": 7.%s1}' % ("0" * 60): ("bad_count", None),
        '{"denied": 0.5, "denied": 1.250E+2}': (None, 125),
        '{"denied": 700e-2}': (None, 7),
        '{"denied": 1},null] junk': ("bad_body", None),
        '{"denied": 1},{"_end_of_text":"0"}]': ("bad_body", None),
        '{"denied": 1e400}': ("bad_count", None),
        '{"denied": "7\\n"}': ("bad_count", None),
        '{"denied": NaN}': ("bad_body", None),
        '{"denied": 1},{"denied": 2}': ("bad_body", None),
        '[{"denied": 1}]': ("bad_body", None),
    }
    rows = [
        (request_id, 1, at(0), body) for request_id, body in enumerate(expected_by_body)
    ]
    validated_df = requests.validate_requests(
        make_input_df(spark, "evaluation_requests", rows)
    )
    actual = collect_sorted_rows(validated_df, "request_id", "reject_reason", "denied")
    assert [row[1:] for row in actual] == list(expected_by_body.values())


CARDS = {
    "hybrid": "counters score_buckets timeline top_criticals",
    "volumes": "checkout daily hourly newest_rows",
    "minutes": "backend_reversed denied failed latest reversed",
    "ensemble": """comparison headline hourly_alerts levels model_means model_series timeline
                   top_criticals unreviewed""",
}


@pytest.mark.parametrize("dashboard", CARDS)
def test_refresh_writes_every_card(spark, odd_dir, tmp_path, dashboard):
    store = Store(spark, tmp_path, odd_dir)
    getattr(dashboards, f"refresh_{dashboard}")(store)

    written_cards = sorted(
        path.name for path in (tmp_path / "cards" / dashboard).iterdir()
    )
    assert written_cards == CARDS[dashboard].split()
    assert not any(
        store.read(f"cards/{dashboard}/{card}").isEmpty() for card in written_cards
    )


def test_refresh_replaces_existing_cards(store_of):
    store = store_of(hybrid_verdicts=[verdict(1)])
    dashboards.refresh_hybrid(store)
    append_input_rows(store.data_dir, "hybrid_verdicts", [verdict(2)])

    counters_df = dashboards.refresh_hybrid(store)

    assert collect_sorted_rows(counters_df, "total") == [(2,), (2,), (2,)]
    assert collect_sorted_rows(store.read("cards/hybrid/timeline"), "place", "id") == [
        (1, 1),
        (2, 2),
    ]


def test_views_reflect_committed_writes_until_reregistered(spark, store_of):
    store = store_of(status_counts=[count(1, 0, "failed", 1)])
    table = Store(spark.newSession(), store.root, store.data_dir).table("status_counts")

    def make_failed_df(minute: int, tx_count: int):
        return make_input_df(
            table.spark, "status_counts", [count(2, minute, "failed", tx_count)]
        )

    def collect_view_rows() -> list:
        return collect_sorted_rows(
            views.compare_views(spark), "total_count", "failed_rolling_avg_60m"
        )

    views.register_views(store)
    assert collect_view_rows() == [(1, 1.0)]
    with stop_while_writing("status_counts"):
        table.append(make_failed_df(0, 100))
    table.append(make_failed_df(0, 1))
    table.append(make_failed_df(5000, 4))
    table.compact()
    assert collect_view_rows() == [(2, 2.0), (4, 3.0)]
    table.replace(make_failed_df(9, 7))
    assert collect_view_rows() == [(7, 7.0)]
    views.register_views(Store.fresh(spark))
    assert collect_view_rows() == []
