"""Small input tables of edge-case rows. All values, including malformed text, are synthetic."""

from datetime import date
from decimal import Decimal

import numpy as np

from tests.support import MINUTES_PER_DAY, at, count, make_normal_traffic, verdict

# 02:00 on Sunday of the test week, when some time zones skip an hour for daylight saving time.
DST_TRANSITION_MINUTE = 6 * MINUTES_PER_DAY + 120
INT32_MAX = 2**31 - 1


def _status_counts() -> list:
    active_minutes = [
        *range(MINUTES_PER_DAY - 70, MINUTES_PER_DAY + 45),
        3 * MINUTES_PER_DAY,
        *range(DST_TRANSITION_MINUTE - 5, DST_TRANSITION_MINUTE + 70, 2),
    ]
    return [
        *make_normal_traffic(1, active_minutes),
        *make_normal_traffic(1, active_minutes[:20]) * 2,
        count(1, MINUTES_PER_DAY + 50, "denied", 900),
        count(1, MINUTES_PER_DAY + 50, "failed", 70),
        count(1, MINUTES_PER_DAY + 51, "denied", 60),
        count(1, MINUTES_PER_DAY + 3.5, "denied", 2),
        count(1, MINUTES_PER_DAY + 3.5, "denied", 5),
        count(1, MINUTES_PER_DAY + 4, "refunded", INT32_MAX),
        count(1, MINUTES_PER_DAY + 4, "refunded", INT32_MAX),
        count(1, MINUTES_PER_DAY + 5, "failed", -40),
        *(
            count(1, MINUTES_PER_DAY + 6, status, 7)
            for status in ("", "DENIED", "denied ", "em_análise", None)
        ),
        count(1, MINUTES_PER_DAY + 60, "approved", None),
        count(1, MINUTES_PER_DAY - 1, "denied", 4, delay=11),
        count(1, MINUTES_PER_DAY - 1, "denied", 5, delay=11.001),
        count(1, -3 * MINUTES_PER_DAY, "approved", 80, delay=8 * MINUTES_PER_DAY),
        count(2, 5 * MINUTES_PER_DAY, "approved", 1, delay=-4 * MINUTES_PER_DAY),
        # Equal means with no exact floating-point representation; their deviation must still be 0.
        *(
            count(3, minute * 400, "denied", n)
            for minute in range(15)
            for n in (0, 0, 1)
        ),
        count(4, 10, "approved", 3),
        count(4, 10, "denied", -3),
        (5, None, "approved", 9, at(20)),
        (1, None, None, None, at(20)),
        count(6, 1, "processing", 4),
        count(6, 2, "processing", 6),
    ]


def _auth_code_counts() -> list:
    rng = np.random.default_rng(1)
    return [
        *(
            count(1, minute, code, int(rng.poisson(rate)))
            for minute in range(MINUTES_PER_DAY - 40, MINUTES_PER_DAY + 49)
            for code, rate in (("00", 90), ("51", 5), ("59", 2))
        ),
        *(
            count(1, MINUTES_PER_DAY + 50, code, 30)
            for code in ("59", "59", "51", "051", " 51", "", None)
        ),
        count(1, MINUTES_PER_DAY + 2, "96", None),
        count(1, MINUTES_PER_DAY + 2, "51", 50, delay=30),
        count(4, 10, "51", 2),
        count(4, 10.5, "00", -2),
        count(9, 10, "00", 1),
        (1, None, "51", 4, at(3)),
    ]


def _checkout_hours() -> list:
    hours = [
        ("00h", 0, "9.00"),
        ("01h", 20, "9.00"),
        ("02h", 0, "3.00"),
        ("03h", 0, "3.01"),
        ("04h", 0, "7.50"),
        ("04h", 0, "8.25"),
        ("06h", 0, "5.00"),
        ("07h", 40, "10.00"),
        ("07h", 0, "10.00"),
        ("08h", 15, "10.00"),
        ("09h", 5, "10.00"),
        ("10h", 1, "0.00"),
        ("11h", None, "5.00"),
        ("12h", 3, None),
        ("13h", 1, "16.00"),
        ("14h", -2, "4.00"),
        ("15h", INT32_MAX, "0.01"),
        ("16h", -4, "-4.00"),
        ("7h", 0, "9.00"),
        ("24h", 0, "9.00"),
        ("total", 99, "9.00"),
        (None, 0, "9.00"),
        ("23h", 0, "6.00"),
        ("23h", 0, "6.00"),
    ]
    return [
        (terminal, day, label, today, None, 3, None, average and Decimal(average))
        for terminal, day in (
            (1, date(2026, 3, 2)),
            (1, date(2026, 3, 3)),
            (2, date(2026, 3, 3)),
        )
        for label, today, average in hours[terminal * 2 - 2 :]
    ]


def _terminal_sales() -> list:
    def make_sales_row(terminal, day, hour, sales, delay=1):
        minute = day * MINUTES_PER_DAY + hour * 60 + 30
        return terminal, at(minute), sales, at(minute + delay)

    missing_hours = {(-3, 23), (-2, 0), (-2, 2), (6, 2)}
    return [
        *(
            make_sales_row(1, day, hour, 3 + (day + hour) % 4)
            for day in range(-33, 7)
            for hour in (0, 2, 23)
            if (day, hour) not in missing_hours and day not in (-20, -19)
        ),
        *(
            make_sales_row(2, day, hour, 9)
            for day in (-8, -7, -3)
            for hour in range(24)
        ),
        make_sales_row(3, -35, 9, 500),
        make_sales_row(3, -34, 9, 5),
        make_sales_row(3, -34, 9, -5),
        make_sales_row(3, -33, 9, None),
        make_sales_row(3, -32, 9, 8, delay=40),
        make_sales_row(3, -31, 9, 8, delay=41),
        (4, None, 3, at(0)),
    ]


def _hybrid_verdicts() -> list:
    rules = "ALERT_DENIED_ABOVE_NORMAL, ALERT_BACKEND_REVERSED_ABOVE_NORMAL"
    details = {"iso_score": Decimal("0.555"), "evaluated_at": at(9)}
    return [
        verdict(
            1,
            1,
            MINUTES_PER_DAY - 3,
            "0.75",
            "CRITICAL",
            triggered_rules=rules,
            counts='{"denied": 9}',
        ),
        verdict(
            2,
            1,
            MINUTES_PER_DAY + 2,
            "0.75",
            z_scores='{"denied": 3.01, "failed": 3}',
            **details,
        ),
        verdict(
            3,
            1,
            MINUTES_PER_DAY + 2,
            "0.15",
            z_scores='{"approved": -14, "Denied": 9}',
            **details,
        ),
        verdict(
            4,
            1,
            MINUTES_PER_DAY + 7.01,
            "1.2",
            "critical",
            triggered_rules=', a, , "b", c, c, d, e,f',
        ),
        verdict(
            5,
            1,
            MINUTES_PER_DAY + 3.5,
            "-0.2",
            "NORMAL",
            triggered_rules="ignored",
            counts="{}",
        ),
        verdict(
            6, 1, 30, "0.5", notified_at=at(31), counts="[1]", z_scores="{}", **details
        ),
        verdict(
            7,
            3,
            400,
            "1",
            "CRITICAL",
            is_anomaly=False,
            z_scores='{"denied": "9"}',
            **details,
        ),
        verdict(
            8,
            7,
            DST_TRANSITION_MINUTE + 30.51,
            "0.999",
            "CRITICAL",
            counts='{"denied": 1',
        ),
        verdict(
            9,
            7,
            5,
            "0",
            "NORMAL",
            is_anomaly=True,
            z_scores='{"denied": 4} x',
            **details,
        ),
        verdict(
            10, 7, 6, "0.8", z_scores='{"denied": 4.5, "reversed": 1e1}', **details
        ),
    ]


def _ensemble_verdicts() -> list:
    def format_scores(*values) -> str:
        return (
            '{"isolation_forest": %s, "lof": %s, "ocsvm": %s, "autoencoder": %s}'
            % values
        )

    return [
        verdict(
            1,
            1,
            MINUTES_PER_DAY - 3,
            "0.3",
            "CRITICAL",
            model_scores=format_scores(0.1, 0.2, 0.3, 0.4),
        ),
        verdict(
            2,
            1,
            MINUTES_PER_DAY + 2,
            "0.4",
            model_scores=format_scores(0.5, 0.2, 1, 0),
            evaluated_at=at(9),
        ),
        verdict(
            3,
            1,
            MINUTES_PER_DAY + 2,
            "0.75",
            model_scores='{"synced_from": "rule_based"}',
            counts="{}",
        ),
        verdict(
            4, 1, 30, "0.1", "NORMAL", model_scores=format_scores(0.2, 0.2, 0.25, 0.9)
        ),
        verdict(
            5,
            7,
            5,
            "0.9",
            "CRITICAL",
            model_scores=format_scores('"0.5"', "null", "true", "[1]"),
        ),
        verdict(6, 7, 6, "0.9", "odd", model_scores='{"lof": 0.00005, "LOF": 7}'),
        verdict(
            7, 8, 6, "0.9", "CRITICAL", model_scores=format_scores(0.1, 0.1, 0.1, 0.1)
        ),
        verdict(8, 8, 70, "0.9", "odd", model_scores='{"lof": 0.5'),
        verdict(9, 8, DST_TRANSITION_MINUTE + 1, "0.2"),
    ]


def _evaluation_requests() -> list:
    bodies = [
        '{"timestamp": "yesterday", "approved": 100, "denied": 900, "failed": 90}',
        '{"approved": 0, "denied": 7.0, "failed": "007", "refunded": 2147483647, "Denied": -1}',
        '{"timestamp": null, "approved": 1e2, "till": {"denied": "many"}}',
        '{"timestamp": "", "reversed": 70.0}',
        "{}",
        '{"timestamp": 5, "denied": -1}',
        *(
            f'{{"denied": {value}}}'
            for value in (
                "-1",
                "1.5",
                "null",
                "true",
                '""',
                '"7.0"',
                '" 7"',
                "[1]",
                "2147483648",
            )
        ),
        *(
            None,
            "",
            "[]",
            "7",
            "null",
            "{'denied': 1}",
            '{"denied": 1',
            '{"denied": 1} x',
        ),
    ]
    requests = [
        (request_id, 1, at(DST_TRANSITION_MINUTE, 7.9), body)
        for request_id, body in enumerate(bodies)
    ]
    other_merchant_requests = [
        (100 + merchant, merchant, at(0), bodies[0]) for merchant in (3, 4, 5, 6, 99)
    ]
    return [*requests, *requests[:3], *other_merchant_requests]


def _landing_files() -> list:
    header = "timestamp,status,count"
    minute = "2026-03-09 02:30:00"
    operations_template = "2026-03-09,V1,a,b,c,d,e,1,{},2,3"
    bad_status_lines = [
        "",
        f"{minute},denied",
        f"{minute},denied,1,",
        f'{minute},"denied,1',
        f"{minute},{'é' * 21},x",
        *(
            f"{minute},denied,{value}"
            for value in (" ", "1.0", "2147483648", "1 2", "٣")
        ),
        *(
            f"{time},denied,1"
            for time in ("2026-02-30 00:00:00", "2026-03-09", "2026-3-9 1:2:3")
        ),
        "2026-03-09 24:00:00,denied,1",
        header,
        f"{minute},failed,3",
    ]
    files = [
        (
            "status",
            f'{header}\r\n {minute} ,denied, +5 \r\n"{minute}","a, ""b""","-7"\r\n,,\r\n',
        ),
        ("status", f"{header}\n{minute},{'é' * 20},1\n2026-03-09 02:31:00,denied,2"),
        ("status", "\n".join([header, *bad_status_lines])),
        (
            "status",
            f"count,note,status,timestamp\n4,x,denied,{minute}\n5,denied,{minute}\n",
        ),
        ("status", f"{header.upper()}\n{minute},approved,90\n"),
        ("status", ""),
        ("status", f"{header}\n"),
        ("auth", f'anything\n{minute},051,1\n{minute},"",2\n'),
        (
            "checkout",
            "time\n 7h ,1,2,3,3.285,-3.285\n07h,,,,99999999.994,1\n07h,,,,,\n",
        ),
        (
            "checkout",
            "time\n07h,1,2,3,99999999.995,1\n07h,1,2,3,1.,.5\n07h,1,2,3,1,1e2\n",
        ),
        (
            "operations",
            f"day\n{operations_template.format('10.005')}\n{operations_template.format('')}\n",
        ),
        (
            "operations",
            f"day\n{operations_template.replace('03-09', '13-09').format(1)}\n",
        ),
        ("Status", "x\ny\n"),
        (None, "x\ny\n"),
    ]
    return [
        (
            file_id,
            1 + file_id % 2,
            "upload.csv",
            layout,
            at(7 * MINUTES_PER_DAY + file_id),
            text,
        )
        for file_id, (layout, text) in enumerate([*files, files[0]])
    ]


def make_edge_case_tables() -> dict[str, list]:
    return {
        "status_counts": _status_counts(),
        "auth_code_counts": _auth_code_counts(),
        "checkout_hours": _checkout_hours(),
        "terminal_sales": _terminal_sales(),
        "daily_operations": [
            *(
                {
                    "business_day": at(-2 * day * MINUTES_PER_DAY).date(),
                    "amount_transacted": Decimal(amount),
                }
                for day in range(1, 95)
                for amount in ("9999999999999.99", "-0.10", "-0.10")
            ),
            {"business_day": at(0).date()},
            {"amount_transacted": Decimal(5)},
        ],
        "hybrid_verdicts": _hybrid_verdicts(),
        "ensemble_verdicts": _ensemble_verdicts(),
        "notification_log": [
            (1, 1, "email", "sent", at(MINUTES_PER_DAY - 1), None),
            (2, 1, "email", "error", at(MINUTES_PER_DAY + 1), "line one\nline two"),
            (3, 2, "Pager", "sent", at(MINUTES_PER_DAY + 1, 0.25), None),
            (4, 3, "email", "sent", at(MINUTES_PER_DAY + 9), None),
            (5, 6, "email", "SENT", at(MINUTES_PER_DAY + 9), None),
            (6, 6, "email", "sent", None, None),
            (7, None, "email", "sent", at(1), None),
            (8, 404, "email", "error", at(1), None),
        ],
        "alert_commands": [
            *[(1, at(5), "acknowledge", 6, None)] * 2,
            (2, at(9), "acknowledge", 1, None),
            (3, at(7), "acknowledge", 1, ["email"]),
            (4, at(7), "acknowledge", None, None),
            (5, at(7), "acknowledge", 404, None),
            (6, at(7), "Acknowledge", 2, None),
            *[
                (
                    7,
                    at(7),
                    "send",
                    1,
                    ["EMAIL", "email", " email", None, "Slack", "console"],
                )
            ]
            * 2,
            (8, at(7), "send", 5, None),
            (9, at(7), "send", 2, []),
            (10, at(7), "send", 404, []),
            (11, at(7), "send", None, ["email"]),
        ],
        "delivery_receipts": [
            (1, 1, "Email", at(9), True, None),
            (2, 1, "email", at(9), False, "mailbox full"),
            (3, 1, "email", at(8), True, None),
            (4, 1, "console ", at(9), True, None),
            (5, 2, "console", at(9), True, "stale"),
            (6, 5, "console", at(9), False, None),
            (7, 3, "none", at(9), True, None),
        ],
        "evaluation_requests": _evaluation_requests(),
        "landing_files": _landing_files(),
    }
