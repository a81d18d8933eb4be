"""Tests that the detectors' incremental history matches a full recomputation from raw counts."""

import numpy as np
import pytest

from tests.support import (
    MINUTES_PER_DAY,
    at,
    count,
    collect_sorted_rows,
    make_normal_traffic,
    verdict,
)
from tillwatch.models import forest
from tillwatch.operators import ordered
from tillwatch.operators.pivots import mean_pivot_with_total, minute_pivot
from tillwatch.session import checkpoint

BUSY_DAYS = [
    day * MINUTES_PER_DAY + minute for day in (0, 1, 2, 5) for minute in range(70)
]
QUIET_DAYS = [day * MINUTES_PER_DAY + minute for day in range(8) for minute in range(6)]
BATCHES = [
    [
        *make_normal_traffic(1, BUSY_DAYS),
        *make_normal_traffic(2, QUIET_DAYS),
        *(
            count(3, day * MINUTES_PER_DAY, "approved", 10**6 - day % 2)
            for day in range(4)
        ),
    ],
    # Late rows: at an existing timestamp, at the end of a day, on an empty day, and before all others.
    [
        count(1, MINUTES_PER_DAY + 69, "denied", 500),
        count(1, MINUTES_PER_DAY + 69.5, "held", 4),
        count(1, 4 * MINUTES_PER_DAY, "failed", 70),
        count(2, MINUTES_PER_DAY + 3, "denied", 300),
        count(2, -3 * MINUTES_PER_DAY, "reversed", 9),
        (2, None, "denied", 1, at(0)),
    ],
    [
        *make_normal_traffic(1, [9 * MINUTES_PER_DAY]),
        *make_normal_traffic(2, [9 * MINUTES_PER_DAY]),
        *make_normal_traffic(4, [MINUTES_PER_DAY]),
    ],
]


def test_expansion_returns_exactly_the_days_sharing_a_window_frame_with_a_selected_day(
    spark,
):
    rng = np.random.default_rng(0)
    sample_counts = rng.integers(1, 6, 60).tolist()
    is_selected = (rng.random(60) < 0.1).tolist()
    days_df = spark.createDataFrame(
        [(1, day, sample_counts[day], is_selected[day]) for day in range(60)],
        "series int, day int, samples long, chosen boolean",
    )

    def shares_frame(earlier: int, later: int) -> bool:
        return earlier <= later and sum(sample_counts[earlier + 1 : later]) + 2 <= 7

    selected_days = np.flatnonzero(is_selected)
    result_df = ordered.expand_to_overlapping_days(days_df, ["series"], frame_rows=7)
    assert collect_sorted_rows(result_df, "day", "follows IS TRUE") == [
        (day, any(shares_frame(other, day) for other in selected_days))
        for day in range(60)
        if any(
            shares_frame(other, day) or shares_frame(day, other)
            for other in selected_days
        )
    ]
