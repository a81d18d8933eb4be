"""Tests for the hybrid detector: full-history scoring, incremental cycles and end-to-end runs."""

import json

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    at,
    count,
    collect_sorted_rows,
    stop_while_writing,
    make_normal_traffic,
    verdict,
)
from tillwatch.jobs import monitor
from tillwatch.plans.counts import HYBRID_WATERMARKS_SQL
from tillwatch.plans.rules import STATUS_ZSCORE_RULES_SQL
from tillwatch.vocabulary import HYBRID_FEATURES, RISK_STATUSES

KEY = ("merchant_id", "ts")
SIGNALS = (*KEY, "mandatory_count", "z_component", "triggered_rules")
INCREMENTAL_FILTER_SQL = f"LEFT JOIN {HYBRID_WATERMARKS_SQL} USING (merchant_id) WHERE ts > coalesce(mark, '-infinity')"


def assert_verdicts_match_formula(verdicts, scaling_keys) -> None:
    weighted_score = 0.6 * verdicts.z_component + 0.4 * verdicts.iso_score
    score_floor = np.array([0, 0.5, 0.75])[verdicts.mandatory_count.clip(upper=2)]
    np.testing.assert_allclose(
        verdicts.anomaly_score, np.maximum(weighted_score, score_floor), atol=0.00051
    )
    level_index = np.digitize(verdicts.anomaly_score, [0.5, 0.75])
    assert (
        verdicts.alert_level == np.array(["NORMAL", "WARNING", "CRITICAL"])[level_index]
    ).all()
    assert (verdicts.is_anomaly == (level_index > 0)).all()
    grouped_scores = verdicts.groupby(scaling_keys).iso_score
    assert (grouped_scores.max() == 1).all() and grouped_scores.min().isin([0, 1]).all()


def reference_isolation_scores(training_pdf, scoring_pdf) -> np.ndarray:
    by_merchant = training_pdf.groupby("merchant_id")[list(HYBRID_FEATURES)]
    means = by_merchant.mean()
    stddevs = by_merchant.std(ddof=0).where(lambda std: std >= 1e-9, np.inf)

    def standardize(pdf) -> np.ndarray:
        centred = (
            pdf[list(HYBRID_FEATURES)].to_numpy()
            - means.loc[pdf.merchant_id].to_numpy()
        )
        return centred / stddevs.loc[pdf.merchant_id].to_numpy()

    scores = brute_force.isolation_scores(
        standardize(training_pdf), standardize(scoring_pdf)
    )
    raw_scores_pdf = scoring_pdf.assign(raw=scores)
    return raw_scores_pdf.groupby("merchant_id").raw.transform(
        lambda score: (score - score.min() + 1e-10) / (np.ptp(score) + 1e-10)
    )


def make_spike(merchant_id: int, minute: int) -> list[tuple]:
    return [count(merchant_id, minute, status, 50_000) for status in RISK_STATUSES]


def test_end_to_end_run_recovers_from_interruption_at_any_stage(store_of):
    # Synthetic uploads: one valid file with a spike and one deliberately malformed file.
    lines = [f"{at(100)},{status},900" for status in ("denied", "failed")]
    files = [
        (
            1,
            1,
            "good.csv",
            "status",
            at(101),
            "\n".join(["timestamp,status,count", *lines]),
        ),
        (
            2,
            1,
            "bad.csv",
            "status",
            at(102),
            f"timestamp,status,count\n{at(101)},denied,many",
        ),
    ]
    history = make_normal_traffic(1, range(60))
    store = store_of(
        status_counts=history,
        landing_files=files,
        hybrid_verdicts=[verdict(7, minute=59)],
    )

    for table in ("loaded_files", "status_counts", "deliveries", "outbox"):
        with stop_while_writing(table):
            monitor.run(store)
    summary = collect_sorted_rows(monitor.run(store))

    assert summary == [(1, 1, at(100), at(100), 1, 1, 1, 1, 2, 0)]
    assert store.read("status_counts").count() == len(history) + 2
    assert collect_sorted_rows(store.read("outbox"), "anomaly_id", "channel") == [
        (8, "console"),
        (8, "email"),
    ]
