"""Tests for streaming output and its timing across micro-batch boundaries, stops and restarts."""

import time
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    at,
    count,
    verdict,
)
from tillwatch.jobs.drill import AlertDrill
from tillwatch.jobs.requests import get_baselines
from tillwatch.sources.tables import stream_table
from tillwatch.streaming import minutes


def read_input_stream(store, name: str):
    return stream_table(store.spark, store.data_dir, name)


def read_state_store(store, stage: str):
    """Read the contents of Spark's state store for a pipeline stage."""
    return store.spark.read.format("statestore").load(store.path(f"progress/{stage}"))


def wait_for_rows(query, store, table: str, min_rows: int) -> None:
    for _ in range(240):
        if store.read(table).count() >= min_rows or query.awaitTermination(0.5):
            return


TWO_STREAM_INPUTS = {
    "status_counts": [
        count(1, 0, "denied", 1),
        count(1, 0, "approved", 3),
        count(1, 90, "x", 1),
    ],
    "auth_code_counts": [
        count(1, 0, "51", 1),
        count(1, 0, "00", 1),
        count(1, 90, "00", 1),
    ],
}
MATCHED_MINUTE = (1, at(0), 4, 0.25, True, 2, 0.5, 0.0)


def test_window_frame_is_restored_from_state_regardless_of_chunk_order():
    state = SimpleNamespace(exists=False)
    state.update = lambda value: vars(state).update(exists=True, get=value)
    columns = ["second", "denied", "failed", "reversed", "total_count"]
    shuffled_chunks = np.random.default_rng(0).permutation(500).reshape(10, 50)

    def process_batch(chunks) -> list[int]:
        pdf_iter = (pd.DataFrame(dict.fromkeys(columns, chunk)) for chunk in chunks)
        [previous_frame] = minutes.recall_frame((1,), pdf_iter, state)
        return previous_frame.denied.tolist()

    assert [process_batch(shuffled_chunks), process_batch([[500]])] == [
        [],
        list(range(441, 500)),
    ]
