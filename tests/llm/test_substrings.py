import os
import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    sorted_tuples,
    make_prose,
    contiguous_ranges,
    read_sample_rows,
)
from tillwatch.llm import queries
from tillwatch.llm.induced_sort import sorted_suffixes
from tillwatch.llm.spill import SpillingQueue, Workspace
from tillwatch.llm.substrings import RepeatSettings, remove_repeats


def brute_force_duplicate_substrings(rows, min_bytes: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    starts = {text: range(len(text) - min_bytes + 1) for _, text in texts}
    counts = Counter(
        text[pos : pos + min_bytes] for _, text in texts for pos in starts[text]
    )
    results = []
    for doc_id, text in texts:
        repeats = contiguous_ranges(
            {pos for pos in starts[text] if counts[text[pos : pos + min_bytes]] > 1}
        )
        covered = {
            pos for start, end in repeats for pos in range(start, end + min_bytes - 1)
        }
        deduplicated = bytes(
            value for pos, value in enumerate(text) if pos not in covered
        )
        results.append((doc_id, len(text), contiguous_ranges(covered), deduplicated))
    return sorted_tuples(results)


def removed(spark, rows, **options) -> list[tuple]:
    results = remove_repeats(
        documents(spark, rows), RepeatSettings(**options)
    ).collect()
    return sorted_tuples(
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept)) for row in results
    )


@settings(deadline=None, max_examples=60)
@given(
    motif=st.lists(st.integers(1, 3), min_size=1, max_size=40),
    repeats=st.integers(1, 6),
    limit=st.integers(1, 50),
    block=st.sampled_from([2, 9, 1000]),
)
def test_induced_sort_matches_naive_sort(
    tmp_path_factory, motif, repeats, limit, block
):
    text = bytes([*motif * repeats, 0])
    workspace = Workspace(
        str(tmp_path_factory.getbasetemp()), memory_bytes=64, block=block
    )
    blocks = list(sorted_suffixes(np.array(list(text), np.int16), 4, limit, workspace))
    positions, lcp_lengths = (np.concatenate(part).tolist() for part in zip(*blocks))
    assert positions == sorted(
        range(len(text)), key=lambda pos: text[pos:], reverse=True
    )
    common_prefixes = [
        os.path.commonprefix([text[a:], text[b:]])
        for a, b in zip(positions, positions[1:])
    ]
    assert lcp_lengths == [0, *(min(len(prefix), limit) for prefix in common_prefixes)]


def test_shard_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    workspace = Workspace(str(tmp_path), memory_bytes=2**15, block=2**12)
    length = 2**19
    text = workspace.zeros(length, np.int16)
    text[:-1] = np.random.default_rng(0).integers(1, 5, length - 1)
    tracemalloc.start()
    position_sum = sum(
        positions.sum() for positions, _ in sorted_suffixes(text, 5, 400, workspace)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert position_sum == length * (length - 1) // 2
    assert peak_bytes < 8 * length / 2
    assert not list(tmp_path.iterdir())


def test_queue_preserves_order_when_spilling(tmp_path):
    with SpillingQueue(Workspace(str(tmp_path), memory_bytes=16)) as queue:
        for priority, values in [(2, [1, 2]), (-1, [3]), (2, [4, 5]), (-1, [6])]:
            queue.push(priority, np.array(values))
        assert [queue.pop(2).tolist() for _ in range(3)] == [[3, 6], [1, 2], [4, 5]]
        assert not queue


def test_boundaries_and_edge_case_rows_match_brute_force(spark):
    exact_text, short_text, split_text = (
        make_prose(seed, 200).replace("ñé", "y")[:400] for seed in range(3)
    )
    long_text = make_prose(5, 30_000)
    rows = [
        (1, f"<{exact_text}>"),
        (2, f"é{exact_text}è"),
        (3, f"<{short_text[:399]}>"),
        (4, f"[{short_text[:399]}]"),
        (5, split_text[:200]),
        (6, split_text[200:]),
        (7, split_text),
        (8, "a" * 400),
        (9, "b" * 401),
        (10, "xy" * 40_000),
        (11, long_text + long_text[31_000:35_000]),
        (12, None),
        (13, ""),
        (None, make_prose(6, 100)),
        (14, make_prose(7, 100)),
        (14, make_prose(7, 100)),
        (14, make_prose(8, 100)),
    ]
    actual = removed(spark, rows)
    assert actual == brute_force_duplicate_substrings(rows, 400)
    spans_by_id = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert [spans_by_id[doc_id] for doc_id in (1, 3, 7, 8, 9)] == [
        [(1, 401)],
        [],
        [],
        [],
        [(0, 401)],
    ]


def test_frequent_passage_is_fully_deduplicated_across_shards(spark):
    passage = make_prose(0, 12)
    rows = [
        (n, f"{make_prose(n, 9)} {passage[n % 5 :]} {make_prose(n % 7, 6)}")
        for n in range(1, 120)
    ]
    assert removed(
        spark, rows, min_bytes=36, shard_bytes=300
    ) == brute_force_duplicate_substrings(rows, 36)


def test_near_duplicates_with_match_lengths_around_min_bytes(spark):
    rows = []
    for n in range(250):
        text, match_length = make_prose(n, 500).replace("ñé", "y"), 360 + n % 60
        edited = "#".join(
            text[pos : pos + match_length]
            for pos in range(0, len(text), match_length + 1)
        )
        rows += [(2 * n, text), (2 * n + 1, edited)]
    actual = removed(spark, rows)
    assert actual == brute_force_duplicate_substrings(rows, 400)
    assert all(
        bool(spans) == (doc_id // 2 % 60 >= 40) for doc_id, _, spans, _ in actual
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert removed(spark, rows) == brute_force_duplicate_substrings(rows, 400)


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_duplicate_substrings(
            rows, 400
        )
    ]
    assert (
        sorted_tuples(queries.repeated_substrings(spark, sample_dir).collect())
        == expected
    )


def test_queue_without_spill_directory_raises_before_exceeding_memory_limit():
    with SpillingQueue(Workspace(unspilled_bytes=64)) as queue:
        queue.push(0, np.arange(8))
        with pytest.raises(MemoryError, match="Workspace.folder"):
            queue.push(0, np.arange(1))
