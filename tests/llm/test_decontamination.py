import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpora import (
    documents,
    sorted_tuples,
    make_prose,
    contiguous_ranges,
    read_sample_rows,
    table,
)
from tillwatch.llm import decontamination, queries
from tillwatch.llm.decontamination import drop_contaminated, find_contamination
from tillwatch.operators import lookup

BENCHMARK_SCHEMA = "item_id long, text string"


def tokens(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokens(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokens(text)
        positions = set()
        item_ids = set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[words[start : start + width]]
        results.append(
            (
                doc_id,
                len(words),
                contiguous_ranges(positions),
                sorted(item_ids - {None}),
            )
        )
    return sorted_tuples(results)


def found(spark, rows, items) -> list[tuple]:
    result = find_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    ).collect()
    return sorted_tuples(
        (*row[:2], list(map(tuple, row.spans)), row.item_ids) for row in result
    )


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_finds_all_shared_ngrams_in_repetitive_text(
    spark, monkeypatch, large_benchmark
):
    if large_benchmark:
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "MAX_SIEVE_CELLS", 1)
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return " ".join(
            rng.choices(["a", "averylongword1", "averylongword2"], [5, 2, 1], k=n_words)
        )

    items = [(n, make_text(rng.randint(7, 25))) for n in range(30)] + [(30, "a " * 12)]
    rows = [(n, make_text(rng.randint(0, 60))) for n in range(300)] + [
        (300, "a " * 500)
    ]
    assert found(spark, rows, items) == brute_force_contamination(rows, items)


def test_handles_boundaries_and_edge_case_rows(spark):
    ten_gram = "one two three four five six seven eight nine tén"
    items = [
        (1, ten_gram),
        (1, ten_gram),
        (2, "Solo"),
        (None, "no name"),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        (1, "So: ONE two_three,four\nfive six seven eight nine tén."),
        (2, ten_gram.replace("tén", "tÉn")),
        (3, "one two three four five"),
        (4, "six seven eight nine tén"),
        (5, f"{make_prose(0, 80_000)} {ten_gram} solo"),
        (6, None),
        (7, ""),
        (None, "No name"),
        *[(8, "solo"), (8, "solo"), (8, "solos")],
    ]
    result = found(spark, rows, items)
    assert result == brute_force_contamination(rows, items)
    assert result[0] == (1, 11, [(1, 11)], [1])
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, table(spark, BENCHMARK_SCHEMA, items))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 4, 6, 7, 8]


def test_handles_empty_inputs(spark):
    assert found(spark, [], [(1, "a b")]) == []
    assert found(spark, [(1, "a b"), (2, None)], []) == [(1, 2, [], []), (2, 0, [], [])]


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_tokens, spans, item_ids in brute_force_contamination(rows, items):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_tokens,
                sum(b - a for a, b in spans),
                len(item_ids),
                digest,
                bool(spans),
            )
        )
    assert (
        sorted_tuples(queries.benchmark_overlap(spark, sample_dir).collect())
        == expected
    )
