import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    sorted_tuples,
    make_prose,
    read_sample_rows,
    table,
    words,
)
from tillwatch.llm import jaccard, queries
from tillwatch.llm.components import connected_components
from tillwatch.llm.jaccard import drop_near_duplicates, jaccard_components
from tillwatch.llm.shingles import SizeBand, SimilaritySettings


def brute_force_components(rows, shingle_size: int, threshold: str) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and len(left & right) >= Fraction(threshold) * len(left | right):
            low, high = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted_tuples(
        (doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles
    )


def make_near_duplicate_clusters() -> list[tuple]:
    """Generate clusters of near-duplicates by editing one base text or chaining successive edits.

    Text lengths vary widely, and similarities fall around each tested threshold.
    """
    rng, texts = random.Random(0), []
    for cluster_id, length in enumerate([3, 6, 9, 14, 25, 40, 60, 90, 140, 400]):
        base = words(cluster_id, length)
        for _ in range(120 if length == 90 else 14):
            variant = list(base)
            for _ in range(rng.randint(0, 1 + length // 30)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randint(0, 1)] = words(
                    rng.random(), rng.randint(0, 3)
                )
            texts.append(" ".join(variant))
            base = variant if cluster_id % 2 == 0 else base
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.5")])
def test_components_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "MAX_TILE_BYTES", 20_000)
    rows = make_near_duplicate_clusters()
    result_df = jaccard_components(
        documents(spark, rows), SimilaritySettings(width, Fraction(threshold))
    )
    assert sorted_tuples(result_df.collect()) == brute_force_components(
        rows, width, threshold
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    at_threshold, below_threshold, long_doc = (
        [f"{tag}{n}" for n in range(40_000)] for tag in "abc"
    )
    rows = [
        (1, " ".join(at_threshold[:23])),
        (2, " ".join(at_threshold[:20]).upper()),
        (3, " ".join(below_threshold[:22])),
        (4, " ".join(below_threshold[:19])),
        (5, "Two\x0bwords"),
        (6, " two  WORDS\n"),
        (7, "É"),
        (8, "é"),
        (9, " ".join(long_doc)),
        (10, " ".join(long_doc[4000:])),
        (11, " ".join(long_doc[:20_000] + at_threshold[:20_000])),
        *[(12, None), (13, None), (14, ""), (15, " "), (16, " ")],
    ]
    input_rows = [*rows, rows[0], (None, "two words")]
    result = jaccard_components(
        documents(spark, input_rows), SimilaritySettings(4, 0.85)
    ).collect()
    assert sorted_tuples(result) == brute_force_components(rows, 4, "0.85")
    assert {row.doc_id for row in result if row.doc_id != row.component_id} == {
        2,
        6,
        10,
    }


def test_keeps_one_document_per_duplicate_cluster(spark):
    rows = [(n, make_prose(0, 30)) for n in range(5, 400)] + [
        (1, None),
        (2, "a"),
        (2, "b"),
        (None, "a"),
    ]
    docs_df = documents(spark, [*rows, rows[0]])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_tuples(deduped_df.select("doc_id").collect()) == [
        (1,),
        (2,),
        (2,),
        (5,),
        (None,),
    ]


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


@given(
    st.integers(1, 3000),
    st.integers(0, 3000),
    st.sampled_from(["0.3", "0.8", "0.85", "1"]),
)
def test_compatible_set_sizes_share_a_band_with_enough_slack(small, extra, threshold):
    similarity = SimilaritySettings(4, Fraction(threshold))
    large = min(small + extra, int(small / similarity.threshold))
    min_overlap = min(n for n in range(small + 1) if similarity.links(n, small, large))
    small_band = list(similarity.bands(small))[-1]
    [large_band] = [
        band for band in similarity.bands(large) if band.top == small_band.top
    ]
    assert small + large - 2 * min_overlap <= min(small_band.slack, large_band.slack)
    assert (
        max(small_band.slack, large_band.slack)
        < small_band.segments
        == large_band.segments
    )


def test_allocation_prefers_zero_cost_neighbourhood_to_long_posting_list():
    depths = SimilaritySettings().allocate(
        SizeBand(10, 4, 3), np.array([900, 0, 0, 2]), np.array([0, 0, 50, 1])
    )
    assert depths.tolist() == [0, 2, 1, 1]


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(1, 60), 59)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400)), (7, 7)]
    roots = dict(connected_components(table(spark, "a long, b long", edges)).collect())
    assert roots == dict.fromkeys(range(2, 60), 1) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = brute_force_components(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 4, "0.85"
    )
    assert (
        sorted_tuples(queries.similar_documents(spark, sample_dir).collect())
        == expected
    )
