from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    sorted_tuples,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import nearest, reranking
from tillwatch.llm.nearest import SearchSettings, measure_recall, nearest_neighbours
from tillwatch.llm.probing import HashFamily, generate_perturbation_sets
from tillwatch.llm.queries import nearest_embeddings

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("clusters", [0, 40])
def test_recall_against_brute_force_across_cells_and_blocks(spark, clusters):
    rng = np.random.default_rng(clusters)
    points = rng.normal(size=(2500, 24))
    if clusters:
        points += 4 * rng.normal(size=(clusters, 24))[rng.integers(clusters, size=2500)]
    points *= rng.uniform(0.1, 9, (2500, 1))
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    queries_df = vectors_df.where("vec_id % 25 = 0")
    settings = SearchSettings(cell_values=24_000, block_values=2000)
    result_df = nearest_neighbours(queries_df, vectors_df, settings)

    cosines = normalize_rows(points) @ normalize_rows(points).T - 3 * np.eye(2500)
    rows = result_df.toPandas().sort_values(["query_id", "rank"])
    assert rows["rank"].tolist() == [1, 2, 3, 4, 5] * 100
    assert rows.score.to_numpy() == pytest.approx(
        cosines[rows.query_id, rows.vec_id], abs=1e-14
    )
    assert (np.diff(rows.score.to_numpy().reshape(-1, 5)) <= 0).all()
    exact_top5 = np.argsort(-cosines[rows.query_id])[:, :5]
    recall = (exact_top5 == rows.vec_id.to_numpy()[:, None]).any(axis=1).mean()
    assert recall >= 0.9
    assert measure_recall(result_df, queries_df, vectors_df, settings) == pytest.approx(
        recall
    )


def test_nearest_embeddings_recall_against_brute_force(spark, sample_dir):
    ids, points = map(
        np.array,
        zip(*read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")),
    )
    cosines = normalize_rows(points) @ normalize_rows(points).T - 3 * np.eye(len(ids))
    expected = {
        (ids[query], ids[row]): cosines[query, row]
        for query in np.flatnonzero(ids % 50 == 0)
        for row in np.lexsort((ids, -cosines[query]))[:5]
    }
    result = nearest_embeddings(spark, sample_dir).collect()
    matches = [row for row in result if (row.query_id, row.vec_id) in expected]
    assert len(result) == len(expected) and len(matches) >= 0.9 * len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id])
        for row in matches
    )


@pytest.fixture
def tasks(spark, monkeypatch):
    """Return accumulators counting same-bucket candidate pairs and tasks with over 400 rows."""
    candidate_pairs, oversized_tasks = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def count_and_rerank(probes, candidates, *settings):
        probed = probes["buckets"].combine_chunks().flatten()
        indexed = candidates["bucket"]
        candidate_pairs.add(
            int(np.equal.outer(probed.to_numpy(), indexed.to_numpy()).sum())
        )
        oversized_tasks.add(int(max(len(probes), len(candidates)) > 400))
        return reranking.best_in_buckets(probes, candidates, *settings)

    monkeypatch.setattr(nearest, "best_in_buckets", count_and_rerank)
    return candidate_pairs, oversized_tasks


def test_candidates_are_mostly_limited_to_query_cluster(spark, tasks):
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(300, 16)), 20, 0) + rng.normal(
        0, 0.03, (6000, 16)
    )
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    settings = SearchSettings(trial_queries=16, cell_values=8000)
    result = nearest_neighbours(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, settings
    ).collect()

    assert len(result) == 3000 and all(
        row.vec_id // 20 == row.query_id // 20 for row in result
    )
    assert 16 * 6000 < tasks[0].value < 0.06 * 600 * 6000


def test_skewed_bucket_and_its_queries_are_split_across_tasks(spark, tasks):
    rng = np.random.default_rng(4)
    points = np.vstack([1 + rng.normal(0, 1e-4, (900, 8)), rng.normal(size=(300, 8))])
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    settings = SearchSettings(cell_values=800, block_values=2400)
    result = nearest_neighbours(
        vectors_df.where("vec_id < 900"), vectors_df, settings
    ).toPandas()

    cosines = normalize_rows(points) @ normalize_rows(points).T - 3 * np.eye(1200)
    exact_top5 = np.argsort(-cosines[:900])[:, :5].ravel()
    assert (result.sort_values(["query_id", "rank"]).vec_id == exact_top5).mean() > 0.99
    assert tasks[0].value and not tasks[1].value


def test_reranking_uses_only_probed_buckets_and_deduplicates_candidates(monkeypatch):
    monkeypatch.setattr(reranking, "STEP_VALUES", 1)
    probes = {
        "vec_id": [1, 9],
        "embedding": [[1.0, 0.0], [0.0, 1.0]],
        "buckets": [[7, 5], [4]],
    }
    embeddings = [[1.0, 0.0], [3.0, 4.0], [0.0, 2.0], [3.0, 4.0], [2.0, 0.0], [-1.0]]
    candidates = {
        "bucket": [5, 5, 7, 7, 6, 5],
        "vec_id": [1, 2, 3, 2, 4, 5],
        "embedding": embeddings,
    }
    result = reranking.best_in_buckets(pa.table(probes), pa.table(candidates), 2, 2)
    assert result.to_pydict() == {
        "query_id": [1, 1],
        "vec_id": [2, 3],
        "score": [0.6, 0.0],
    }


def test_results_are_independent_of_partitioning(spark):
    points = np.random.default_rng(5).normal(size=(300, 8)).tolist()
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(points * 3))

    def run_search(**sizes):
        queries_df = vectors_df.where("vec_id % 30 = 0")
        return sorted_tuples(
            nearest_neighbours(
                queries_df, vectors_df, SearchSettings(**sizes)
            ).collect()
        )

    assert run_search(cell_values=80, block_values=120) == run_search()


def test_probing_starts_with_query_buckets_and_prunes_most_rows():
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(3000, 16)))
    family = HashFamily(dimensions=16, tables=4, projections=10, width=1.5, probes=60)
    assert set(family.probe_sequence(unit_vectors[0])[:4]) == set(
        family.buckets(unit_vectors)[:, 0]
    )
    is_probed = np.isin(
        family.buckets(unit_vectors), family.probe_sequence(unit_vectors[0])
    )
    candidates = np.flatnonzero(is_probed.any(axis=0))
    assert 0 in candidates and len(candidates) < 300
    assert len({tuple(row) for row in generate_perturbation_sets(3, 1000)}) == 3**3


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vectors_df = table(
        spark, VECTOR_SCHEMA, [(n, [0.3, -0.7, 0.11]) for n in range(600)]
    )
    result_df = nearest_neighbours(
        vectors_df.where("vec_id = 2"), vectors_df, SearchSettings(cell_values=500)
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    rows = [
        (0, [1e200, 0.0]),
        (0, [1e200, 0.0]),
        (1, [-1e-200, 0.0]),
        (2, [0.0, 0.0, 2.0]),
    ]
    rows += [*enumerate(invalid_vectors, 3), (None, [1.0, 0.0])]
    vectors_df = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    result_df = nearest_neighbours(vectors_df.where("vec_id % 3 = 0"), vectors_df)
    assert sorted_tuples(result_df.collect()) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


def test_handles_empty_input(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [])
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []
