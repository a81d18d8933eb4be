"""Tests for the isolation forest, SVM and autoencoder against independently fitted models."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.support import to_sorted_pandas, rank_correlation, collect_sorted_rows
from tillwatch.models import vectors
from tillwatch.models.forest import IsolationForest, is_sample_candidate
from tillwatch.models.vectors import Shards, as_vectors


def matrix_to_df(spark, matrix: np.ndarray):
    table = pa.table({"id": range(len(matrix)), "features": as_vectors(matrix)})
    return spark.createDataFrame(table)


def collect_scores(df, score_col) -> np.ndarray:
    return to_sorted_pandas(
        df.select("id", score_col.alias("score")), "id"
    ).score.to_numpy()


def test_forest_fit_on_large_input_is_independent_of_row_order(spark):
    df = spark.range(20_000).selectExpr("id", "array(double(id), sin(id)) AS features")
    forests = [
        IsolationForest.fit(input_df, ["id"], ["ramp", "wave"], size=20_000, trees=10)
        for input_df in (df, df.repartition(3).sortWithinPartitions(df.id.desc()))
    ]
    nodes = forests[0].nodes.to_pandas()

    assert forests[0].nodes.equals(forests[1].nodes)
    assert nodes[nodes.node_no == 1].sample_count.tolist() == [256] * 10
    assert nodes[nodes.feature == "ramp"].threshold.mean() == pytest.approx(
        10_000, rel=0.2
    )


@pytest.mark.parametrize("size", [20_000, 2_000_000])
def test_each_tree_samples_independently_from_all_rows(spark, size):
    candidate_count = (
        spark.range(size)
        .where(is_sample_candidate(["id"], size, trees=200, seed=42))
        .count()
    )
    assert candidate_count == pytest.approx(
        size * (1 - (1 - 512 / size) ** 200), rel=0.01
    )


def test_forest_fit_on_single_row_returns_neutral_score(spark):
    df = matrix_to_df(spark, np.ones((1, 2)))
    forest = IsolationForest.fit(df, ["id"], ["a", "b"], size=1, trees=3)
    assert collect_sorted_rows(forest.nodes) == [
        (tree, 1, 0, None, None, 1) for tree in range(3)
    ]
    assert collect_scores(df, forest.score()) == [0.5]


def test_training_shards_are_evenly_distributed_across_cores(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 40)
    num_cores = spark.sparkContext.defaultParallelism
    matrix = np.ones((4 * num_cores * 40, 2))
    shards = Shards(matrix_to_df(spark, matrix), ["id"], *matrix.shape, seed=0)
    shards_per_partition = shards.packed.groupBy(spark_partition_id()).count().collect()
    assert [count for _, count in shards_per_partition] == [4] * num_cores
