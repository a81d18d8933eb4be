"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expm1, lit, log, pmod, sequence, when

from tillwatch.models.vectors import as_matrix, sampling_hash, scores, uniform

SUBSAMPLE_SIZE = 256

# A feature's range within a node must exceed this for it to be considered for a split.
MIN_SPREAD = 1e-7

NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "depth": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "sample_count": pa.int32(),
    }
)
_NODE_DDL = """tree_no INT, node_no INT, depth INT, feature STRING, threshold DOUBLE,
    sample_count INT"""


def expected_path_length(num_samples: np.ndarray | int) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``num_samples`` rows."""
    size = np.maximum(num_samples, 2)
    estimate = 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
    return np.where(size > 2, estimate, num_samples - 1)


def _grow_tree(
    feature_names: Sequence[str], seed: int, candidates: pa.Table
) -> pa.Table:
    """Grow a tree on the candidates with the lowest sampling keys. Node k has children 2k and 2k + 1."""
    tree_no = candidates["tree_no"][0].as_py()
    sample = as_matrix(
        candidates.sort_by("ticket").slice(0, SUBSAMPLE_SIZE)["features"]
    )
    max_depth = math.ceil(math.log2(len(sample)))
    # Pre-generate random numbers for every possible node so they don't depend on other splits.
    random_values = np.random.default_rng([seed, tree_no]).random((2**max_depth, 2))
    nodes, stack = [], [(1, sample)]
    while stack:
        node_no, rows = stack.pop()
        depth = node_no.bit_length() - 1
        feature = None
        threshold = None
        if depth < max_depth and len(rows) > 1:
            low, high = rows.min(axis=0), rows.max(axis=0)
            if len(splittable := np.flatnonzero(high - low > MIN_SPREAD)):
                feature_idx = splittable[
                    int(random_values[node_no, 0] * len(splittable))
                ]
                split_value = low[feature_idx] + random_values[node_no, 1] * (
                    high[feature_idx] - low[feature_idx]
                )
                feature = feature_names[feature_idx]
                threshold = min(split_value, np.nextafter(high[feature_idx], -np.inf))
                goes_right = rows[:, feature_idx] > threshold
                stack += [
                    (2 * node_no, rows[~goes_right]),
                    (2 * node_no + 1, rows[goes_right]),
                ]
        nodes.append((tree_no, node_no, depth, feature, threshold, len(rows)))
    return pa.table(list(map(list, zip(*nodes))), schema=NODE_SCHEMA)


class _Split(NamedTuple):
    column: int
    threshold: float
    left: "_Split | int"
    right: "_Split | int"


def _build_nested_tree(
    nodes: Iterable[dict], feature_names: Sequence[str]
) -> tuple[_Split | int, np.ndarray]:
    """Return a tree as nested splits, with leaves indexed left to right, and each leaf's path length."""
    nodes_by_number = {node["node_no"]: node for node in nodes}
    leaves = []

    def build_subtree(node_no: int) -> _Split | int:
        node = nodes_by_number[node_no]
        if node["feature"] is None:
            leaves.append((node["depth"], node["sample_count"]))
            return len(leaves) - 1
        feature_idx = feature_names.index(node["feature"])
        return _Split(
            feature_idx,
            node["threshold"],
            build_subtree(2 * node_no),
            build_subtree(2 * node_no + 1),
        )

    root = build_subtree(1)
    depths, sizes = np.array(leaves).T
    return root, depths + expected_path_length(sizes)


def _find_leaf_indices(
    node: _Split | int,
    columns: Sequence[np.ndarray],
    leaf_index_arrays: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the leaf index for each row.

    Defined at module level because a recursive closure would create a reference cycle and keep
    the batch in memory.
    """
    if isinstance(node, int):
        return leaf_index_arrays[node]
    feature_idx, threshold, left, right = node
    goes_right = (columns[feature_idx] > threshold).view(np.uint8)
    # Leaves in the right subtree have higher indices, so the maximum selects the correct branch.
    goes_right *= _find_leaf_indices(right, columns, leaf_index_arrays)
    return np.maximum(
        goes_right, _find_leaf_indices(left, columns, leaf_index_arrays), out=goes_right
    )


def _mean_path_lengths(
    trees: Sequence[tuple[_Split | int, np.ndarray]], rows: np.ndarray
) -> np.ndarray:
    """Compute each row's mean path length across the trees.

    Vectorizing every split over all rows is faster than traversing the trees row by row.
    """
    columns = list(np.ascontiguousarray(rows.T))
    max_leaves = max(len(path_lengths) for _, path_lengths in trees)
    leaf_index_arrays = [
        np.full(len(rows), leaf, np.uint8) for leaf in range(max_leaves)
    ]
    total = np.zeros(len(rows))
    for root, path_lengths in trees:
        total += path_lengths.take(_find_leaf_indices(root, columns, leaf_index_arrays))
    return total / len(trees)


def _thresholds_to_ranks(
    node: _Split | int, bin_edges: Sequence[np.ndarray], dtype: np.dtype
) -> _Split | int:
    """Replace each threshold with its rank in the feature's bin edges, to match ``_values_to_ranks``."""
    if isinstance(node, int):
        return node
    rank = np.array(bin_edges[node.column].searchsorted(node.threshold), dtype)
    left, right = (
        _thresholds_to_ranks(child, bin_edges, dtype)
        for child in (node.left, node.right)
    )
    return _Split(node.column, rank, left, right)


def _values_to_ranks(
    bin_edges: Sequence[np.ndarray], dtype: np.dtype, rows: np.ndarray
) -> np.ndarray:
    """Encode each value as the number of bin edges it exceeds, preserving splits in a smaller dtype."""
    ranks = np.empty(rows.T.shape, dtype)
    for feature_idx, edges in enumerate(bin_edges):
        ranks[feature_idx] = edges.searchsorted(np.fmax(rows[:, feature_idx], -np.inf))
    return ranks.T


def _sampling_threshold(size: int) -> float:
    """Return the sampling key cutoff, oversampling about 2x so that every tree gets enough rows."""
    return min(2 * SUBSAMPLE_SIZE / max(size, 1), 1.0)


def _min_sampling_key(key_cols: Sequence[str], trees: int, seed: int) -> Column:
    """Sample the minimum of a row's uniform per-tree sampling keys without generating them all."""
    return -expm1(log(uniform(sampling_hash(key_cols, seed))) / trees)


def is_sample_candidate(
    key_cols: Sequence[str], size: int, trees: int, seed: int
) -> Column:
    """Check whether a row can be in any tree's subsample from ``size`` rows.

    Only these candidates are needed for fitting. Sampling keys are deterministic in ``key_cols``,
    so an excluded row stays excluded as the dataset grows. The candidates can therefore be kept
    as a reservoir sample.
    """
    return _min_sampling_key(key_cols, trees, seed) <= _sampling_threshold(size)


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest over the features in ``names``, stored as a table of up to 511 ``nodes`` per tree."""

    names: tuple[str, ...]
    nodes: pa.Table

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        feature_names: Sequence[str],
        size: int,
        trees: int = 200,
        seed: int = 42,
    ) -> "IsolationForest":
        """Fit the trees in parallel, each on its own subsample of the ``size`` training rows.

        Every row gets an independent sampling key (``ticket``) per tree, and each tree uses the
        rows with the lowest keys. ``df`` only needs the rows that pass ``is_sample_candidate``.
        """
        if size == 0:
            return cls(tuple(feature_names), NODE_SCHEMA.empty_table())
        min_key = col("lowest_ticket")
        other_key = min_key + (1 - min_key) * uniform(
            sampling_hash([*key_cols, "tree_no"], seed)
        )
        sampling_key = when(col("tree_no") == col("best_tree"), min_key).otherwise(
            other_key
        )
        candidates = (
            df.filter(is_sample_candidate(key_cols, size, trees, seed))
            .select(
                *key_cols,
                "features",
                _min_sampling_key(key_cols, trees, seed).alias("lowest_ticket"),
                pmod(sampling_hash(key_cols, seed + 1), lit(trees)).alias("best_tree"),
            )
            .withColumn("tree_no", explode(sequence(lit(0), lit(trees - 1))))
            .select("tree_no", sampling_key.alias("ticket"), "features")
            .filter(col("ticket") <= _sampling_threshold(size))
        )
        nodes = candidates.groupBy("tree_no").applyInArrow(
            lambda tree_rows: _grow_tree(feature_names, seed, tree_rows), _NODE_DDL
        )
        sort_keys = [("tree_no", "ascending"), ("node_no", "ascending")]
        return cls(tuple(feature_names), nodes.toArrow().sort_by(sort_keys))

    @property
    def draw_size(self) -> int:
        return int(self.nodes["sample_count"].to_numpy().max(initial=0))

    def mean_path(self, features_col: Column | str = "features") -> Column:
        """Return the path length of each vector in ``features_col``, averaged over the trees."""
        if self.draw_size < 2:
            return lit(0.0)
        nodes_by_tree = groupby(
            self.nodes.sort_by("tree_no").to_pylist(), itemgetter("tree_no")
        )
        nested_trees = [
            _build_nested_tree(nodes, self.names) for _, nodes in nodes_by_tree
        ]
        features, thresholds = (
            self.nodes[name].to_numpy() for name in ("feature", "threshold")
        )
        bin_edges = [np.unique(thresholds[features == name]) for name in self.names]
        dtype = np.min_scalar_type(max(map(len, bin_edges)))
        trees = [
            (_thresholds_to_ranks(root, bin_edges, dtype), path_lengths)
            for root, path_lengths in nested_trees
        ]
        return scores(
            lambda rows: _mean_path_lengths(
                trees, _values_to_ranks(bin_edges, dtype, rows)
            ),
            features_col,
        )

    def score(self, mean_path: Column | None = None) -> Column:
        """Return the anomaly score between 0 and 1, where higher is more anomalous."""
        if self.draw_size < 2:
            return lit(0.5)
        path_length = self.mean_path() if mean_path is None else mean_path
        return F.pow(2.0, -path_length / float(expected_path_length(self.draw_size)))
