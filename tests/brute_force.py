"""Brute-force reference implementations used to validate the distributed models."""

import math

import numpy as np


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - row, axis=1) for row in left])


def nearest_indices(distances: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(distances.round(9), axis=1, kind="stable")[:, :k]


def local_outlier_factor(
    training: np.ndarray, rows: np.ndarray, n_neighbours: int = 20
) -> np.ndarray:
    k = min(n_neighbours, len(training) - 1)
    if k == 0:
        return np.ones(len(rows))
    train_dists = pairwise_distances(training, training)
    np.fill_diagonal(train_dists, np.inf)
    k_distance = np.sort(train_dists, axis=1)[:, k - 1]

    def mean_reachability(dists: np.ndarray) -> np.ndarray:
        reach = np.take_along_axis(
            np.maximum(dists, k_distance), nearest_indices(dists, k), axis=1
        )
        return reach.mean(axis=1) + 1e-10

    query_dists = pairwise_distances(rows, training)
    densities = (1 / mean_reachability(train_dists))[nearest_indices(query_dists, k)]
    return densities.mean(axis=1) * mean_reachability(query_dists)


def average_path_length(n_samples: int) -> float:
    if n_samples <= 2:
        return n_samples - 1
    return (
        2 * (math.log(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
    )


def isolation_scores(
    training: np.ndarray, rows: np.ndarray, n_trees: int = 200
) -> np.ndarray:
    rng = np.random.default_rng(99)
    sample_size = min(256, len(training))
    path_lengths = np.zeros(len(rows))

    def split_node(sample: np.ndarray, row_indices: np.ndarray, depth: int) -> None:
        varying_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-7)
        if depth == math.ceil(math.log2(sample_size)) or len(varying_features) == 0:
            path_lengths[row_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            child_indices = row_indices[compare(rows[row_indices, feature], threshold)]
            split_node(
                sample[compare(sample[:, feature], threshold)], child_indices, depth + 1
            )

    for _ in range(n_trees):
        split_node(rng.permutation(training)[:sample_size], np.arange(len(rows)), 0)
    return 2 ** (-path_lengths / n_trees / average_path_length(sample_size))


def one_class_svm_scores(rows: np.ndarray, nu: float = 0.05) -> np.ndarray:
    """Solve the exact SVM by accelerated projected gradient and return the negated kernel sums."""
    kernel = np.exp(
        -(pairwise_distances(rows, rows) ** 2) / (rows.shape[1] * rows.var())
    )

    def project_to_feasible_set(point: np.ndarray) -> np.ndarray:
        low, high = point.min() - 1, point.max()
        for _ in range(40):
            shift = (low + high) / 2
            exceeds_target = np.clip(point - shift, 0, 1).sum() > nu * len(rows)
            low, high = (shift, high) if exceeds_target else (low, shift)
        return np.clip(point - shift, 0, 1)

    step_size = 1 / kernel.sum(axis=1).max()
    weights = lookahead = np.full(len(rows), nu)
    for iteration in range(1500):
        updated = project_to_feasible_set(lookahead - step_size * (kernel @ lookahead))
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return -(kernel @ weights)


def linear_reconstruction_error(rows: np.ndarray, n_components: int = 5) -> float:
    variances = np.linalg.eigvalsh(np.cov(rows.T, bias=True))
    return variances[:-n_components].sum() / rows.shape[1]
