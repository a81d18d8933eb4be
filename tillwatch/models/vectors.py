"""Spark and NumPy interop for feature vectors: Arrow batch scoring and sharded training."""

import math
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillwatch.session import checkpoint

SHARD_ROWS = 8192
MIN_SHARDS = 4
MAX_SHARDS_PER_TASK = 128
TILE_ROWS = 96
SUM_BATCH_SIZE = 2**14
# Up to this many tasks, partial sums (2 MB each by default) are added on the driver with no shuffle.
MAX_DIRECT_SUMS = 16

# Maps one shard to a vector summed over its rows.
type Term = Callable[[np.ndarray], np.ndarray]
# A training coroutine: yields a term per step, receives that term's mean, and returns the model.
type Fitting[Model] = Generator[Term, np.ndarray, Model]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, accurate up to the rounding error of the row norms."""
    distances = left @ (-2 * right.T)
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def apply_in_tiles(
    score: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Apply a row-wise scoring function in tiles of ``TILE_ROWS`` rows.

    Tiles fit in the CPU cache. They all have the same shape, so that matrix multiplication rounds
    a row identically regardless of which batch it is in.
    """
    tiles = np.resize(
        rows, (math.ceil(len(rows) / TILE_ROWS), TILE_ROWS, rows.shape[1])
    )
    return np.concatenate([score(tile) for tile in tiles])[: len(rows)]


def scores(
    score: Callable[[np.ndarray], np.ndarray], vector_col: Column | str = "features"
) -> Column:
    """Apply a matrix scoring function to ``vector_col``, returning one double per row."""

    @arrow_udf("double")
    def score_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(score(as_matrix(vectors)))

    return score_batch(vector_col)


def sampling_hash(keys: Sequence[str], seed: int) -> Column:
    """Return a seeded hash of a row's keys, independent of row order and partitioning."""
    return xxhash64(lit(seed), *keys)


def uniform(hash_col: Column) -> Column:
    """Map a ``sampling_hash`` to a uniform value in (0, 1]."""
    return (shiftrightunsigned(hash_col, 11) + 1) / float(2**53)


def is_sampled(hash_col: Column, fraction: Column | float) -> Column:
    """Return a predicate that is true for about ``fraction`` of ``sampling_hash`` values."""
    return shiftrightunsigned(hash_col, 11) < lit(fraction) * float(2**53)


def sum_over_batches(
    rows: DataFrame,
    num_tasks: int,
    terms: Callable[[pa.RecordBatch], Iterable[Sequence[np.ndarray]]],
) -> list[np.ndarray]:
    """Sum the vector tuples that ``terms`` produces per Arrow batch, across ``num_tasks`` tasks.

    The data collected to the driver is at most ``MAX_DIRECT_SUMS`` times the size of the totals.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Sequence[np.ndarray] = ()
        for vectors in chain.from_iterable(map(terms, batches)):
            totals = list(map(np.add, totals, vectors)) if totals else vectors
        for term_id, total in enumerate(totals):
            chunks = np.array_split(
                total.astype(float), len(total) // SUM_BATCH_SIZE + 1
            )
            chunk_ids = np.arange(len(chunks))
            yield pa.record_batch(
                {"term": [term_id] * len(chunks), "part": chunk_ids, "values": chunks}
            )

    sums = rows.mapInArrow(sum_partition, "term long, part long, values array<double>")
    if num_tasks > MAX_DIRECT_SUMS:
        vector_sum = vector_to_array(Summarizer.sum(array_to_vector(col("values"))))
        sums = sums.groupBy("term", "part").agg(vector_sum.alias("values"))
    totals: dict[int, list[np.ndarray]] = defaultdict(list)
    for (term_id, _), partial_sums in (
        sums.toArrow().to_pandas().groupby(["term", "part"])["values"]
    ):
        totals[term_id].append(sum(partial_sums))
    return list(map(np.concatenate, totals.values()))


class Shards:
    """Training data, hash-partitioned into matrices of up to about ``SHARD_ROWS`` rows each.

    Shard assignment and row order within a shard depend only on the row keys. Values and sums are
    stored in single precision, which absorbs the rounding error of distributed summation. A fit is
    therefore independent of input order and partitioning.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], size: int, width: int, seed: int
    ):
        def pack_shard(shard: pa.Table) -> pa.Table:
            matrix = as_matrix(shard.sort_by("ticket")["features"])
            return pa.table({"matrix": [matrix.astype(np.float32).tobytes()]})

        num_shards = max(math.ceil(size / SHARD_ROWS), MIN_SHARDS)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(
            min(num_shards, parallelism), math.ceil(num_shards / MAX_SHARDS_PER_TASK)
        )
        self.size = size
        self.width = width
        self.packed = checkpoint(
            rows.select(sampling_hash(keys, seed).alias("ticket"), "features")
            .withColumn("shard", pmod("ticket", lit(num_shards)).cast("int"))
            # Assign shards round-robin to avoid skew: every training step waits for the largest task.
            .repartitionById(self.tasks, "shard")
            .groupBy("shard")
            .applyInArrow(pack_shard, "matrix binary")
        )
        [moments] = self.means(
            lambda matrix: np.append(matrix.sum(axis=0), matrix.T @ matrix)
        )
        self.centre = moments[:width]
        self.covariance = moments[width:].reshape(width, width) - np.outer(
            self.centre, self.centre
        )

    def means(self, *terms: Term) -> list[np.ndarray]:
        """Average each term over all training rows in a single pass over the shards."""
        width = self.width

        def evaluate_terms(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
            return (
                [term(shard) for term in terms]
                for shard in _unpack_matrices(batch, width)
            )

        means = (
            total / self.size
            for total in sum_over_batches(self.packed, self.tasks, evaluate_terms)
        )
        return [mean.astype(np.float32).astype(float) for mean in means]

    def train(self, *trainers: Fitting) -> list:
        """Run training coroutines, sharing one data pass per step, and return their models."""
        models, step_means = {}, dict.fromkeys(trainers)
        while step_means:
            pending_terms = {}
            for trainer, mean in step_means.items():
                try:
                    pending_terms[trainer] = trainer.send(mean)
                except StopIteration as stop:
                    models[trainer] = stop.value
            step_means = (
                dict(zip(pending_terms, self.means(*pending_terms.values())))
                if pending_terms
                else {}
            )
        return [models[trainer] for trainer in trainers]

    def rows_from(
        self, func: Callable[[np.ndarray], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard and return the results as a DataFrame."""
        width = self.width

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(func, _unpack_matrices(batch, width))

        return self.packed.mapInArrow(map_shards, schema)


def _unpack_matrices(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for packed in batch["matrix"]:
        yield np.frombuffer(packed.as_buffer(), np.float32).reshape(-1, width).astype(
            float
        )
