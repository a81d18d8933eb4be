"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

Vectors are normalised before hashing, so the highest cosine is the smallest Euclidean distance.
The search is a join on the bucket key. Each row is indexed in one bucket per hash table. Each query
computes its probes once and joins to the non-empty buckets. Small buckets are packed into a *cell*,
to which a query is shuffled only once, and skewed buckets are salted across several cells. Each
task reranks its candidates by exact cosine and emits the top k, which are merged across tables.
"""

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    size,
    try_divide,
    xxhash64,
)

from tillwatch.llm.probing import PERTURBATIONS_PER_TABLE, HashFamily
from tillwatch.llm.reranking import Vectors, best_in_buckets
from tillwatch.llm.texts import list_array
from tillwatch.operators.lookup import Lookup
from tillwatch.session import checkpoint, checkpoint_with_metrics

# Hash slot width, as a multiple of the distance that covers most true neighbours.
WIDTH_FACTOR = 2.5
MIN_WIDTH = 0.05
# Split buckets that exceed this fraction of a cell to keep cell sizes balanced.
MAX_CELL_SHARE = 1 / 4


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the number of ``neighbours`` to return and the recall/cost trade-off.

    Tuning finds the exact neighbours of ``trial_queries`` hash-sampled rows by brute force, then
    picks the fewest probes that reach ``target_recall``. Each of the ``tables`` shuffles the rows
    once. A task receives about ``cell_values`` corpus vector components and up to ``block_values``
    query vector components; these two settings affect only performance.
    """

    neighbours: int = 5
    tables: int = 4
    target_recall: float = 0.98
    trial_queries: int = 256
    cell_values: int = 2**20
    block_values: int = 2**21


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to finite, non-zero vectors and deduplicate by ID, keeping the minimum vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _limit_duplicates(rows: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` of each vector. Spark applies the limit before the shuffle."""
    window = Window.partitionBy(xxhash64("embedding"), "embedding").orderBy("vec_id")
    numbered = rows.withColumn("copy_no", row_number().over(window))
    return numbered.filter(col("copy_no") <= max_copies).drop("copy_no")


def _checkpoint_with_shape(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the checkpointed DataFrame, its row count and its maximum vector dimension."""
    rows, metrics = checkpoint_with_metrics(
        rows, count=count("*"), dimensions=F.max(size("embedding"))
    )
    return rows, metrics["count"], metrics["dimensions"] or 1


def _index_and_probe_buckets(family: HashFamily | None) -> tuple[Column, Column]:
    """Return the index and probe bucket columns. Without a family, all rows share one bucket."""
    if family is None:
        return expr("array(0L)"), expr("array(0L)")

    @arrow_udf("array<long>")
    def get_index_buckets(embeddings: pa.Array) -> pa.Array:
        keys = family.buckets(Vectors(embeddings, family.dimensions).units).T
        return list_array([family.tables] * len(keys), keys.astype(np.int64).ravel())

    @arrow_udf("array<long>")
    def get_probe_buckets(embeddings: pa.Array) -> pa.Array:
        sequences = map(
            family.probe_sequence, Vectors(embeddings, family.dimensions).units
        )
        return pa.array(
            [keys.astype(np.int64) for keys in sequences], pa.list_(pa.int64())
        )

    return array_distinct(get_index_buckets("embedding")), array_distinct(
        get_probe_buckets("embedding")
    )


def _explode_salts(salt_count_col: str) -> Column:
    return explode(expr(f"sequence(0L, {salt_count_col} - 1)"))


def _hash_salt(salt_count_col: str) -> Column:
    return expr(f"pmod(xxhash64(vec_id), coalesce({salt_count_col}, 1))")


class _Corpus:
    """The searchable vectors. Among duplicate vectors, only the smallest IDs are kept."""

    def __init__(self, vectors: DataFrame, dimensions: int, settings: SearchSettings):
        searchable = _limit_duplicates(
            _get_valid_vectors(vectors), settings.neighbours + 1
        )
        self.rows, self.count, corpus_dimensions = _checkpoint_with_shape(searchable)
        self.dimensions = max(dimensions, corpus_dimensions)
        self.settings = settings

    def _in_cells(
        self, queries: DataFrame, family: HashFamily | None
    ) -> list[DataFrame]:
        """Return each query's probed ``buckets`` per ``cell``, and the corpus rows in each cell."""
        index_buckets, probe_buckets = _index_and_probe_buckets(family)
        rows_per_cell = ceil(self.settings.cell_values / self.dimensions)
        num_cells = self.count * (family.tables if family else 1) // rows_per_cell + 1
        cell = pmod(F.hash("bucket") + col("part"), lit(num_cells)).alias("cell")

        postings = self.rows.withColumn("bucket", explode(index_buckets))
        num_parts = F.ceil(count("*") / ceil(MAX_CELL_SHARE * rows_per_cell)).alias(
            "parts"
        )
        nonempty_buckets = Lookup(postings.groupBy("bucket").agg(num_parts), ["bucket"])
        skewed_buckets = Lookup(nonempty_buckets.table.filter("parts > 1"), ["bucket"])
        candidates = skewed_buckets.attach(postings).withColumn(
            "part", _hash_salt("parts")
        )
        probes = (
            nonempty_buckets.attach(
                queries.select("vec_id", explode(probe_buckets).alias("bucket")),
                "inner",
            )
            .withColumn("part", _explode_salts("parts"))
            .groupBy("vec_id", cell)
            .agg(collect_set("bucket").alias("buckets"))
        )
        return [
            checkpoint(probes),
            candidates.select(cell, "bucket", "vec_id", "embedding"),
        ]

    def search(self, queries: DataFrame, family: HashFamily | None) -> DataFrame:
        """Return each query's top k in its probed buckets, or by brute force without a family."""
        dimensions = self.dimensions
        k = self.settings.neighbours
        probes, candidates = self._in_cells(queries, family)
        num_blocks = F.ceil(count("*") * dimensions / self.settings.block_values).alias(
            "blocks"
        )
        blocks_per_cell = Lookup(probes.groupBy("cell").agg(num_blocks), ["cell"])
        probes = blocks_per_cell.attach(probes.join(queries, "vec_id")).withColumn(
            "block", _hash_salt("blocks")
        )
        candidates = blocks_per_cell.attach(candidates, "inner").withColumn(
            "block", _explode_salts("blocks")
        )
        # Both sides derive from ``blocks_per_cell``; re-alias columns to avoid self-join ambiguity.
        sides = [
            side.toDF(*side.columns).groupBy("cell", "block")
            for side in (probes, candidates)
        ]
        scored = (
            sides[0]
            .cogroup(sides[1])
            .applyInArrow(
                lambda query_rows, rows: best_in_buckets(
                    query_rows, rows, dimensions, k
                ),
                "query_id long, vec_id long, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        # Use dense_rank so that a row found in several hash tables takes only one rank.
        rank = dense_rank().over(rank_window)
        ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k).distinct()

    def tuned_family(self) -> HashFamily:
        """Pick the most projections, then fewest probes, that reach target recall on a sample."""
        settings = self.settings
        sample_queries = checkpoint(
            self.rows.orderBy(xxhash64("vec_id")).limit(settings.trial_queries)
        )
        ground_truth = checkpoint(self.search(sample_queries, None))
        pairs = ground_truth.toArrow()
        max_probes = settings.tables * PERTURBATIONS_PER_TABLE
        if not len(pairs):
            return HashFamily(self.dimensions, settings.tables, 1, 2.0, max_probes)
        pair_ids = ground_truth.select(
            explode(array("query_id", "vec_id")).alias("vec_id")
        )
        pair_vectors = (
            self.rows.join(broadcast(pair_ids), "vec_id", "semi")
            .toArrow()
            .sort_by("vec_id")
        )
        unit_vectors = Vectors(
            pair_vectors["embedding"].combine_chunks(), self.dimensions
        ).units
        query_indices, neighbour_indices = np.searchsorted(
            pair_vectors["vec_id"], [pairs["query_id"], pairs["vec_id"]]
        )
        distances = np.sqrt(np.maximum(2 - 2 * pairs["score"].to_numpy(), 0))
        width = max(
            WIDTH_FACTOR * np.quantile(distances, settings.target_recall), MIN_WIDTH
        )
        for projections in range(self.count.bit_length(), 0, -1):
            family = HashFamily(
                self.dimensions, settings.tables, projections, float(width), max_probes
            )
            probe_counts = _probes_needed(
                family, unit_vectors, query_indices, neighbour_indices
            )
            probes = np.quantile(probe_counts, settings.target_recall, method="higher")
            if probes <= max_probes:
                break
        return replace(family, probes=int(probes))


def _probes_needed(
    family: HashFamily,
    unit_vectors: np.ndarray,
    query_indices: np.ndarray,
    neighbour_indices: np.ndarray,
):
    """Count the probes needed per (query, neighbour) pair, or ``family.probes + 1`` on a miss."""
    buckets = family.buckets(unit_vectors).T
    probe_counts = []
    for query in np.unique(query_indices):
        sequence = family.probe_sequence(unit_vectors[query])
        order = np.argsort(sequence)
        neighbour_buckets = buckets[neighbour_indices[query_indices == query]]
        positions = order.take(
            np.searchsorted(sequence, neighbour_buckets, sorter=order), mode="clip"
        )
        probe_counts.extend(
            np.where(
                sequence[positions] == neighbour_buckets, positions, family.probes
            ).min(axis=1)
            + 1
        )
    return probe_counts


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find each query's approximate nearest neighbours in ``vectors``, excluding its own ID.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Returns
    ``query_id``, the one-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. Ties go to the smaller ID. Buckets are not capped, and
    queries with too few candidates fall back to brute force, so fewer neighbours are returned only
    when the corpus is too small.

    Rows are dropped if the ID is null, or the vector is null, empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Both inputs are deduplicated by ID,
    keeping the minimum vector. If either input is empty, the result is empty.
    """
    queries, query_count, dimensions = _checkpoint_with_shape(
        _get_valid_vectors(queries)
    )
    corpus = _Corpus(vectors, dimensions, settings)
    is_last_rank = col("rank") == settings.neighbours
    results, metrics = checkpoint_with_metrics(
        corpus.search(queries, corpus.tuned_family()), lists=count_if(is_last_rank)
    )
    if metrics["lists"] == query_count:
        return results
    complete_ids = results.filter(is_last_rank).select("query_id")
    incomplete_queries = queries.join(
        complete_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    return results.join(complete_ids, "query_id", "left_semi").union(
        corpus.search(incomplete_queries, None)
    )


def measure_recall(
    results: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> float | None:
    """Return the recall of ``results`` against brute force, or None if there are no neighbours."""
    queries, _, dimensions = _checkpoint_with_shape(_get_valid_vectors(queries))
    ground_truth = _Corpus(vectors, dimensions, settings).search(queries, None)
    hits = results.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(try_divide(count("hit"), count("*"))).first()[0]
