"""Hard negative mining: find rows with a different label that score close to a positive.

Scores are integer inner products of quantised vectors, so the result is exact and reproducible.
Rows are hash-partitioned by id into shards and anchors into blocks, both of bounded size, so
frequent labels or vectors cause no skew. A task searches one (shard, block) tile with the threshold
algorithm, and only the top-k rows of each search are passed on to be merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.sorted_lists import HIGHEST, LOWEST, Hits, Searches, SortedLists
from tillwatch.session import checkpoint

# Smaller shards do not justify the overhead of a separate task.
MIN_SHARD_ROWS = 2048
# Above this limit, a task processes multiple tiles.
MAX_TASKS = 2**20


@dataclass(frozen=True)
class MiningSettings:
    """Settings for mining ``positives`` rows per anchor and ``negatives`` rows per positive.

    A negative scores between ``min_percent`` and ``max_percent`` of its positive's score; the upper
    margin excludes likely false negatives. A component ``x`` is quantised to ``floor(scale * x)``.
    A task holds about ``tile_rows`` rows and as many anchors, which affects only performance.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    tile_rows: int = 2**15

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.tile_rows) < 1:
            raise ValueError(
                "positives, negatives, scale and tile_rows must be positive"
            )
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("need 0 <= min_percent <= max_percent <= 100")


def _quantise_embeddings(tables: list[pa.Table], scale: int) -> Iterator[np.ndarray]:
    """Yield each table's ``embedding`` as an integer matrix, zero-padded to a common width."""
    columns = [table["embedding"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(int(row_lengths.max(initial=1)) for row_lengths in lengths)
    for column, row_lengths in zip(columns, lengths):
        values = np.zeros((len(column), width))
        values[np.arange(width) < row_lengths[:, None]] = column.flatten().to_numpy()
        if np.abs(values).max() < 2**62 / scale:
            yield np.floor(scale * values).astype(np.int64)
        else:
            ratios = map(float.as_integer_ratio, values.ravel().tolist())
            exact = [
                scale * numerator // denominator for numerator, denominator in ratios
            ]
            yield np.array(exact, object).reshape(values.shape)


def _window_bounds(windows: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield the lower and upper bound matrices, padded to a common width with empty windows."""
    lengths = windows.value_lengths().to_numpy()
    present = np.arange(lengths.max()) < lengths[:, None]
    for field, fill_value in (("low", HIGHEST), ("high", LOWEST)):
        bounds = np.full(present.shape, fill_value)
        bounds[present] = windows.flatten().field(field).to_numpy()
        yield bounds


def _hits_in_tile(
    queries: pa.Table, rows: pa.Table, same_label: bool, k: int, scale: int
) -> Hits:
    anchors, vectors = _quantise_embeddings([queries, rows], scale)
    key = "vec_id" if same_label else "label"
    bounds = _window_bounds(queries["windows"].combine_chunks())
    searches = Searches(anchors, queries[key].to_numpy(), *bounds)
    keys = rows[key].to_numpy()
    if not same_label:
        return SortedLists(vectors, keys).search(searches, k)
    labels = rows["label"].to_numpy()
    anchor_labels = queries["label"].to_numpy()
    results = []
    for label in np.intersect1d(labels, anchor_labels):
        row_idx = np.flatnonzero(labels == label)
        query_idx = np.flatnonzero(anchor_labels == label)
        hits = SortedLists(vectors[row_idx], keys[row_idx]).search(
            searches.take(query_idx), k
        )
        results.append(
            hits._replace(anchors=query_idx[hits.anchors], rows=row_idx[hits.rows])
        )
    return Hits.joined(results)


def _search_tile(
    searches: pa.Table, rows: pa.Table, same_label: bool, k: int, scale: int
) -> pa.Table:
    """Return the top ``k`` rows per search and score window, from the same or other labels."""
    rows = rows.sort_by("vec_id")
    hits = Hits.joined([])
    if len(searches) and len(rows):
        hits = _hits_in_tile(searches, rows, same_label, k, scale)
    return pa.table(
        {
            "anchor_id": searches["vec_id"].take(hits.anchors),
            "window": hits.windows,
            "found_id": rows["vec_id"].take(hits.rows),
            "score": hits.scores,
        }
    )


class _Tiling(NamedTuple):
    """The valid rows, with the number of row shards and anchor blocks to partition into."""

    rows: DataFrame
    shards: int
    blocks: int
    scale: int

    def _dealt(self, df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        counts = {"shard": self.shards, "block": self.blocks}
        n_tasks = min(self.shards * self.blocks, MAX_TASKS)
        return (
            df.withColumn(
                hash_col, pmod(xxhash64("vec_id"), lit(counts[hash_col])).cast("int")
            )
            .withColumn(
                replica_col, explode(sequence(lit(0), lit(counts[replica_col] - 1)))
            )
            .withColumn("tile", col("block").cast("long") * self.shards + col("shard"))
            .withColumn("task", (col("tile") % n_tasks).cast("int"))
            .drop(hash_col, replica_col)
            # Assign tiles round-robin; hashing would leave some tasks idle and overload others.
            .repartitionById(n_tasks, "task")
            .groupBy("task", "tile")
        )

    def best(self, searches: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return ``rank``, ``found_id`` and ``score`` of the top ``k`` hits per anchor window."""
        scale = self.scale
        id_type = self.rows.schema["vec_id"].dataType.simpleString()
        hits = (
            self._dealt(searches, "block", "shard")
            .cogroup(self._dealt(self.rows, "shard", "block"))
            .applyInArrow(
                lambda anchors, rows: _search_tile(anchors, rows, same_label, k, scale),
                f"anchor_id {id_type}, window long, found_id {id_type}, score long",
            )
        )
        rank_window = Window.partitionBy("anchor_id", "window").orderBy(
            desc("score"), "found_id"
        )
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def _get_valid_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    record = struct(
        "label", "embedding", coalesce(is_anchor, lit(False)).alias("is_anchor")
    )
    return (
        vectors.filter(isnotnull("vec_id") & isnotnull("label") & is_finite)
        .groupBy("vec_id")
        .agg(F.min(record).alias("facts"))
        .select("vec_id", "facts.*")
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine contrastive training triplets from ``vectors`` (``vec_id``, ``embedding``, ``label``).

    An anchor's positives are the top-scoring other rows with the same label. Each is paired with
    the top-scoring rows of other labels within its margins. The output has ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Ties go
    to the smaller id. A pair with no qualifying negative (e.g. when the positive scores below zero)
    produces no rows, and neither does an empty input.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the minimum by label and vector. Shorter vectors are zero-padded,
    and scores are clamped to the 64-bit range. Other columns are not read.
    """
    valid = checkpoint(_get_valid_vectors(vectors, is_anchor))
    n_rows, n_anchors = valid.select(count("*"), count_if("is_anchor")).first()
    parallelism = valid.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        n_rows // settings.tile_rows + 1, min(parallelism, n_rows // MIN_SHARD_ROWS)
    )
    n_blocks = n_anchors // settings.tile_rows + 1
    tiling = _Tiling(valid.drop("is_anchor"), n_shards, n_blocks, settings.scale)
    anchors = (
        valid.filter("is_anchor").drop("is_anchor").toDF("vec_id", "label", "embedding")
    )

    unbounded = array(struct(lit(LOWEST).alias("low"), lit(HIGHEST).alias("high")))
    positives = checkpoint(
        tiling.best(
            anchors.withColumn("windows", unbounded), True, settings.positives
        ).selectExpr(
            "anchor_id",
            "rank - 1L AS window",
            "found_id AS positive_id",
            "score AS positive_score",
        )
    )

    one_percent = expr("CAST(positive_score AS DECIMAL(19, 0)) * 0.01BD")
    margins = struct(
        ceil(one_percent * settings.min_percent).cast("long").alias("low"),
        floor(one_percent * settings.max_percent).cast("long").alias("high"),
    )
    sorted_windows = sort_array(
        collect_list(struct("window", margins.alias("margins")))
    )
    windows = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        sorted_windows.margins.alias("windows")
    )
    negatives = tiling.best(anchors.join(windows, "vec_id"), False, settings.negatives)
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
