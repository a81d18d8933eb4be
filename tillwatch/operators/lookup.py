"""Join lookup tables, such as merchant baselines, to data whose join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillwatch.session import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 64 * 2**20
SLOTS_PER_PARTITION = 64
MIN_ROWS_PER_SALT = 50


def _size_in_bytes_sql(col_path: str, kind: DataType) -> str:
    """Return SQL estimating the size in bytes of a scalar or struct. Rejects arrays and maps."""
    if isinstance(kind, StructType):
        return " + ".join(
            _size_in_bytes_sql(f"{col_path}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType | MapType):
        raise TypeError(f"a lookup cannot hold the collection {col_path}")
    if isinstance(kind, StringType | BinaryType):
        return f"16 + coalesce(octet_length({col_path}), 0)"
    return "8"


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | Column | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows``, salting only the hot keys detected in ``rows``.

    One pass counts ``rows`` in a fixed number of hash slots. A slot holding more than half an
    average partition is salted by the hash of ``spread_by``, or by input partition if omitted, and
    its lookup rows are replicated for each salt. ``how`` is ``inner`` or any left-sided join.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    typed_keys = [
        col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys
    ]
    slot = pmod(xxhash64(*typed_keys), lit(num_partitions * SLOTS_PER_PARTITION))
    slot_counts = rows.select(slot.alias("slot")).rollup("slot").count()
    top_slots = dict(
        slot_counts.orderBy(desc("count"), "slot")
        .limit(2 * num_partitions + 1)
        .collect()
    )
    rows_per_salt = max(
        top_slots.pop(None, 0) // (2 * num_partitions), MIN_ROWS_PER_SALT
    )
    hot_slots = [
        f"{slot_id}L, {-(-count // rows_per_salt)}L"
        for slot_id, count in top_slots.items()
        if count > rows_per_salt
    ]
    if not hot_slots:
        return rows.join(lookup_df, list(keys), how)
    num_salts = coalesce(
        try_element_at(expr(f"map({', '.join(hot_slots)})"), slot), lit(1)
    )
    # The partition ID is stable across task retries and can spread even duplicate rows.
    salt_source = spark_partition_id() if spread_by is None else xxhash64(spread_by)
    salted = rows.withColumn("_salt", pmod(salt_source, num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


class Lookup:
    """A lookup table that is checkpointed once and selects its join strategy by size.

    Small tables are broadcast, and larger ones use ``skew_join``. Pass ``skewed=False`` when
    there can be no hot keys, to skip the skew detection pass. Any additional named aggregates
    are computed during the checkpoint and exposed in ``figures``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        skewed: bool = True,
        **metrics: Column,
    ):
        row_bytes = " + ".join(
            _size_in_bytes_sql(field.name, field.dataType) for field in table.schema
        )
        total_bytes = expr(f"coalesce(sum(16L + {row_bytes}), 0)")
        self.table, self.figures = checkpoint_with_metrics(
            table, size=F.count("*"), bytes=total_bytes, **metrics
        )
        self.size, self.bytes = self.figures["size"], self.figures["bytes"]
        self.keys = list(keys)
        self.skewed = skewed

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the table to ``rows``; ``how`` is ``inner`` or any left-sided join."""
        if self.bytes <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(self.table), self.keys, how)
        table = self.table.hint("merge")
        if self.skewed and not rows.isStreaming:
            return skew_join(rows, table, self.keys, how)
        return rows.join(table, self.keys, how)
