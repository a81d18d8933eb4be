"""Helpers for building small synthetic corpora."""

import random

import pyarrow.parquet as pq

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row score spans start end digest cell node anchor epoch weight tokens _salt".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words)).capitalize() + "."


def table(spark, schema: str, rows, partitions: int = 3):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), partitions), schema
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to test name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def contiguous_ranges(positions) -> list[tuple[int, int]]:
    """Merge a set of positions into maximal contiguous [start, end) ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
