"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and new files."""
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )
