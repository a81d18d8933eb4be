"""Test helpers for building small tables and comparing results."""

import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillwatch.sources.folders import Folder
from tillwatch.sources.schemas import INPUT_SCHEMAS

MONDAY = datetime(2026, 3, 2)
MINUTES_PER_DAY = 24 * 60


def at(minutes: float, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from the start of the test week."""
    return MONDAY + timedelta(minutes=minutes, seconds=seconds)


def count(merchant, minute, label, tx_count, delay=1.0) -> tuple:
    """Build a status or authorisation count row arriving ``delay`` minutes after its event time."""
    return merchant, at(minute), label, tx_count, at(minute + delay)


def verdict(
    id, merchant=1, minute=0, score="0.6", level="WARNING", **overrides
) -> dict:
    """Build a stored verdict record for the hybrid or ensemble detector."""
    return {
        "id": id,
        "merchant_id": merchant,
        "ts": at(minute),
        "is_anomaly": level != "NORMAL",
        "anomaly_score": Decimal(score),
        "alert_level": level,
        **overrides,
    }


def make_normal_traffic(merchant: int, minutes, scale: float = 1.0) -> list[tuple]:
    """Generate baseline status counts for the given minutes."""
    rng = np.random.default_rng([merchant, int(min(minutes))])
    baseline_rates = {
        "approved": 100,
        "denied": 8,
        "failed": 3,
        "reversed": 2,
        "backend_reversed": 1,
    }
    return [
        count(merchant, int(minute), status, int(rng.poisson(rate * scale)))
        for minute in minutes
        for status, rate in baseline_rates.items()
    ]


@cache
def _arrow_schema(name: str) -> pa.Schema:
    columns = (
        INPUT_SCHEMAS[name].replace("_NTZ", "").replace("ARRAY<STRING>", "STRING[]")
    )
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE empty ({columns})")
        return pa.table(conn.sql("FROM empty")).schema


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow input table from tuples of all columns or dicts of a subset of columns."""
    schema = _arrow_schema(name)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_input_df(spark, name: str, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def append_input_rows(data_dir, name: str, rows) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_unfinished"
    pq.write_table(make_arrow_table(name, rows), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir, **tables) -> str:
    """Write all input tables; those not given are empty."""
    for name in INPUT_SCHEMAS:
        append_input_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(conn.sql(statement))


def collect_sorted_rows(data, *columns: str) -> list[tuple]:
    """Collect the selected columns (all by default) as sorted tuples, with nulls first."""
    table = (
        data
        if isinstance(data, pa.Table)
        else data.selectExpr(*columns or "*").toArrow()
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_sorted_pandas(data, *sort_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by ``sort_columns``, casting decimals to floats."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    decimal_casts = {
        field.name: float for field in table.schema if pa.types.is_decimal(field.type)
    }
    return (
        table.to_pandas()
        .astype(decimal_casts)
        .sort_values(list(sort_columns), ignore_index=True)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    columns = zip(
        actual.schema,
        zip(*collect_sorted_rows(actual)),
        zip(*collect_sorted_rows(expected)),
    )
    for field, actual_col, expected_col in columns:
        if pa.types.is_floating(field.type):
            actual_col = np.array(actual_col, dtype=float)
            expected_col = np.array(expected_col, dtype=float)
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col == expected_col, field.name


def rank_correlation(x, y) -> float:
    return np.corrcoef(pd.Series(x).rank(), pd.Series(y).rank())[0, 1]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_while_writing(table_name: str):
    """Inject a failure between staging and committing a table's files; expect the block to raise."""
    original_staged = Folder.staged

    @contextmanager
    def fail_before_commit(folder, *args):
        with original_staged(folder, *args) as path:
            yield path
            if folder.path.endswith(f"/{table_name}"):
                raise SimulatedJobFailure(f"stopped at {table_name}")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped at"
    ):
        patch.setattr(Folder, "staged", fail_before_commit)
        yield


def corrupt_parquet_rows(directory, pattern: str = "**") -> None:
    """Zero the row data of matching Parquet files, preserving file timestamps and footer statistics."""
    paths = list(Path(directory).glob(f"{pattern}/part-*.parquet"))
    assert paths
    for path in paths:
        file_stat = path.stat()
        content = bytearray(path.read_bytes())
        footer_offset = len(content) - 8 - pq.read_metadata(path).serialized_size
        content[4:footer_offset] = bytes(footer_offset - 4)
        path.write_bytes(content)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
