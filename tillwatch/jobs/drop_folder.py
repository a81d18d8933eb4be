"""Ingest plain CSV files of any size from a drop folder.

Files can be at any depth under ``layout=<layout>/merchant_id=<id>/``. Each is read line by line,
in splits, and loaded all-or-nothing. Its outcome is recorded in ``dropped_files`` before its rows
are written to the layout's table, so the next run can recover from an interruption between the
two writes or partway through a file.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from tillwatch.operators.lookup import Lookup
from tillwatch.session import run_concurrently
from tillwatch.sources import landing
from tillwatch.sources.folders import literal_path
from tillwatch.sources.landing import LAYOUTS
from tillwatch.sources.store import Store

OUTCOMES_TABLE = "dropped_files"

# Maximum number of files per batch. Only their paths are collected to the driver.
FILES_PER_BATCH = 10_000


def _read_typed_rows(files: DataFrame, layout: str) -> DataFrame | None:
    """Read this layout's files as typed rows with merchant IDs, or return None if none match."""
    layout_files = files.filter(col("layout") == layout)
    paths = [literal_path(path) for [path] in layout_files.select("path").collect()]
    if not paths:
        return None
    merchant_lookup = Lookup(layout_files.select("file_id", "merchant_id"), ["file_id"])
    lines = landing.read_lines(files.sparkSession, paths, layout)
    return landing.filed(merchant_lookup.attach(lines, "inner"), layout)


def _recover_incomplete_batches(store: Store) -> None:
    def read_loaded_rows(layout: str, outcomes: DataFrame) -> DataFrame:
        df = _read_typed_rows(outcomes.filter("outcome = 'loaded'"), layout)
        return store.table(LAYOUTS[layout].table).empty() if df is None else df

    for name, layout in LAYOUTS.items():
        store.catch_up(layout.table, OUTCOMES_TABLE, partial(read_loaded_rows, name))


def _load_batch(store: Store, files: DataFrame) -> None:
    merchant_files = files.filter("merchant_id IS NOT NULL")
    typed_dfs = run_concurrently(
        store.spark,
        (partial(_read_typed_rows, merchant_files, name) for name in LAYOUTS),
    )
    dfs_by_layout = {name: df for name, df in zip(LAYOUTS, typed_dfs) if df is not None}
    tables = {
        layout.table: store.table(layout.table).empty() for layout in LAYOUTS.values()
    }
    outcomes = files.withColumn("outcome", lit("unknown_layout"))
    if dfs_by_layout:
        valid_tables, invalid_files = landing.sift(dfs_by_layout)
        tables |= valid_tables
        bad_line_dfs = (
            df.filter("bad").selectExpr(
                "file_id", "line_no AS first_bad_line", "bad_line_text"
            )
            for df in dfs_by_layout.values()
        )
        outcomes = landing.with_outcome(files, invalid_files).join(
            reduce(DataFrame.union, bad_line_dfs), ["file_id", "first_bad_line"], "left"
        )
    final_outcome = expr("IF(merchant_id IS NULL, 'no_sender', outcome)")
    batch = store.table(OUTCOMES_TABLE).append(
        outcomes.withColumn("outcome", final_outcome)
    )
    store.append_all(tables, batch.label)


def load(store: Store, files: DataFrame) -> None:
    """Load the files in a ``landing.dropped_files`` listing that have no recorded outcome.

    The outcome is ``loaded``, ``rejected`` with the first bad line, ``no_sender`` or
    ``unknown_layout``. An invalid file does not block the others.
    """
    _recover_incomplete_batches(store)
    while True:
        new_files = files.join(
            store.read(OUTCOMES_TABLE), "file_id", "left_anti"
        ).orderBy("file_id")
        batch = Lookup(new_files.limit(FILES_PER_BATCH), ["file_id"])
        if batch.size:
            _load_batch(store, batch.table)
        if batch.size < FILES_PER_BATCH:
            return


def count_file_report(store: Store) -> DataFrame:
    """Return the outcome of each status and auth file, with statistics on its loaded rows."""
    count_dfs = (
        store.table(table)
        .added()
        .selectExpr("file_id", "ts", f"{label} AS label", "tx_count")
        for table, label in {
            "status_counts": "status",
            "auth_code_counts": "auth_code",
        }.items()
    )
    totals = (
        reduce(DataFrame.union, count_dfs)
        .groupBy("file_id")
        .agg(
            count("*").alias("rows_loaded"),
            count_distinct("label").alias("labels"),
            F.sum("tx_count").alias("control_total"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    files = store.read(OUTCOMES_TABLE).filter("layout IN ('status', 'auth')")
    report = files.join(totals, "file_id", "left")
    return report.fillna(0, ["rows_loaded", "labels", "control_total"])
