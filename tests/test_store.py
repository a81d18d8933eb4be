"""Tests for the store and the jobs that load into it. All file contents are synthetic."""

import os
from types import SimpleNamespace

import duckdb
import pytest

from tests.support import (
    MINUTES_PER_DAY,
    at,
    count,
    make_input_df,
    collect_sorted_rows,
    stop_while_writing,
    verdict,
)
from tillwatch import session
from tillwatch.jobs import checkout, minute_totals
from tillwatch.sources import partitioned
from tillwatch.sources.store import Store

STATUS_CSV = "timestamp,status,count\n2026-03-09 10:00:00,denied,4\n2026-03-09 10:01:00,denied,6\n"


def upload(file_id: int, content: str = STATUS_CSV) -> tuple:
    return file_id, 7, "counts.csv", "status", at(0), content


def test_append_extends_input_idempotently_and_replace_retains_old_files(
    spark, store_of, tmp_path
):
    table = store_of(status_counts=[count(1, 0, "denied", 1)]).table("status_counts")

    def make_counts_df(tx_count: int):
        return make_input_df(spark, "status_counts", [count(1, 0, "denied", tx_count)])

    table.append(make_counts_df(2), "first")
    snapshot_df = table.read()
    table.append(make_counts_df(99), "first")
    with stop_while_writing("status_counts"):
        table.append(make_counts_df(98), "second")
    table.append(make_counts_df(3), "second")
    table.compact()
    table.append(make_counts_df(97), "second")
    assert collect_sorted_rows(table.read(), "tx_count") == [(1,), (2,), (3,)]
    assert [batch.label for batch in table.appends()] == ["first", "second"]
    assert len(table.batches()) == 1

    files_before = set(tmp_path.rglob("*"))
    table.replace(make_counts_df(4))
    assert collect_sorted_rows(table.read(), "tx_count") == [(4,)]
    assert collect_sorted_rows(snapshot_df, "tx_count") == [(1,), (2,)]
    assert files_before < set(tmp_path.rglob("*"))


def test_table_is_plain_parquet_partitioned_by_day(spark, tmp_path):
    table = Store(spark, tmp_path / "a store, spaced").table("status_counts")
    rows = [
        count(1, 0, "denied", 1),
        count(1, 2 * MINUTES_PER_DAY - 1, "denied", 2),
        (1, None, "x", 3, at(0)),
    ]
    for batch in (rows, rows[:1], []):
        table.append(make_input_df(spark, "status_counts", batch))

    parquet_glob = f"{table.folder.path}/{table.version()}/*/day=2026-*/*.parquet"
    totals = duckdb.sql(
        f"SELECT day, sum(tx_count) FROM '{parquet_glob}' GROUP BY 1 ORDER BY 1"
    )
    assert totals.fetchall() == [(at(0).date(), 2), (at(MINUTES_PER_DAY).date(), 2)]
    assert len(table.batches()) == 2 and os.listdir(table.folder.path) == [
        str(table.version())
    ]
    assert collect_sorted_rows(
        table.on_days([at(MINUTES_PER_DAY).date()]), "tx_count"
    ) == [(2,)]
    assert collect_sorted_rows(
        table.between(at(MINUTES_PER_DAY + 5), None), "tx_count"
    ) == [(2,), (3,)]


def test_single_query_can_read_snapshots_before_and_after_append(spark, tmp_path):
    table = Store(spark, tmp_path).table("anything")
    snapshots = []
    for _ in range(2):
        table.append(spark.range(1))
        snapshots.append(table.read().groupBy("id").count())
    assert collect_sorted_rows(snapshots[0].union(snapshots[1]), "count") == [
        (1,),
        (2,),
    ]


def test_rewritten_day_partition_supersedes_earlier_rows_across_compaction(
    spark, tmp_path
):
    table = Store(spark, tmp_path).table("day_edges")
    for merchant_id, minutes in enumerate(
        [(0, MINUTES_PER_DAY), (MINUTES_PER_DAY, 2 * MINUTES_PER_DAY)]
    ):
        table.append(
            make_input_df(
                spark, "status_counts", [count(merchant_id, n, "", 1) for n in minutes]
            )
        )
    table.compact()
    table.append(
        make_input_df(spark, "status_counts", [count(2, 2 * MINUTES_PER_DAY, "", 1)])
    )

    assert collect_sorted_rows(table.read(), "merchant_id", "ts") == [
        (n, at(n * MINUTES_PER_DAY)) for n in range(3)
    ]


def test_compaction_runs_at_increasing_intervals_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "FEW_BATCHES", 2)
    table = Store(spark, tmp_path).table("anything")
    batch_counts = []
    for i in range(13):
        table.append(spark.range(i, i + 1, 1, 1))
        table.tidy()
        batch_counts.append(len(table.batches()))

    assert batch_counts == [1, 2, 1, 2, 3, 4, 1, 2, 3, 4, 5, 6, 1]
    assert collect_sorted_rows(table.read()) == [(i,) for i in range(13)]


def test_replace_fails_on_stale_version(spark, tmp_path):
    table = Store(spark, tmp_path).table("anything")
    base_version = table.version()
    table.replace(spark.range(1), over=base_version)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(2), over=base_version)
    assert table.read().count() == 1


def test_unknown_tables_and_unsafe_labels_raise_errors(spark, tmp_path):
    table = Store(spark, tmp_path).table("anything")
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_cluster_requires_shared_checkpoint_dir(spark):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert Store.fresh(spark).root.startswith(session.get_shared_dir(spark))


def test_checkout_files_are_processed_exactly_once_despite_interruption_at_any_stage(
    store_of,
):
    hourly_counts = [
        (9, 20),
        (8, 20),
        (10, 0),
        (12, 0),
        (13, 0),
        (15, 4),
        (20, 0),
        (21, 0),
    ]
    checkout_csv = "\n".join(
        ["header", *(f"{hour:02}h,{today},1,1,1,10" for hour, today in hourly_counts)]
    )
    files = [
        (file_id, 7, "a.csv", "checkout", at(0), content)
        for file_id, content in enumerate([checkout_csv, "a\nb", ""])
    ]
    store = store_of(landing_files=[*files, upload(9)])

    for table in (
        "checkout_hours",
        "flagged_hours",
        "sheet_outages",
        "sheet_conclusions",
    ):
        with stop_while_writing(table):
            checkout.review_files(store)
    checkout.review_files(store)

    empty_metrics = (0, 0, 0, 0, None, None, 0, 0, None, None)
    assert collect_sorted_rows(checkout.review_files(store)) == [
        (0, 7, "loaded", 8, 2, 5, 1, "09h", 100, 3, 50, 12, 2),
        (1, 7, "rejected", *empty_metrics),
        (2, 7, "loaded", *empty_metrics),
    ]
    assert store.read("sheet_anomalies").count() == 8


def test_merge_rewrites_only_affected_minutes(store_of):
    rows = [
        count(1, 0, "denied", 2),
        count(1, 1, "denied", 3),
        count(1, 0, "denied", 5, delay=MINUTES_PER_DAY),
    ]
    store = store_of(status_counts=rows)
    table = store.table("minute_totals")
    first_day_df = minute_totals.merge_daily_arrivals(
        store, before=at(MINUTES_PER_DAY).date()
    )
    assert collect_sorted_rows(first_day_df, "denied") == [(2,), (3,)]

    with stop_while_writing("minute_totals"):
        minute_totals.merge_daily_arrivals(store)
    for _ in range(2):
        totals_df = minute_totals.merge_daily_arrivals(store)

    assert collect_sorted_rows(totals_df, "minute_ts", "denied", "batches") == [
        (at(0), 7, 2),
        (at(1), 3, 1),
    ]
    assert collect_sorted_rows(table.scan([table.batches()[-1].path]), "minute_ts") == [
        (at(0),)
    ]
