"""Tables stored as plain partitioned Parquet directories, readable by any Parquet reader.

    <table>/version=000000-added/batch=000000001-<label>/day=2026-03-02/part-....parquet

An append adds a ``batch`` partition and a replace adds a ``version``; the latest version is the
current table. Writes are staged and committed by rename, so readers never see partial data. They
are also idempotent: a write whose label already exists is skipped, so an interrupted job can be
rerun. Committed data is never overwritten or deleted. Only one job may append to a table at a time.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from datetime import date, datetime
from functools import cache, reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructType

from tillwatch.functions.clock import timestamp_literal
from tillwatch.sources.folders import Folder, literal_path

# Matches appended batches in all versions, excluding those written by a replace or compaction.
APPENDED_BATCH_GLOB = "version=*/batch=[0-9]*"

# Compaction is not worthwhile at or below this batch count.
FEW_BATCHES = 24

_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_REWRITE_LABEL = "rewritten"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9-]+")
_BATCH_PATH_PATTERN = re.compile(
    r"version=[^/]+/batch=(?P<first>all)?(?P<number>\d+)-(?P<label>.+)"
)

_parse_schema = cache(StructType.fromDDL)


class Version(NamedTuple):
    """A full snapshot if ``whole``, otherwise a delta on the input table of the same name."""

    number: int = 0
    whole: bool = False

    def __str__(self) -> str:
        return f"version={self.number:06}-{'whole' if self.whole else 'added'}"


class Batch(NamedTuple):
    """A committed write. ``appended`` is false if the write created a new version."""

    number: int
    label: str
    appended: bool
    path: str


class Table:
    """A versioned table, optionally layered on an input table at ``base`` that is read in place.

    If ``dated_by`` is set, the table is partitioned by that column's date. Set ``scattered`` when
    each write task holds rows for many days, to rebalance by day before writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        base: str | None = None,
        dated_by: str | None = None,
        scattered: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema and _parse_schema(schema)
        self.base = base
        self.dated_by = dated_by
        self.scattered = scattered
        is_date = dated_by and self.schema[dated_by].dataType == DateType()
        self._day = dated_by if is_date else "day"

    def versions(self) -> list[Version]:
        """List all versions, oldest first. Files of all but the latest can be archived."""
        names = (
            name.removeprefix("version=") for name in self.folder.matching("version=*")
        )
        versions = [
            Version(int(name.split("-")[0]), name.endswith("whole")) for name in names
        ]
        return sorted(versions) or [Version()]

    def version(self) -> Version:
        return self.versions()[-1]

    def batches(self, version: Version | str | None = None) -> list[Batch]:
        """List the batches of a version (the latest by default), oldest first."""
        names = self.folder.matching(f"{version or self.version()}/batch=*")
        return sorted(
            Batch(
                int(m["number"]),
                m["label"],
                not m["first"],
                f"{self.folder.path}/{m[0]}",
            )
            for m in map(_BATCH_PATH_PATTERN.fullmatch, names)
        )

    def appends(self) -> list[Batch]:
        """List the batches appended since the last replace, including compacted ones."""
        batches = self.batches("version=*")
        replace_numbers = [
            b.number for b in batches if not b.appended and b.label != _REWRITE_LABEL
        ]
        return [
            b
            for b in batches
            if b.appended and b.number > max(replace_numbers, default=0)
        ]

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {batch.label for batch in self.batches("version=*")}

    def next_number(self) -> int:
        return max((batch.number for batch in self.batches()), default=0) + 1

    def days_of(self, batch: Batch) -> list[str]:
        """List a batch's non-null partition dates."""
        names = Folder(self.spark, batch.path).matching(f"{self._day}=[^_]*")
        return [name.partition("=")[2] for name in names]

    def input_path(self, version: Version) -> str | None:
        """Return the path of the input table that a version extends, if any."""
        uses_input = (
            self.base and not version.whole and Folder(self.spark, self.base).exists()
        )
        return self.base if uses_input else None

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        if not self.schema:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self._conform(self.spark.sql("SELECT 1").filter("false"))

    def scan(self, paths: Iterable[str]) -> DataFrame:
        """Read the given batch directories or input files."""
        patterns = list(map(literal_path, paths))
        reader = self.spark.read.schema(self.schema)
        return (
            reader.parquet(*patterns, recursiveFileLookup=True)
            if patterns
            else self.empty()
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes are not visible."""
        return self._read(self.version())

    def added(self) -> DataFrame:
        """Read the rows written by jobs, excluding the input table."""
        return self._read(self.version(), with_input=False)

    def on_days(self, days: Iterable[date | str]) -> DataFrame:
        """Read the given days, pruning all other partitions."""
        day_filter = col(self._day).isin([lit(str(day)).cast("date") for day in days])
        return self._read(self.version(), days=day_filter)

    def between(
        self, start: datetime | str | None, end: datetime | str | None
    ) -> DataFrame:
        """Read the days within the optional, inclusive bounds, plus rows with a null date."""
        day, in_range = col(self._day), lit(True)
        if start:
            in_range &= day >= timestamp_literal(start).cast("date")
        if end:
            in_range &= day <= timestamp_literal(end).cast("date")
        return self._read(self.version(), days=in_range | day.isNull())

    def _folders(self, version: Version) -> list[str]:
        # Spark treats two scans of a directory as identical, even if files were added in between.
        return self.folder.matching(f"{version}/batch=*")

    def _read(
        self, version: Version, with_input: bool = True, days: Column | None = None
    ) -> DataFrame:
        dfs = []
        if with_input and self.input_path(version):
            input_df = self.spark.read.schema(self.schema).parquet(self.base)
            dfs.append(input_df if days is None else self._with_day(input_df))
        if paths := [f"{self.folder.path}/{name}" for name in self._folders(version)]:
            reader = self.spark.read.option("basePath", f"{self.folder.path}/{version}")
            if not self.schema:
                return reader.parquet(*paths).drop("batch")
            read_schema = StructType(list(self.schema))
            if self.dated_by and self._day not in read_schema.names:
                read_schema.add(self._day, DateType())
            dfs.append(reader.schema(read_schema).parquet(*paths))
        filtered_dfs = (df if days is None else df.filter(days) for df in dfs)
        projected_dfs = [df.selectExpr(*self.schema.names) for df in filtered_dfs]
        return reduce(DataFrame.union, projected_dfs) if projected_dfs else self.empty()

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self._day, col(self.dated_by).cast("date"))

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast ``rows`` to the table's schema, filling missing columns with nulls."""
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({field.name if field.name in input_columns else 'NULL'}"
                f" AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        rows = self._conform(rows) if self.schema else rows
        if self.dated_by:
            rows = self._with_day(rows)
        # Rebalancing needs adaptive query execution to split skewed day partitions.
        if (
            self.scattered
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            rows = rows.hint("rebalance", self._day)
        partition_columns = [self._day] if self.dated_by else []
        rows.write.options(**_NO_SUCCESS_FILE_OPTIONS).parquet(
            path, partitionBy=partition_columns
        )

    def _batch_name(self, label: str) -> str:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label has only letters, digits and hyphens, unlike {label!r}"
            )
        return f"{self.next_number():09}-{label}"

    def new_batch(
        self, label: str, keep_empty: bool = True
    ) -> AbstractContextManager[str]:
        """Provide a staging directory that is committed as the next batch if the block succeeds."""
        return self.folder.staged(
            f"{self.version()}/batch={self._batch_name(label)}", keep_empty
        )

    def append(self, rows: DataFrame, label: str | None = None) -> Batch | None:
        """Append ``rows`` unless the label already exists, and return the matching batch.

        An empty, unlabelled append to a date-partitioned table creates no batch.
        """
        batch_label = label or uuid.uuid4().hex[:12]
        if not (label and label in self.labels()):
            with self.new_batch(batch_label, keep_empty=bool(label)) as path:
                self._write(rows, path)
            self._announce()
        return next(
            (b for b in self.batches("version=*") if b.label == batch_label), None
        )

    def replace(
        self, rows: DataFrame, label: str | None = None, over: Version | None = None
    ) -> None:
        """Atomically replace the table with ``rows``, unless the label already exists.

        Raises ``FileExistsError`` if another job has already replaced the version ``over``.
        """
        if not (label and label in self.labels()):
            next_version = Version((over or self.version()).number + 1, whole=True)
            self._start(next_version, rows, label or uuid.uuid4().hex[:12])

    def rewrite(self, rows: DataFrame) -> None:
        """Replace the job-written rows (see ``added``) with ``rows``."""
        number, is_full_snapshot = self.version()
        self._start(Version(number + 1, is_full_snapshot), rows, _REWRITE_LABEL)

    def compact(self) -> None:
        """Compact the batches into one, so that reads open fewer files."""
        if len(self.batches()) > 1:
            self.rewrite(self.added())

    def tidy(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact the batches, applying ``transform``, once their count exceeds a threshold.

        The threshold is twice the square root of the total write count n, and at least
        ``FEW_BATCHES``. Both the batches listed per read and the amortized compaction cost per
        write therefore grow as O(sqrt(n)).
        """
        batches = self.batches()
        if len(batches) > FEW_BATCHES and len(batches) > 2 * math.isqrt(
            batches[-1].number
        ):
            self.rewrite(transform(self.added()))

    def _start(self, version: Version, rows: DataFrame, label: str) -> None:
        with self.folder.staged(str(version)) as path:
            self._write(rows, f"{path}/batch=all{self._batch_name(label)}")
        self._announce()

    def _announce(self) -> None:
        """Post-write hook for subclasses."""


class PartitionOverwriteTable(Table):
    """A date-partitioned table in which each batch supersedes the day partitions it writes."""

    def revised_days(self) -> set[date]:
        """Return the partition dates written since the last compaction."""
        names = self.folder.matching(f"{self.version()}/batch=[0-9]*/{self._day}=[^_]*")
        return {date.fromisoformat(name.rpartition("=")[2]) for name in names}

    def _folders(self, version: Version) -> list[str]:
        names = self.folder.matching(f"{version}/batch=*/{self._day}=*")
        oldest_first = sorted(
            names, key=lambda name: name.replace("batch=all", "batch=")
        )
        return list({name.rpartition("/")[2]: name for name in oldest_first}.values())


class CataloguedTable(Table):
    """A table queryable by name in SQL. Once registered, each write refreshes its catalog entry."""

    @property
    def sql_name(self) -> str:
        digest = sha256(self.folder.path.encode()).hexdigest()[:12]
        return f"{self.folder.path.rpartition('/')[2]}_{digest}"

    def register(self) -> str:
        """Register the input and the latest version as external tables behind a single view.

        Returns the view name. A replace atomically repoints the view to the new version's table.
        """
        catalog = self.spark.catalog
        version = self.version()
        self.folder.make(str(version))
        table_paths = {
            f"{self.sql_name}_v{version.number}": f"{self.folder.path}/{version}"
        }
        if self.input_path(version):
            table_paths[f"{self.sql_name}_input"] = self.base
        for name, path in table_paths.items():
            if catalog.tableExists(name):
                catalog.refreshTable(name)
            else:
                catalog.createTable(
                    name, path, "parquet", self.schema, recursiveFileLookup="true"
                )
        union_sql = " UNION ALL ".join(f"SELECT * FROM {name}" for name in table_paths)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name} AS {union_sql}")
        return self.sql_name

    def _announce(self) -> None:
        if self.spark.catalog.tableExists(self.sql_name):
            self.register()
