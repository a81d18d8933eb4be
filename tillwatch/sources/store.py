"""Access by name to the tables that jobs write under a common root directory."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.alerts import with_latest_notified_at, with_settled_state
from tillwatch.operators.baselines import latest_revisions
from tillwatch.operators.volume_reports import TimeBound
from tillwatch.session import new_scratch_path, run_concurrently
from tillwatch.sources.partitioned import (
    CataloguedTable,
    PartitionOverwriteTable,
    Table,
)
from tillwatch.sources.schemas import (
    PARTITION_DATE_COLUMNS,
    INPUT_SCHEMAS,
    PARTITION_OVERWRITE_TABLES,
    SCATTERED,
    STORE_SCHEMAS,
)
from tillwatch.sources.tables import table_path

_TABLE_CLASSES = {
    "status_counts": CataloguedTable,
    **dict.fromkeys(PARTITION_OVERWRITE_TABLES, PartitionOverwriteTable),
}
_ALERT_HANDLING_TABLES = ("handled_alerts", "acknowledgements")


class Store:
    """A collection of tables under one root directory.

    If ``data_dir`` is set, a table is layered on the input table of the same name. Input tables
    are read in place and never copied or modified.
    """

    def __init__(self, spark: SparkSession, root: str, data_dir: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.data_dir = data_dir

    @classmethod
    def fresh(cls, spark: SparkSession, data_dir: str | None = None) -> "Store":
        """Create a store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark), data_dir)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, data_dir: str) -> "Store":
        """Open the store at ``root`` if given, or else a new one over the unmodified inputs."""
        return cls(spark, root, data_dir) if root else cls.fresh(spark, data_dir)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def within(self, name: str) -> "Store":
        """Return a store in a subdirectory, for a job's private tables."""
        return Store(self.spark, self.path(name))

    def table(self, name: str) -> Table:
        has_input_table = self.data_dir and name in INPUT_SCHEMAS
        return _TABLE_CLASSES.get(name, Table)(
            self.spark,
            self.path(name),
            STORE_SCHEMAS.get(name),
            table_path(self.data_dir, name) if has_input_table else None,
            PARTITION_DATE_COLUMNS.get(name),
            name in SCATTERED,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's current state, merging in any separately recorded updates."""
        df = self.table(name).read()
        if name == "hybrid_verdicts":
            return self.with_notified(df)
        if name == "alert_outbox":
            return with_settled_state(df, self.read("settled_messages"))
        if name == "status_baselines":
            return latest_revisions(df)
        return df

    def handled(
        self, start: TimeBound = None, end: TimeBound = None
    ) -> DataFrame | None:
        """Return the ``notified_at`` updates that may apply to verdicts in a time range.

        Updates come from alerts and acknowledgements. Returns None if neither has been written.
        """
        tables = [
            table
            for table in map(self.table, _ALERT_HANDLING_TABLES)
            if table.batches()
        ]
        if not tables:
            return None
        updates = self.table("acknowledgements").empty()
        for table in tables:
            updates = updates.unionByName(
                table.between(start, end), allowMissingColumns=True
            )
        return updates

    def with_notified(
        self, verdicts: DataFrame, start: TimeBound = None, end: TimeBound = None
    ) -> DataFrame:
        """Update ``notified_at`` on hybrid verdicts, pruning by their time range if known."""
        updates = self.handled(start, end)
        return (
            verdicts if updates is None else with_latest_notified_at(verdicts, updates)
        )

    def append_all(self, table_dfs: Mapping[str, DataFrame], label: str) -> None:
        """Append to several tables concurrently."""
        writes = (
            partial(self.table(name).append, df, label)
            for name, df in table_dfs.items()
        )
        run_concurrently(self.spark, writes)

    def replace_all(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently."""
        writes = (
            partial(self.table(name).replace, df) for name, df in table_dfs.items()
        )
        run_concurrently(self.spark, writes)

    def catch_up(
        self, name: str, source: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to each unprocessed batch of ``source`` and append it to a table.

        A job that updates several tables commits to one source table and derives the others from
        it, so that a failure between two writes neither loses nor duplicates data.
        """
        target_table = self.table(name)
        source_table = self.table(source)
        processed_labels = target_table.labels()
        for batch in source_table.appends():
            if batch.label not in processed_labels:
                target_table.append(
                    transform(source_table.scan([batch.path])), batch.label
                )
