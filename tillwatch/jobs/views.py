"""Platform-wide per-minute views for ad-hoc SQL that stay in sync with the counts table.

A view created from a DataFrame keeps its original file listing. These views are instead defined in
SQL over the counts table's Spark catalog entry, which is refreshed on every write. A reload by
another application is visible if both applications share a metastore.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.rolling import TREND_COLUMNS, TREND_ROWS
from tillwatch.sources.store import Store
from tillwatch.vocabulary import RISK_STATUSES, STATUSES

PIVOT_VIEW = "monitoring_minute_pivot"
ROLLUPS_VIEW = "monitoring_minute_with_rollups"

_BLOCK_ROWS = 4096


def _build_pivot_sql(counts_table: str) -> str:
    sums = (
        f"coalesce(sum(IF(status = '{name}', tx_count, 0)), 0) AS {name}"
        for name in STATUSES
    )
    return f"""
        SELECT minute_ts, {", ".join(sums)}, coalesce(sum(tx_count), 0) AS total_count
        FROM (SELECT window(ts, '1 minute').start AS minute_ts, status, tx_count FROM {counts_table})
        GROUP BY minute_ts"""


def _build_rollups_sql() -> str:
    """Build the trailing-average query, partitioned into blocks that overlap by the lookback."""
    averages = (
        f"avg({status}) OVER frame AS {name}" for status, name in TREND_COLUMNS.items()
    )
    last_block = f"(place + {TREND_ROWS - 1}) DIV {_BLOCK_ROWS}"
    return f"""
        WITH dated AS (SELECT *, to_date(minute_ts) AS day FROM {PIVOT_VIEW}),
        days AS (
            SELECT day, sum(count(*)) OVER (ORDER BY day) - count(*) AS earlier
            FROM dated GROUP BY day),
        placed AS (
            SELECT *, earlier + row_number() OVER (PARTITION BY day ORDER BY minute_ts) AS place
            FROM dated JOIN days USING (day)),
        averaged AS (
            SELECT *, {", ".join(averages)}
            FROM (SELECT *, explode(sequence(place DIV {_BLOCK_ROWS}, {last_block})) AS block
                  FROM placed)
            WINDOW frame AS (PARTITION BY block ORDER BY place ROWS {TREND_ROWS - 1} PRECEDING))
        SELECT minute_ts, {", ".join([*RISK_STATUSES, *TREND_COLUMNS.values()])}
        FROM averaged WHERE block = place DIV {_BLOCK_ROWS}"""


def register_views(store: Store) -> None:
    """Register the platform-wide minute pivot and its trailing averages as temporary views."""
    counts_table = store.table("status_counts").register()
    queries = {
        PIVOT_VIEW: _build_pivot_sql(counts_table),
        ROLLUPS_VIEW: _build_rollups_sql(),
    }
    for name, query in queries.items():
        store.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def compare_views(spark: SparkSession) -> DataFrame:
    """Join the pivot view to the rollup view's trailing averages on ``minute_ts``."""
    averages = spark.table(ROLLUPS_VIEW).select("minute_ts", *TREND_COLUMNS.values())
    return spark.table(PIVOT_VIEW).join(averages, "minute_ts")
