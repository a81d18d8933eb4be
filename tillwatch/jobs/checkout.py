"""Load, classify and summarize checkout files, treating each file as a separate sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillwatch.jobs import ingest
from tillwatch.operators import checkout
from tillwatch.operators.lookup import Lookup
from tillwatch.settings import CheckoutSettings
from tillwatch.sources.store import Store

_FILE_KEY = ["file_id"]
_FLAG_COUNTS = {
    "spikes": "SPIKE",
    "dropouts": "DROPOUT",
    "below_normal": "BELOW_NORMAL",
}


def _summarize_files(
    files: DataFrame, hours: DataFrame, outages: DataFrame
) -> DataFrame:
    sort_key = "struct(-deviation_pct, line_no, hour_label, deviation_pct)"
    flag_stats = hours.groupBy(_FILE_KEY).agg(
        count("*").alias("rows_loaded"),
        *(
            expr(f"count_if(anomaly_flag = '{flag}') AS {name}")
            for name, flag in _FLAG_COUNTS.items()
        ),
        expr(
            f"min(IF(anomaly_flag = 'SPIKE' AND isnotnull(deviation_pct), {sort_key}, NULL)) top"
        ),
    )
    outage_stats = outages.groupBy(_FILE_KEY).agg(
        count("*").alias("outages"),
        F.sum("missed_sales").alias("missed_sales"),
        expr("min(struct(-hours, first_hour)).first_hour AS longest_outage_start"),
        F.max("hours").alias("longest_outage_hours"),
    )
    return (
        files.join(flag_stats, _FILE_KEY, "left")
        .join(outage_stats, _FILE_KEY, "left")
        .selectExpr(
            "*",
            "top.hour_label AS top_spike_label",
            "top.deviation_pct AS top_spike_pct",
        )
        .fillna(0, ["rows_loaded", *_FLAG_COUNTS, "outages", "missed_sales"])
    )


def review_files(
    store: Store, settings: CheckoutSettings = CheckoutSettings()
) -> DataFrame:
    """Load new checkout files, classify their hours, and return the summaries of all files.

    Appends to ``flagged_hours``, ``sheet_anomalies``, ``sheet_outages`` and ``sheet_conclusions``,
    each sorted by file. Every stage reads its source incrementally, so rerunning after an
    interruption writes no duplicates.
    """

    def filter_checkout_files(files: DataFrame) -> DataFrame:
        return files.filter("layout = 'checkout'")

    def flag_hours(files: DataFrame) -> DataFrame:
        new_files = Lookup(filter_checkout_files(files).select(_FILE_KEY), _FILE_KEY)
        return checkout.with_flags(
            new_files.attach(store.read("checkout_hours"), "left_semi"), settings
        )

    def build_summaries(files: DataFrame) -> DataFrame:
        new_files = Lookup(filter_checkout_files(files).select(_FILE_KEY), _FILE_KEY)
        hours_and_outages = (
            new_files.attach(store.read(table), "left_semi")
            for table in ("flagged_hours", "sheet_outages")
        )
        return _summarize_files(filter_checkout_files(files), *hours_and_outages)

    def run_stage(target: str, source: str, transform, *args) -> None:
        store.catch_up(
            target,
            source,
            lambda df: transform(df, *args).sortWithinPartitions(_FILE_KEY),
        )

    ingest.load_new_files(store, layouts=("checkout",))
    run_stage("flagged_hours", "loaded_files", flag_hours)
    run_stage(
        "sheet_anomalies",
        "flagged_hours",
        checkout.anomalous_hours,
        settings,
        _FILE_KEY,
    )
    run_stage(
        "sheet_outages", "flagged_hours", checkout.dropout_runs, settings, _FILE_KEY
    )
    run_stage("sheet_conclusions", "loaded_files", build_summaries)
    return store.read("sheet_conclusions")
