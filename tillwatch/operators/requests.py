"""Validate and score single-minute scoring requests, and generate their alerts.

Every function accepts a batch or streaming DataFrame with one row per request.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    map_entries,
    nullif,
    schema_of_variant,
    transform,
    try_element_at,
    when,
)

from tillwatch.functions.clock import time_text
from tillwatch.functions.evaluation import once
from tillwatch.functions.json_text import (
    is_whole_number,
    parse_object_fields,
    variant_to_string,
    parse_raw_values,
)
from tillwatch.operators.alerts import with_advice
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.rules import rule_verdicts, with_z_scores
from tillwatch.settings import HybridSettings
from tillwatch.vocabulary import CHANNELS, STATUSES

RESPONSE_COLUMNS = (
    "ts_text",
    "triggered_rules",
    "z_component",
    "anomaly_score",
    "alert_level",
    "is_anomaly",
    "advice",
    "recommendation",
)


def _parse_counts(struct_col: str) -> Column:
    """Parse the six status counts: 0 if missing, null unless a non-negative 31-bit integer."""
    status_names = lit(list(STATUSES))

    def parse_count(value: Column, index: Column) -> Column:
        entries = map_entries(parse_raw_values("body"))
        raw_entry = try_element_at(
            F.filter(entries, lambda entry: entry.key == status_names[index]), lit(-1)
        )
        number = value.try_cast("double")
        return (
            when(value.isNull(), 0)
            .when(value.cast("string").rlike(r"\A[0-9]+\z"), value.try_cast("int"))
            .when(schema_of_variant(value).isin("STRING", "BOOLEAN"), None)
            .when(
                (number >= 0) & is_whole_number(raw_entry.value), number.try_cast("int")
            )
        )

    return transform(
        array(*(f"{struct_col}.{status}" for status in STATUSES)), parse_count
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and, for valid requests, ``ts_text`` and the six status counts."""
    reject_reason_sql = """CASE
        WHEN sent IS NULL THEN 'bad_body'
        WHEN schema_of_variant(sent.timestamp) NOT IN ('STRING', 'VOID') THEN 'bad_timestamp'
        WHEN exists(counted, value -> value IS NULL) THEN 'bad_count' END"""
    request_ts = nullif(variant_to_string("sent.timestamp"), lit(""))
    parsed_cols = {
        "ts_text": coalesce(request_ts, time_text("received_at", "T")),
        **{status: get("counted", index) for index, status in enumerate(STATUSES)},
    }
    return (
        requests.withColumn(
            "sent", once(parse_object_fields("body", ["timestamp", *STATUSES]))
        )
        .withColumn("counted", once(_parse_counts("sent")))
        .withColumns(parsed_cols)
        .withColumn("reject_reason", expr(reject_reason_sql))
        .selectExpr(
            *requests.columns,
            "reject_reason",
            *(
                f"IF(reject_reason IS NULL, {name}, NULL) AS {name}"
                for name in parsed_cols
            ),
        )
    )


def score_requests(
    requests: DataFrame, baselines: Lookup, settings: HybridSettings = HybridSettings()
) -> DataFrame:
    """Add an ``outcome`` to each request, plus the verdict and advice for ``scored`` requests."""
    validated = baselines.attach(validate_requests(requests)).selectExpr(
        "*",
        """CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                WHEN mean_approved IS NULL THEN 'no_model'
                ELSE 'scored' END AS outcome""",
    )
    verdicts = with_advice(
        rule_verdicts(with_z_scores(validated), settings), "triggered_rules"
    )
    return verdicts.selectExpr(
        *requests.columns,
        "reject_reason",
        "outcome",
        *(
            f"IF(outcome = 'scored', {name}, NULL) AS {name}"
            for name in RESPONSE_COLUMNS
        ),
    )


def fan_out_alerts(
    responses: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Emit one alert per channel for each anomalous response, regardless of alert level."""
    channel_array = array(*map(lit, channels)).cast("array<string>")
    return responses.select(
        "request_id",
        explode(when(col("is_anomaly"), channel_array)).alias("channel"),
        "merchant_id",
        "ts_text",
        "anomaly_score",
        "alert_level",
        "triggered_rules",
    )
