"""Compare hourly checkout sales with their seasonal baselines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    expr,
    lag,
    lead,
    try_divide,
)

from tillwatch.functions.frames import trailing_row_count, trailing_sum
from tillwatch.functions.numbers import decimal_literal
from tillwatch.operators.ordered import merge_adjacent_spans
from tillwatch.settings import CheckoutSettings

SHEET_KEY = ("terminal_id", "business_day")
WEEK_DAYS = 7
MONTH_DAYS = 30


def _is_busy(settings: CheckoutSettings) -> str:
    return f"avg_last_month > {decimal_literal(settings.busy_sales)}"


def _is_dropout(settings: CheckoutSettings) -> str:
    return f"today = 0 AND {_is_busy(settings)}"


def _is_spike(settings: CheckoutSettings) -> str:
    return f"today > {decimal_literal(settings.spike_ratio)} * avg_last_month"


def _parse_hour_labels(sheets: DataFrame) -> DataFrame:
    """Keep rows labelled ``00h`` to ``23h`` and parse the label into an integer ``hour``."""
    valid_df = sheets.filter(
        col("hour_label").isin([f"{hour:02}h" for hour in range(24)])
    )
    return valid_df.withColumn("hour", expr("try_cast(left(hour_label, 2) AS INT)"))


def with_flags(
    sheets: DataFrame, settings: CheckoutSettings = CheckoutSettings()
) -> DataFrame:
    """Add each hour's ``deviation_pct`` from its monthly average, and its ``anomaly_flag``."""
    is_weak = f"today < {decimal_literal(settings.weak_ratio)} * avg_last_month AND {_is_busy(settings)}"
    return sheets.drop("deviation_pct", "anomaly_flag").selectExpr(
        "*",
        """CAST(try_divide(100 * (today - avg_last_month), avg_last_month) AS DECIMAL(16, 1))
           AS deviation_pct""",
        f"""CASE WHEN {_is_dropout(settings)} THEN 'DROPOUT'
                 WHEN {_is_spike(settings)} THEN 'SPIKE'
                 WHEN {is_weak} THEN 'BELOW_NORMAL'
                 ELSE 'NORMAL' END AS anomaly_flag""",
    )


def anomalous_hours(
    sheets: DataFrame,
    settings: CheckoutSettings = CheckoutSettings(),
    sheet: Sequence[str] = SHEET_KEY,
) -> DataFrame:
    """Return the flagged hours, with the deviation formatted like ``+62.5%``."""
    return (
        with_flags(sheets, settings)
        .filter("anomaly_flag != 'NORMAL'")
        .selectExpr(
            *sheet,
            "hour_label",
            "today",
            "avg_last_month",
            """concat(IF(deviation_pct < 0, '', '+'), string(coalesce(deviation_pct, 0.0)), '%')
               AS deviation_label""",
            "anomaly_flag",
        )
    )


def sort_by_sheet_and_hour(sheets: DataFrame) -> DataFrame:
    """Sort rows by sheet key, then by hour label."""
    return sheets.orderBy(*SHEET_KEY, "hour_label")


def dropout_runs(
    sheets: DataFrame,
    settings: CheckoutSettings = CheckoutSettings(),
    sheet: Sequence[str] = SHEET_KEY,
) -> DataFrame:
    """Find runs of consecutive dropout hours in each sheet and sum their expected sales."""
    # Each sheet is aggregated to at most 24 rows before the window sorts it.
    row_number = F.row_number().over(Window.partitionBy(*sheet).orderBy("hour"))
    return (
        _parse_hour_labels(sheets.filter(_is_dropout(settings)))
        .groupBy(*sheet, "hour")
        .agg(F.max("avg_last_month").alias("expected"))
        .withColumn("run", col("hour") - row_number)
        .groupBy(*sheet, "run")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").cast("int").alias("hours"),
            F.sum("expected").cast("decimal(20, 2)").alias("missed_sales"),
        )
        .drop("run")
    )


def spikes_before_dropouts(
    sheets: DataFrame, settings: CheckoutSettings = CheckoutSettings()
) -> DataFrame:
    """Find sheets where a dropout follows a busy-hour spike, with the extra and missed sales."""
    is_spike = _is_spike(settings)
    is_dropout = _is_dropout(settings)

    def first_hour_where(condition: str) -> Column:
        return expr(f"min(IF({condition}, hour, NULL))").over(
            Window.partitionBy(*SHEET_KEY)
        )

    def sum_where(amount: str, condition: str) -> Column:
        return expr(f"CAST(sum({amount}) FILTER (WHERE {condition}) AS DECIMAL(20, 2))")

    return (
        _parse_hour_labels(sheets.filter(f"today IS NOT NULL AND {_is_busy(settings)}"))
        .groupBy(*SHEET_KEY, "hour")
        .agg(expr("max(struct(today, avg_last_month)) AS highest"))
        .select(*SHEET_KEY, "hour", "highest.*")
        .filter(f"{is_spike} OR {is_dropout}")
        .withColumn("first_spike_hour", first_hour_where(is_spike))
        .withColumn(
            "first_dropout_hour",
            first_hour_where(f"{is_dropout} AND hour > first_spike_hour"),
        )
        .filter("first_dropout_hour IS NOT NULL")
        .groupBy(*SHEET_KEY, "first_spike_hour", "first_dropout_hour")
        .agg(
            sum_where(
                "today - avg_last_month", f"{is_spike} AND hour < first_dropout_hour"
            ).alias("extra_sales"),
            sum_where(
                "avg_last_month", f"{is_dropout} AND hour >= first_dropout_hour"
            ).alias("missed_sales"),
        )
    )


def _hourly_baselines(sales: DataFrame) -> DataFrame:
    """Compute sales and historical baselines for every hour from a terminal's first day to its last.

    Sales are aggregated to one row per terminal and day before any window is applied, so a window
    partition has one row per day regardless of the terminal's volume.
    """
    hourly_sums = ", ".join(
        f"sum(IF(hour = {hour}, sale_count, 0))" for hour in range(24)
    )
    next_sale_date = lead("sold_on").over(
        Window.partitionBy("terminal_id").orderBy("sold_on")
    )
    hourly_sales = (
        sales.filter("ts IS NOT NULL")
        .selectExpr(
            "terminal_id", "to_date(ts) AS sold_on", "hour(ts) AS hour", "sale_count"
        )
        .groupBy("terminal_id", "sold_on")
        .agg(expr(f"array({hourly_sums}) AS hourly"))
        .withColumn("quiet_until", coalesce(date_sub(next_sale_date, 1), "sold_on"))
        .selectExpr("*", "explode(sequence(sold_on, quiet_until)) AS business_day")
        .selectExpr("*", "posexplode(hourly) AS (hour, sold)")
        .selectExpr(
            *SHEET_KEY,
            "hour",
            "IF(business_day = sold_on, coalesce(sold, 0), 0) AS today",
        )
    )
    same_hour_window = Window.partitionBy("terminal_id", "hour").orderBy("business_day")

    def mean_of_previous(days: int) -> Column:
        total = trailing_sum("today", same_hour_window, days + 1) - col("today")
        num_previous_days = trailing_row_count(same_hour_window, days + 1) - 1
        return try_divide(total.cast("decimal(20, 0)"), num_previous_days).cast(
            "decimal(20, 2)"
        )

    return hourly_sales.withColumns(
        {
            "yesterday": lag("today").over(same_hour_window),
            "same_day_last_week": lag("today", WEEK_DAYS).over(same_hour_window),
            "avg_last_week": mean_of_previous(WEEK_DAYS),
            "avg_last_month": mean_of_previous(MONTH_DAYS),
        }
    )


def sheets_from_sales(sales: DataFrame) -> DataFrame:
    """Build checkout sheets for terminals that only upload raw sales. Missing hours count as 0."""
    labelled = _hourly_baselines(sales).withColumn(
        "hour", expr("lpad(hour, 2, '0') || 'h'")
    )
    return labelled.withColumnRenamed("hour", "hour_label")


def outages(
    sales: DataFrame, settings: CheckoutSettings = CheckoutSettings()
) -> DataFrame:
    """Find runs of dropout hours in raw sales and sum the missed sales. Runs may span midnight."""
    dropouts = (
        _hourly_baselines(sales)
        .filter(_is_dropout(settings))
        .withColumn(
            "start", expr("to_timestamp_ntz(business_day) + make_dt_interval(0, hour)")
        )
        .selectExpr(
            "terminal_id",
            "start AS first_hour",
            "start AS last_hour",
            "1 AS hours",
            "avg_last_month AS missed_sales",
        )
    )
    aggregations = {
        "hours": lambda hours: F.sum(hours).cast("int"),
        "missed_sales": lambda missed: F.sum(missed).cast("decimal(25, 2)"),
    }
    return merge_adjacent_spans(
        dropouts, ["terminal_id"], "first_hour", "last_hour", "1 hour", aggregations
    )
