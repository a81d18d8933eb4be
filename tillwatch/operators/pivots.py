"""Pivot long-format counts to one row per series and time.

There are two pivots. Reports and the ensemble *sum* counts per minute; the hybrid detector
*averages* them per exact timestamp. Both partially aggregate each partition before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, when

from tillwatch.functions.clock import period_start
from tillwatch.functions.numbers import share
from tillwatch.operators.lookup import Lookup
from tillwatch.session import checkpoint
from tillwatch.vocabulary import MINUTE_COUNTS, SERIES_KEY, STATUSES, WATCHED_AUTH_CODES

_COMPLETE_ROW_FILTER = "ts IS NOT NULL AND status IS NOT NULL AND tx_count IS NOT NULL"
_CODE_BITMASK_COLUMNS = ("low_codes", "high_codes")
_AUTH_TOTALS = ("total_auth", *(f"auth_{code}" for code in WATCHED_AUTH_CODES))


def sum_tx_count(condition: str = "true") -> Column:
    """Sum ``tx_count`` over the rows matching ``condition``, returning 0 if there are none."""
    return expr(f"coalesce(sum(IF({condition}, tx_count, 0)), 0)")


def status_sums() -> list[Column]:
    """Return a sum expression per known status, plus ``total_count`` over all statuses."""
    sums = [sum_tx_count(f"status = '{status}'").alias(status) for status in STATUSES]
    return [*sums, sum_tx_count().alias("total_count")]


def with_minute(counts: DataFrame) -> DataFrame:
    """Add ``minute_ts``, the start of the minute, to the rows that have a timestamp."""
    return counts.withColumn("minute_ts", period_start("ts", "1 minute"))


def minute_pivot(counts: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Sum counts by status per series and minute. Minutes without data produce no row."""
    return with_minute(counts).groupBy(*keys, "minute_ts").agg(*status_sums())


def merge_minute_pivots(partial_pivots: DataFrame) -> DataFrame:
    """Merge per-batch ``minute_pivot`` results into one row per series and minute."""
    return partial_pivots.groupBy(*SERIES_KEY, "minute_ts").agg(
        *(F.sum(name).alias(name) for name in MINUTE_COUNTS)
    )


def with_auth_rates(profile: DataFrame) -> DataFrame:
    """Add each watched code's share of the minute's authorisations."""
    return profile.withColumns(
        {
            f"auth_{code}_rate": share(f"auth_{code}", "total_auth")
            for code in WATCHED_AUTH_CODES
        }
    )


def with_code_number(auth_counts: DataFrame) -> DataFrame:
    """Parse two-digit codes (nearly all codes) into ``number``; put the rest in ``other_code``."""
    is_two_digit = expr(
        f"auth_code IN {tuple(f'{number:02}' for number in range(100))}"
    )
    return auth_counts.withColumn(
        "number", when(is_two_digit, col("auth_code").try_cast("int"))
    ).withColumn("other_code", expr("IF(number IS NULL, auth_code, NULL)"))


def auth_aggregates() -> list[Column]:
    """Return aggregates for the two-digit code bitmasks, the total and each watched code.

    With bitmasks, only the rare other codes need their own shuffle rows for the distinct count.
    """
    return [
        *(
            expr(
                f"bit_or(IF(number DIV 50 = {mask_index}, shiftleft(1L, number % 50), 0)) AS {name}"
            )
            for mask_index, name in enumerate(_CODE_BITMASK_COLUMNS)
        ),
        sum_tx_count().alias("total_auth"),
        *(
            sum_tx_count(f"auth_code = '{code}'").alias(f"auth_{code}")
            for code in WATCHED_AUTH_CODES
        ),
    ]


def auth_sums(auth_counts: DataFrame) -> DataFrame:
    """Compute ``auth_aggregates`` per merchant, minute and ``other_code``."""
    parsed = with_code_number(with_minute(auth_counts))
    return parsed.groupBy(*SERIES_KEY, "minute_ts", "other_code").agg(
        *auth_aggregates()
    )


def merge_auth_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge per-batch ``auth_sums`` results by merchant, minute and ``other_code``."""
    return partial_sums.groupBy(*SERIES_KEY, "minute_ts", "other_code").agg(
        *(bit_or(name).alias(name) for name in _CODE_BITMASK_COLUMNS),
        *(F.sum(name).alias(name) for name in _AUTH_TOTALS),
    )


def profile_of_sums(sums: DataFrame) -> DataFrame:
    """Build the ``auth_profile`` from precomputed ``auth_sums``."""
    bit_count_sql = " + ".join(f"bit_count({name})" for name in _CODE_BITMASK_COLUMNS)
    profile = sums.groupBy(*SERIES_KEY, "minute_ts").agg(
        expr(f"sum({bit_count_sql}) + count(other_code) AS distinct_auth_codes"),
        *(F.sum(name).alias(name) for name in _AUTH_TOTALS),
    )
    return with_auth_rates(profile)


def auth_profile(auth_counts: DataFrame) -> DataFrame:
    """Compute the distinct code count, total and watched-code metrics per merchant and minute."""
    return profile_of_sums(auth_sums(auth_counts))


def filter_complete_rows(counts: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp, status and count, as the hybrid detector requires."""
    return counts.filter(_COMPLETE_ROW_FILTER)


def _known_status_means() -> list[Column]:
    return [
        expr(f"avg(IF(status = '{status}', tx_count, NULL)) AS {status}")
        for status in STATUSES
    ]


def mean_pivot(counts: DataFrame) -> DataFrame:
    """Average each known status's counts per merchant and exact timestamp, using 0 if absent."""
    means = (
        filter_complete_rows(counts)
        .groupBy(*SERIES_KEY, "ts")
        .agg(*_known_status_means())
    )
    return means.fillna(0.0, list(STATUSES))


def means_and_sums(counts: DataFrame, sum_statuses: Sequence[str]) -> DataFrame:
    """Compute the inputs to both pivots in one scan: one row per timestamp, with its minute.

    The ``complete`` rows match ``mean_pivot``; each ``sum_<status>`` rolls up to the minute total.
    """
    return (
        with_minute(counts)
        .groupBy(*SERIES_KEY, "ts", "minute_ts")
        .agg(
            *_known_status_means(),
            *(
                sum_tx_count(f"status = '{status}'").alias(f"sum_{status}")
                for status in sum_statuses
            ),
            expr(f"bool_or({_COMPLETE_ROW_FILTER}) AS complete"),
        )
        .fillna(0.0, list(STATUSES))
    )


def timestamp_means(counts: DataFrame) -> DataFrame:
    """Compute the mean count of every status, known or unknown, per merchant and timestamp.

    Each timestamp has a row with a null ``other_status`` and a column per known status, null if
    absent. Each unknown status adds a separate row, with its mean in ``other_mean``.
    """
    status_groups_sql = (
        f"IF(status IN {STATUSES}, array(string(NULL)), array(NULL, status))"
    )
    return (
        filter_complete_rows(counts)
        .withColumn("other_status", expr(f"explode({status_groups_sql})"))
        .groupBy(*SERIES_KEY, "ts", "other_status")
        .agg(
            *_known_status_means(),
            expr("avg(IF(status = other_status, tx_count, NULL)) other_mean"),
        )
    )


def filled_status_means(counts: DataFrame) -> DataFrame:
    """Return a zero-filled ``mean_count`` per timestamp for each status a merchant has reported."""
    means = checkpoint(timestamp_means(counts))
    status_names_sql = ", ".join(
        f"IF({status} IS NULL, NULL, '{status}')" for status in STATUSES
    )
    reported = means.selectExpr(
        *SERIES_KEY, f"explode(array(other_status, {status_names_sql})) AS status"
    )
    other_means = means.filter("other_status IS NOT NULL").selectExpr(
        *SERIES_KEY, "ts", "other_status AS status", "other_mean"
    )
    when_clauses = " ".join(f"WHEN '{status}' THEN {status}" for status in STATUSES)
    status_grid = Lookup(reported.dropna().distinct(), SERIES_KEY).attach(
        means.filter("other_status IS NULL"), "inner"
    )
    keys = [*SERIES_KEY, "ts", "status"]
    is_known = col("status").isin(*STATUSES)
    known_rows = status_grid.filter(is_known).selectExpr(
        *keys, f"CASE status {when_clauses} END AS mean_count"
    )
    other_rows = (
        status_grid.filter(~is_known).select(keys).join(other_means, keys, "left")
    )
    return known_rows.union(other_rows).fillna(0.0, ["mean_count"])


def _with_total(
    rows: DataFrame, build_mean_sql: Callable[[str], str] = "sum({})".format
) -> DataFrame:
    means = {
        **{status: build_mean_sql(status) for status in STATUSES},
        "other_mean": "sum(other_mean)",
    }
    filled_means = (
        expr(f"coalesce({mean}, 0D) AS {name}") for name, mean in means.items()
    )
    total_sql = f"{' + '.join(STATUSES)} + other_mean AS total_mean"
    return (
        rows.groupBy(*SERIES_KEY, "ts")
        .agg(*filled_means)
        .selectExpr(*SERIES_KEY, "ts", *STATUSES, total_sql)
    )


def mean_pivot_with_total(counts: DataFrame) -> DataFrame:
    """Return ``mean_pivot`` plus ``total_mean``, the sum of all known and unknown status means."""
    return _with_total(timestamp_means(counts))


def timestamp_sums(counts: DataFrame) -> DataFrame:
    """Compute the sum and row count for each mean, as partial aggregates additive across batches.

    The known statuses of a timestamp share the row with a null ``other_status``.
    """
    conditions = {status: f"status = '{status}'" for status in STATUSES}
    conditions["other"] = f"status NOT IN {STATUSES}"
    return (
        filter_complete_rows(counts)
        .groupBy(
            *SERIES_KEY,
            "ts",
            expr(f"IF({conditions['other']}, status, NULL) AS other_status"),
        )
        .agg(
            *(
                sum_tx_count(condition).alias(f"{kind}_sum")
                for kind, condition in conditions.items()
            ),
            *(
                expr(f"count_if({condition}) AS {kind}_reports")
                for kind, condition in conditions.items()
            ),
        )
    )


def _mean_from_sums(kind: str) -> str:
    return f"try_divide(sum({kind}_sum), sum({kind}_reports))"


def means_of_sums(sums: DataFrame) -> DataFrame:
    """Compute means per timestamp and ``other_status`` from batches of ``timestamp_sums``."""
    output_cols = {**{status: status for status in STATUSES}, "other": "other_mean"}
    return sums.groupBy(*SERIES_KEY, "ts", "other_status").agg(
        *(
            expr(f"{_mean_from_sums(kind)} AS {name}")
            for kind, name in output_cols.items()
        )
    )


def mean_pivot_from_sums(sums: DataFrame) -> DataFrame:
    """Build the ``mean_pivot_with_total`` from precomputed ``timestamp_sums``.

    Only the rare unknown statuses need an extra shuffle to be averaged.
    """
    other_means = means_of_sums(sums.filter("other_status IS NOT NULL"))
    combined = sums.filter("other_status IS NULL").unionByName(
        other_means.select(*SERIES_KEY, "ts", "other_mean"), allowMissingColumns=True
    )
    return _with_total(combined, _mean_from_sums)
