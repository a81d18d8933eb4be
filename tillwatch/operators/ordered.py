"""Order-dependent operators that avoid sorting a whole series in one task.

A window partitioned by merchant would send the largest merchant to a single task. These
operators partition each series into slices, usually days, process the slices in parallel, and
resolve dependencies across slice boundaries using a few rows per slice.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    from_json,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from tillwatch.operators.sliding import SlidingMoments
from tillwatch.session import checkpoint

MAX_SLICE_ROWS = 1_000_000
DAYS_PER_COARSE_SLICE = 128


def day_slices(time_col: str) -> list[str]:
    """Return daily slice expressions for a series with at most one row per minute."""
    return [f"unix_date(to_date({time_col}))"]


def time_slices(time_col: str, max_daily_rows: int) -> list[str]:
    """Return slice expressions, finest first, for up to ``max_daily_rows`` timestamps per day.

    Daily slices are enough unless a day exceeds ``MAX_SLICE_ROWS``. The finest slice is one
    second, which holds at most a million distinct timestamps.
    """
    [day] = day_slices(time_col)
    if max_daily_rows <= MAX_SLICE_ROWS:
        return [day]
    hour = f"{day} * 24L + hour({time_col})"
    return [
        f"({hour}) * 3600 + minute({time_col}) * 60 + second({time_col})",
        hour,
        day,
    ]


def infer_time_slices(df: DataFrame, keys: Sequence[str], time_col: str) -> list[str]:
    """Choose ``time_slices`` from the largest daily row count, assuming distinct timestamps."""
    daily_counts = df.groupBy(*keys, expr(*day_slices(time_col))).count()
    return time_slices(time_col, daily_counts.select(F.max("count")).first()[0] or 0)


def expand_to_overlapping_days(
    days: DataFrame, keys: Sequence[str], frame_rows: int
) -> DataFrame:
    """Return the ``chosen`` days of each series and any days sharing a trailing frame with them.

    ``days`` has one row per series and ``day``, with its row count in ``samples``. ``follows`` is
    true if the frames of a day's first rows extend back into a chosen day, and ``leads`` is true
    if a chosen day's frames extend back into that day.
    """
    asc_window, desc_window = (
        Window.partitionBy(*keys).orderBy(order) for order in ("day", desc("day"))
    )
    end_offset = col("_upto")
    start_offset = col("_upto") - col("samples")
    lookback = frame_rows - 1
    rows_since = start_offset - F.max(when(col("chosen"), end_offset)).over(asc_window)
    rows_until = F.min(when(col("chosen"), start_offset)).over(desc_window) - end_offset
    return (
        days.withColumn("_upto", F.sum("samples").over(asc_window))
        .withColumns({"follows": rows_since < lookback, "leads": rows_until < lookback})
        .filter("chosen OR follows OR leads")
        .drop("_upto")
    )


def with_trailing_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    frame_rows: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    slices: Sequence[str] | None = None,
    days: int | None = None,
    moments: SlidingMoments | None = None,
) -> DataFrame:
    """Add window columns and ``moments`` over trailing frames of at most ``frame_rows`` rows.

    ``build_columns`` receives the ordered window and sets its own frames. A row whose frame fits
    within its slice is computed there. Only the first and last ``frame_rows - 1`` rows of each
    slice pass to the next coarser level, where the first rows are grouped with their predecessors
    regardless of time gaps. The last expression in ``slices`` must be numeric: it is bucketed by
    ``DAYS_PER_COARSE_SLICE`` before the final per-series pass, unless the number of ``days`` with
    data is known not to exceed that size.
    """

    def apply_window(subset: DataFrame, *partition_cols: str) -> DataFrame:
        subset = subset.withColumns(
            build_columns(Window.partitionBy(*partition_cols).orderBy(time_col))
        )
        return moments.added_to(subset, partition_cols, time_col) if moments else subset

    results = []
    remaining = df.withColumn("_open", lit(True))
    slices = slices or day_slices(time_col)
    if days is None or days > DAYS_PER_COARSE_SLICE:
        slices = [*slices, f"({slices[-1]}) DIV {DAYS_PER_COARSE_SLICE}"]
    for slice_expr in slices:
        window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
        flagged = remaining.withColumn("_slice", expr(slice_expr)).withColumns(
            {
                "_head": row_number().over(window) < frame_rows,
                "_tail": lead(time_col, frame_rows - 1).over(window).isNull(),
            }
        )
        results.append(
            apply_window(flagged, *keys, "_slice").filter("_open AND NOT _head")
        )
        remaining = flagged.filter("_head OR _tail").withColumn(
            "_open", expr("_open AND _head")
        )
    results.append(apply_window(remaining, *keys).filter("_open"))
    return reduce(DataFrame.unionByName, results).drop(
        "_open", "_slice", "_head", "_tail"
    )


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    slices: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before``, the exclusive prefix sum per series, for each of ``sum_cols``.

    ``slices`` are expressions that are non-decreasing in ``order_col``, finest first.
    """

    def prefix_sum(name: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*keys, *partition_cols).orderBy(order_col)
        total = F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    if not slices:
        return df.withColumns({f"{name}_before": prefix_sum(name) for name in sum_cols})

    sliced = df.withColumn("_slice", expr(slices[0]))
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        F.min(order_col).alias(order_col),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    slice_offsets = with_prefix_sums(
        slice_totals.drop("_slice"), keys, order_col, sum_cols, slices[1:]
    )
    slice_offsets = slice_offsets.select(
        *keys,
        expr(slices[0]).alias("_slice"),
        struct(*(col(f"{name}_before").alias(name) for name in sum_cols)).alias(
            "_carry"
        ),
    )
    totals = {
        f"{name}_before": col("_carry")[name] + prefix_sum(name, "_slice")
        for name in sum_cols
    }
    return (
        sliced.join(slice_offsets, [*keys, "_slice"])
        .withColumns(totals)
        .drop("_slice", "_carry")
    )


def merge_adjacent_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: str,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge disjoint time spans separated by at most ``max_gap``, such as ``"1 hour"``.

    ``agg_funcs`` maps each other column to its aggregate function. Each is applied within days
    and again to the merged spans near midnight, so it must be associative.
    """

    def merge(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(start_col)
        merge_cutoff = lag(end_col).over(window) + expr(f"INTERVAL {max_gap}")
        return (
            df.withColumn("_starts", col(start_col) > merge_cutoff)
            .withColumn("_run", count_if("_starts").over(window))
            .groupBy(*partition_cols, "_run")
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
            )
            .select(*keys, start_col, end_col, *agg_funcs)
        )

    daily_spans = checkpoint(
        merge(spans.withColumn("_day", to_date(start_col)), [*keys, "_day"])
    )
    near_midnight = expr(
        f"to_date({start_col} - INTERVAL {max_gap}) < to_date({end_col} + INTERVAL {max_gap})"
    )
    return daily_spans.filter(~near_midnight).unionByName(
        merge(daily_spans.filter(near_midnight), keys)
    )


def with_row_numbers(
    df: DataFrame, output_col: str, order_cols: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, by ``order_cols`` or else in existing order.

    Row positions are checkpointed before they are counted, so task retries cannot change them.
    """
    if order_cols:
        df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed = checkpoint(
        df.withColumns(
            {"_part": spark_partition_id(), "_at": monotonically_increasing_id()}
        )
    )
    # Only one row per partition is collected to the driver.
    partition_stats = indexed.groupBy("_part").agg(count("*"), F.min("_at")).collect()
    offsets = [0] * (
        max((partition_id for partition_id, *_ in partition_stats), default=0) + 1
    )
    for partition_id, row_count, min_id in sorted(partition_stats):
        offsets[partition_id] = start - min_id
        start += row_count
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_part")]
    return indexed.withColumn(output_col, col("_at") + offset).drop("_part", "_at")


def top(
    df: DataFrame, order_cols: Sequence[Column | str], limit: int, max_limit: int = 5000
) -> DataFrame:
    """Return the top ``limit`` rows, ranked in ``place``. Each task keeps only its local top N."""
    if not 0 <= limit <= max_limit:
        raise ValueError(f"limit must lie between 0 and {max_limit}, not {limit}")
    rank = row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(limit).select(rank.alias("place"), "*")
