"""Recompute baselines by iteratively trimming high outliers (one-sided sigma clipping)."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    first,
    lit,
    row_number,
    sort_array,
)

from tillwatch.functions.numbers import EPSILON
from tillwatch.operators.baselines import BASELINE_KEY, value_histogram
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.ordered import with_prefix_sums
from tillwatch.operators.quantiles import value_band
from tillwatch.session import checkpoint
from tillwatch.vocabulary import RISK_STATUSES

# Maximum cutoffs a task scans per series in one pass. Unconverged series take further passes.
CUTS_PER_PASS = 1000


def _candidate_cutoffs(histogram: DataFrame) -> DataFrame:
    """For each distinct value, return a ``cut`` struct: the baseline of values at or below it."""
    series_stats = histogram.groupBy(*BASELINE_KEY).agg(
        F.min("value").alias("lowest"), F.sum("weight").alias("samples")
    )
    shifted = (
        Lookup(series_stats, BASELINE_KEY)
        .attach(histogram, "inner")
        .selectExpr(
            "*",
            "weight * (value - lowest) AS linear",
            "weight * pow(value - lowest, 2) AS square",
        )
    )
    sum_cols = ["weight", "linear", "square"]
    prefix_sums = with_prefix_sums(
        shifted, BASELINE_KEY, "value", sum_cols, [value_band("value")]
    )
    return prefix_sums.withColumns(
        {name: col(name) + col(f"{name}_before") for name in sum_cols}
    ).selectExpr(
        *BASELINE_KEY,
        """named_struct(
            'top', value,
            'varied', value > lowest,
            'kept', weight,
            'removed', samples - weight,
            'mean', lowest + linear / weight,
            'std', sqrt(try_divide(greatest(square - linear * linear / weight, 0), weight - 1))
        ) AS cut""",
    )


def _walk(threshold: float) -> Column:
    """Fold a series' next ``cuts``, sorted descending, into its trimming state, ``walk``.

    Cutoffs whose top value is an outlier against the current baseline are skipped. The first
    remaining cutoff describes the trimmed data and becomes the new baseline.
    """

    def is_outlier(value: str, baseline: str) -> str:
        max_deviation = f"{baseline}.std * {threshold + EPSILON}D"
        return f"({baseline}.varied AND {value} - {baseline}.mean > {max_deviation})"

    def build_state(cutoff: str, trim_count: str) -> str:
        converged = f"NOT {is_outlier(f'{cutoff}.top', cutoff)}"
        return f"named_struct('baseline', {cutoff}, 'trims', {trim_count}, 'done', {converged})"

    return expr(
        f"""aggregate(cuts, coalesce(walk, {build_state("cuts[0]", "0")}), (state, cut) -> CASE
            WHEN state.done OR {is_outlier("cut.top", "state.baseline")} THEN state
            WHEN cut.varied THEN {build_state("cut", "state.trims + 1")}
            ELSE named_struct('baseline', state.baseline, 'trims', state.trims, 'done', true)
        END)"""
    )


def trimmed_baselines(counts: DataFrame, z_threshold: float = 2.5) -> DataFrame:
    """Compute risk baselines, iteratively removing values whose z-score exceeds the threshold.

    Trimming stops when it would remove nothing or leave only equal values. The retained values are
    always a prefix of the sorted values, so all candidate baselines are precomputed and traversed
    once, instead of rescanning the history for each iteration.
    """
    keys = list(BASELINE_KEY)
    histogram = value_histogram(counts).filter(col("status").isin(*RISK_STATUSES))
    cutoffs = checkpoint(_candidate_cutoffs(histogram))
    remaining = cutoffs.withColumn("walk", lit(None))
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("cut.top")))
    results = []
    while True:
        trim_states = checkpoint(
            remaining.withColumn("place", rank)
            .filter(col("place") <= CUTS_PER_PASS)
            .groupBy(*keys)
            .agg(
                sort_array(collect_list("cut"), asc=False).alias("cuts"),
                F.min("cut.top").alias("reached"),
                first("walk").alias("walk"),
            )
            .select(*keys, "reached", _walk(z_threshold).alias("walk"))
        )
        results.append(trim_states.filter("walk.done"))
        unconverged = trim_states.filter("NOT walk.done")
        if unconverged.isEmpty():
            break
        remaining = (
            Lookup(unconverged, keys)
            .attach(cutoffs, "inner")
            .filter("cut.top < reached")
        )
    return reduce(DataFrame.unionByName, results).select(
        *keys,
        col("walk.trims").alias("rounds"),
        *(f"walk.baseline.{stat}" for stat in ("kept", "removed", "mean", "std")),
    )
