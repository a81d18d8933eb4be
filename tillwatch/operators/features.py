"""Feature engineering for the hybrid and ensemble detectors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    row_number,
    stddev_samp,
    to_date,
)

from tillwatch.functions.frames import trailing_mean
from tillwatch.functions.numbers import EPSILON, snap_to_zero, share
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.ordered import infer_time_slices, with_trailing_windows
from tillwatch.operators.pivots import auth_profile, minute_pivot
from tillwatch.operators.sliding import SlidingMoments
from tillwatch.session import checkpoint
from tillwatch.vocabulary import (
    HYBRID_FEATURES,
    MINUTE_COUNTS,
    RISK_STATUSES,
    SERIES_KEY,
    STATUSES,
)

FEATURE_ROWS = 30

# Ensemble feature names mapped to the counts they are computed from.
RATES = {
    "denial_rate": "denied",
    "failure_rate": "failed",
    "reversal_rate": "reversed + backend_reversed",
    "approval_rate": "approved",
}
TRAILING_MEANS = {
    "rolling_denied_30m": "denied",
    "rolling_failed_30m": "failed",
    "rolling_total_30m": "total_count",
}
TRAILING_DEVIATIONS = {"stddev_denied_30m": "denied", "stddev_total_30m": "total_count"}
TIME_CYCLES = {"hour": "hour(minute_ts) / 24", "dow": "weekday(minute_ts) / 7"}
AUTH_FEATURES = ("distinct_auth_codes", "auth_51_rate", "auth_59_rate")

ENSEMBLE_FEATURES = (
    *MINUTE_COUNTS,
    *RATES,
    *(f"{cycle}_{trig_func}" for cycle in TIME_CYCLES for trig_func in ("sin", "cos")),
    *TRAILING_MEANS,
    *TRAILING_DEVIATIONS,
    *AUTH_FEATURES,
)


def _rolling_stddev(column: str, frame: WindowSpec) -> Column:
    return coalesce(stddev_samp(column).over(frame), lit(0.0))


def _risk_moments(frame_rows: int) -> SlidingMoments:
    return SlidingMoments(
        frame_rows,
        deviations={f"{status}_rolling_std": status for status in RISK_STATUSES},
        means={f"{status}_rolling_mean": status for status in RISK_STATUSES},
    )


def with_hybrid_features(
    means: DataFrame,
    frame_rows: int,
    time_slices: Sequence[str],
    num_days: int | None = None,
) -> DataFrame:
    """Add the hybrid features and ``opens_day``, which flags rows without a full same-day frame."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return expr(
            f"{numerator} / IF(abs({denominator}) < {EPSILON}, 1, {denominator})"
        )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        frame_start_date = to_date(lag("ts", frame_rows - 1).over(window))
        return {"opens_day": ~frame_start_date.eqNullSafe(to_date("ts"))}

    moments = _risk_moments(frame_rows)
    windowed = with_trailing_windows(
        means,
        SERIES_KEY,
        "ts",
        frame_rows,
        build_window_columns,
        time_slices,
        num_days,
        moments,
    )
    ratios = {
        f"{status}_ratio": safe_ratio(status, "total_mean") for status in STATUSES
    }
    return windowed.withColumns(
        {**ratios, "approval_rate": safe_ratio("approved", "approved + denied")}
    )


def hybrid_features(means: DataFrame, frame_rows: int = FEATURE_ROWS) -> DataFrame:
    """Compute the 21 hybrid features for each row of a checkpointed ``mean_pivot_with_total``."""
    features = with_hybrid_features(
        means, frame_rows, infer_time_slices(means, SERIES_KEY, "ts")
    )
    return features.selectExpr(*SERIES_KEY, "ts", *HYBRID_FEATURES)


def recompute_leading_frames(
    features: DataFrame, frame_rows: int = FEATURE_ROWS
) -> DataFrame:
    """Recompute the latest rows of ``hybrid_features`` as if there were no earlier history.

    Only each merchant's leading rows are affected, so the rest are passed through unchanged.
    """
    # Spark pushes the rank limit down to each partition, before the shuffle.
    window = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    ranked = features.withColumn("place", row_number().over(window))
    leading_rows = ranked.filter(col("place") <= frame_rows)
    moments = _risk_moments(frame_rows)
    recomputed = checkpoint(
        moments.added_to(
            leading_rows.drop(*moments.means, *moments.deviations), SERIES_KEY, "ts"
        )
    )
    cutoffs = recomputed.filter(col("place") == frame_rows).selectExpr(
        *SERIES_KEY, "ts AS full_from"
    )
    unchanged = (
        Lookup(cutoffs, SERIES_KEY)
        .attach(features)
        .filter("ts > full_from")
        .drop("full_from")
    )
    return recomputed.select(features.columns).unionByName(unchanged)


def _cyclical_time_features() -> dict[str, Column]:
    """Encode hour and weekday as sine/cosine pairs, so that hour 23 is adjacent to hour 0."""
    return {
        f"{cycle}_{trig_func}": snap_to_zero(f"{trig_func}(2 * pi() * {phase})")
        for cycle, phase in TIME_CYCLES.items()
        for trig_func in ("sin", "cos")
    }


def trailing_features(window: WindowSpec) -> dict[str, Column]:
    """Build the ensemble's rolling means and standard deviations over a minute-ordered window."""
    frame = window.rowsBetween(1 - FEATURE_ROWS, 0)
    return {
        **{
            name: trailing_mean(column, window, FEATURE_ROWS)
            for name, column in TRAILING_MEANS.items()
        },
        **{
            name: _rolling_stddev(column, frame)
            for name, column in TRAILING_DEVIATIONS.items()
        },
    }


def ensemble_features(counts: DataFrame, auth_counts: DataFrame) -> DataFrame:
    """Compute the 23 ensemble features for each minute in which a merchant has status counts."""
    return build_minute_features(minute_pivot(counts), auth_profile(auth_counts))


def build_minute_features(
    pivot: DataFrame, profile: DataFrame, num_days: int | None = None
) -> DataFrame:
    """Build ``ensemble_features`` from a ``minute_pivot`` and ``auth_profile`` spanning ``num_days``."""
    join_keys = [*SERIES_KEY, "minute_ts"]
    # Aggregation already partitioned both sides by the join keys, so the join needs no shuffle.
    joined = pivot.join(
        profile.select(*join_keys, *AUTH_FEATURES).hint("merge"), join_keys, "left"
    )
    rates = {name: share(count, "total_count") for name, count in RATES.items()}
    return (
        with_trailing_windows(
            joined,
            SERIES_KEY,
            "minute_ts",
            FEATURE_ROWS,
            trailing_features,
            days=num_days,
        )
        .withColumns({**rates, **_cyclical_time_features()})
        .selectExpr(
            *join_keys,
            *(f"coalesce(double({name}), 0) AS {name}" for name in ENSEMBLE_FEATURES),
        )
    )
