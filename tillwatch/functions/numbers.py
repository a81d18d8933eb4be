"""Ratios, rounding and deviations with their edge cases settled."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit, when

# Differences smaller than this are floating-point noise.
NOISE = 1e-9


def exact(setting: float) -> str:
    """A setting as a SQL decimal literal, so that 0.7 means exactly seven tenths."""
    return f"{Decimal(str(setting)):f}BD"


def denoised(value: str) -> Column:
    """The value, or 0 if only noise separates it from that."""
    return expr(f"IF(abs({value}) < {NOISE}, 0D, {value})")


def share(part: str, whole: str) -> Column:
    """``part / whole``, or 0 where the whole is 0."""
    return expr(f"IF({whole} = 0, 0D, ({part}) / ({whole}))")


def percentage(part: str, whole: str, places: int) -> Column:
    """An exact percentage of two counts; null where the whole is 0."""
    ratio = f"try_divide(CAST({part} AS DECIMAL(20, 0)) * 100, {whole})"
    return expr(f"CAST({ratio} AS DECIMAL({3 + places}, {places}))")


def rounded(value: str, places: int) -> Column:
    """A double rounded half away from zero, without the detour that ``round`` takes via text."""
    scale = f"1E{places}"
    return expr(
        f"signum({value}) * floor(abs({value}) * {scale} + 0.5D) / {scale} + 0D"
    )


def rounded_as_written(value: str, places: int) -> Column:
    """Exactly what ``round`` gives, with its detour only for huge values and those near a half."""
    scaled = f"abs({value}) * 1E{places}"
    is_clear = expr(f"{scaled} < 1E12 AND abs({scaled} - rint({scaled})) < 0.499D")
    return when(is_clear, rounded(value, places)).otherwise(
        expr(f"round({value}, {places})")
    )


def sample_deviation(value: str) -> Column:
    """Aggregate: the sample deviation, null for one value and exactly 0 for equal values."""
    return expr(f"stddev_samp({value}) * IF(min({value}) = max({value}), 0, 1)")


def unit_scale(value: Column, low: Column, high: Column, if_flat: float) -> Column:
    """Map ``low``..``high`` onto 0..1 and clip; ``if_flat`` where the range is empty."""
    scaled = greatest(least((value - low) / (high - low), lit(1.0)), lit(0.0))
    return when(high - low < 1e-10, if_flat).otherwise(scaled)
