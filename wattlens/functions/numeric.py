"""Exact arithmetic, rounding and the derived measures of the dashboard.

Energy is summed as ``decimal`` so totals do not depend on the order in which
partitions are combined. Divisions keep 20 fractional digits, and rounding is half
to even on that exact value; only the final figures are cast to ``double``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numerator and denominator types for exact quotients: the result is decimal(38,20).
_NUMERATOR = "decimal(28,10)"
_DENOMINATOR = "decimal(15,0)"
_PERCENT_BASE = "decimal(20,2)"

# Longest bar of the report charts, in characters or pixels.
BAR_SCALE = 120


def exact_ratio(total: Column, count: Column) -> Column:
    """``total / count`` as an exact decimal; null when ``count`` is 0 or null."""
    return F.try_divide(total.cast(_NUMERATOR), count.cast(_DENOMINATOR))


def round_even(value: Column, places: int) -> Column:
    """Round a decimal half to even, then return it as ``double``."""
    return F.bround(value, places).cast("double")


def rounded_decimal(value: Column, places: int) -> Column:
    """Round a decimal half to even and keep it decimal, for further exact arithmetic."""
    return F.bround(value, places)


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def delta(total1: Column, total2: Column) -> Column:
    """Change from period 1 to period 2, from the totals already rounded to 2 places."""
    return F.bround(total2 - total1, 2)


def percent_change(delta_kwh: Column, total1: Column) -> Column:
    """Rounded delta over the rounded first total, times 100, to 1 place; 0 unless total1 > 0."""
    pct = F.try_divide((delta_kwh * 100).cast(_NUMERATOR), total1.cast(_PERCENT_BASE))
    return F.when(total1 > 0, F.bround(pct, 1)).otherwise(F.lit(0)).cast("double")


def trend(delta_kwh: Column) -> Column:
    """``up``, ``down`` or ``flat`` by the sign of the rounded delta."""
    return F.when(delta_kwh > 0, "up").when(delta_kwh < 0, "down").otherwise("flat")


def ratio_to_peak(value: Column, peak: Column) -> Column:
    """``value / peak`` when the peak is positive, else 0; a null value counts as 0."""
    return F.when(peak > 0, F.coalesce(value / peak, F.lit(0.0))).otherwise(F.lit(0.0))


def bar_length(ratio: Column) -> Column:
    """Bar length for a ratio, truncated toward zero."""
    return (ratio * BAR_SCALE).cast("int")


# Intensity scale of the report: green at ratio 0, yellow at 0.5, red at 1, as RGB.
LOW_RGB = (34, 197, 94)
MID_RGB = (234, 179, 8)
HIGH_RGB = (239, 68, 68)


def intensity_channels(ratio: Column) -> dict[str, Column]:
    """Linear green-yellow-red colour for a ratio, each channel truncated toward zero."""
    lower = ratio * 2
    upper = (ratio - 0.5) * 2
    channels = {}
    for index, name in enumerate(("red", "green", "blue")):
        low, mid, high = LOW_RGB[index], MID_RGB[index], HIGH_RGB[index]
        channels[name] = (
            F.when(ratio > 0.5, F.lit(mid) + F.lit(high - mid) * upper)
            .otherwise(F.lit(low) + F.lit(mid - low) * lower)
            .cast("int")
        )
    return channels


def with_intensity(df: DataFrame, value: str, peak: Column) -> DataFrame:
    """Add ``ratio``, ``bar_length`` and ``red``/``green``/``blue`` for a value column."""
    ratio = ratio_to_peak(F.col(value), peak)
    df = df.withColumn("ratio", ratio)
    channels = intensity_channels(F.col("ratio"))
    return df.withColumns({"bar_length": bar_length(F.col("ratio")), **channels})
