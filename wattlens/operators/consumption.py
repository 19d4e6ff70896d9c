"""Consumption analytics: headline figures, hour-of-day profiles, daily totals, coverage.

Every function takes a readings DataFrame (see :mod:`wattlens.sources.readings`)
and optional grouping keys ``by``. With ``by=()`` it answers for all readings
together and, where a single answer is expected, returns exactly one row even for
empty input; with ``by=("meter_id",)`` it answers for every meter in one job.

Energy is summed as ``decimal`` and every aggregate runs as Spark's partial plus
final aggregation, so a meter holding a large share of the rows is collapsed on
the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.functions.labels import NO_PEAK, hour_label
from wattlens.functions.numeric import exact_ratio, round_even

SUM_TYPE = "decimal(28,6)"


def energy_sum(kwh: Column) -> Column:
    """Exact sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(kwh), F.lit(0).cast(SUM_TYPE))


def date_range(readings: DataFrame, start=None, end=None) -> DataFrame:
    """Keep readings dated from ``start`` to ``end`` inclusive.

    The range applies only when both bounds are given; a lone bound filters
    nothing. Reversed bounds select nothing.
    """
    if start is None or end is None:
        return readings
    return readings.where(F.col("reading_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def required_range(readings: DataFrame, start, end) -> DataFrame:
    """Keep readings dated from ``start`` to ``end`` inclusive; both bounds are required."""
    if start is None or end is None:
        raise ValueError("both bounds of the range are required")
    return date_range(readings, start, end)


def hourly_rollup(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per key, date and hour: readings (nulls included), non-null values and exact sum.

    Every total, mean and count of this module can be derived from it, so jobs that
    answer several questions aggregate the readings only once.
    """
    return readings.groupBy(*by, "reading_date", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("kwh").alias("values"),
        energy_sum(F.col("kwh")).alias("kwh_sum"),
    )


def reading_rows(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Readings in the shape of an hourly rollup, one row each, without aggregating.

    Lets the headline aggregates run straight on readings, with Spark's partial
    aggregation collapsing them map-side, when no rollup is kept.
    """
    return readings.select(
        *by,
        "reading_date",
        "hour",
        F.lit(1).cast("bigint").alias("readings"),
        F.col("kwh").isNotNull().cast("bigint").alias("values"),
        F.coalesce(F.col("kwh").cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)).alias("kwh_sum"),
    )


def peak_candidate(sum_col: Column, values_col: Column, hour_col: Column) -> Column:
    """A struct that orders hours by mean, then earlier hour first; null without values."""
    mean = exact_ratio(sum_col, values_col)
    return F.when(values_col > 0, F.struct(mean.alias("mean"), (-hour_col).alias("neg_hour")))


def headline_aggregates(rows: DataFrame, by: Sequence[str] = (), in_range: Column | None = None) -> DataFrame:
    """Exact total, distinct dates, reading count and the best hour, one row per key.

    ``rows`` is an hourly rollup or :func:`reading_rows`. Each row is split into an
    hour part and a date part, which one aggregate groups by key and hour, or by key
    and date; a second aggregate finishes every figure. Rows outside ``in_range``
    still produce their key, with nothing counted, so every key of the input keeps
    a row. Without keys the result is always exactly one row.
    """
    counted = F.lit(True) if in_range is None else in_range
    hour_part = F.struct(
        F.col("hour").alias("hour"),
        F.lit(None).cast("date").alias("day"),
        F.when(counted, F.col("kwh_sum")).alias("s"),
        F.when(counted, F.col("values")).alias("v"),
        F.when(counted, F.col("readings")).alias("n"),
    )
    date_part = F.struct(
        F.lit(None).cast("int").alias("hour"),
        F.when(counted, F.col("reading_date")).alias("day"),
        F.lit(None).cast(SUM_TYPE).alias("s"),
        F.lit(None).cast("bigint").alias("v"),
        F.lit(None).cast("bigint").alias("n"),
    )
    tagged = rows.select(*by, F.inline(F.array(hour_part, date_part)))
    parts = tagged.groupBy(*by, "hour", "day").agg(
        F.sum("s").alias("s"), F.sum("v").alias("v"), F.sum("n").alias("n")
    )
    aggregates = [
        F.sum("s").alias("total"),
        F.count("day").alias("days"),
        F.sum("n").alias("readings"),
        F.max(peak_candidate(F.col("s"), F.col("v"), F.col("hour"))).alias("best"),
    ]
    return parts.groupBy(*by).agg(*aggregates) if by else parts.agg(*aggregates)


def headline_columns(total: Column, days: Column, best: Column) -> list[Column]:
    """The four figures shown on the dashboard, with their empty-input defaults."""
    total = F.coalesce(total, F.lit(0).cast(SUM_TYPE))
    return [
        round_even(total, 2).alias("total_kwh"),
        F.coalesce(round_even(exact_ratio(total, days), 2), F.lit(0.0)).alias("daily_avg_kwh"),
        F.coalesce(hour_label(-best["neg_hour"]), F.lit(NO_PEAK)).alias("peak_hour"),
        F.coalesce(round_even(best["mean"], 3), F.lit(0.0)).alias("peak_hour_kwh"),
    ]


def summary_from_rollup(rollup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headline figures per key from an hourly rollup."""
    agg = headline_aggregates(rollup, by)
    return agg.select(*by, *headline_columns(F.col("total"), F.col("days"), F.col("best")))


def summary_from_sums(days: DataFrame, hours: DataFrame, by: Sequence[str]) -> DataFrame:
    """Headline figures per key from its sums by date and by hour of day, one row for each."""
    totals = days.groupBy(*by).agg(F.sum("kwh_sum").alias("total"), F.count(F.lit(1)).alias("days"))
    best = F.max(peak_candidate(F.col("kwh_sum"), F.col("values"), F.col("hour"))).alias("best")
    joined = totals.join(hours.groupBy(*by).agg(best), list(by))
    return joined.select(*by, *headline_columns(F.col("total"), F.col("days"), F.col("best")))


def summary(readings: DataFrame, by: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """Total energy, daily average and peak hour, per key.

    ``total_kwh`` is the exact sum rounded to 2 places; ``daily_avg_kwh`` divides the
    unrounded total by the distinct dates with readings; the peak hour has the
    highest mean per reading, the earliest hour winning ties. Without values the
    figures are 0, 0, ``N/A`` and 0. Rounding is half to even.
    """
    return summary_from_rollup(reading_rows(date_range(readings, start, end), by), by)


def summary_keeping_keys(readings: DataFrame, by: Sequence[str], start, end) -> DataFrame:
    """Like :func:`summary` over a range, but every key of the unfiltered readings gets a row.

    A key with no readings in range gets 0, 0, ``N/A`` and 0. The range is a
    condition inside the aggregate, so the readings are read and shuffled once.
    """
    in_range = F.col("reading_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    agg = headline_aggregates(reading_rows(readings, by), by, in_range)
    return agg.select(*by, *headline_columns(F.col("total"), F.col("days"), F.col("best")))


def hourly_profile(readings: DataFrame, by: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """Mean energy per reading for each hour of day with readings; null if all are null."""
    hours = date_range(readings, start, end).groupBy(*by, "hour").agg(
        F.sum("kwh").alias("s"), F.count("kwh").alias("v")
    )
    return hours.select(
        *by,
        "hour",
        hour_label(F.col("hour")).alias("hour_label"),
        exact_ratio(F.col("s"), F.col("v")).cast("double").alias("avg_kwh"),
    )


def daily_totals(readings: DataFrame, by: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """Exact total energy per date with readings, as ``double``; 0 when all are null."""
    days = date_range(readings, start, end).groupBy(*by, "reading_date").agg(
        energy_sum(F.col("kwh")).alias("kwh")
    )
    return days.select(*by, "reading_date", F.col("kwh").cast("double").alias("kwh"))


def range_totals(readings: DataFrame, start, end, by: Sequence[str] = ()) -> DataFrame:
    """Daily totals within a required, inclusive range."""
    return daily_totals(required_range(readings, start, end), by)


def date_coverage(readings: DataFrame, by: Sequence[str] = (), with_days: bool = False) -> DataFrame:
    """First and last date with readings (and optionally the distinct dates), per key.

    Without keys the result is one row, with null dates for empty input. Copies of a
    message do not change these figures, so the input need not be deduplicated.
    """
    aggregates = [F.min("reading_date").alias("min_date"), F.max("reading_date").alias("max_date")]
    if with_days:
        aggregates.append(F.count_distinct("reading_date").alias("days"))
    return readings.groupBy(*by).agg(*aggregates) if by else readings.agg(*aggregates)
