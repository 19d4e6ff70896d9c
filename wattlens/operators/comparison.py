"""Two-period comparisons: totals and change, day-by-day and hour-by-hour series.

Inputs are the daily or hourly rollup of the readings (see
:func:`wattlens.operators.consumption.hourly_rollup`) and a periods table (see
:mod:`wattlens.operators.periods`). Periods are filtered independently, so a
reading in an overlap counts in both. ``by`` are the output keys and ``on`` the
keys that tie a period to readings; they differ when, for example, every request
has its own periods for a meter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.labels import day_label, hour_label
from wattlens.functions.numeric import delta, exact_ratio, percent_change, round_even, rounded_decimal, trend
from wattlens.operators.consumption import SUM_TYPE
from wattlens.operators.periods import rows_in_periods, scoped, unscoped

TOTALS_COLUMNS = [
    "p1_label",
    "p1_total_kwh",
    "p1_daily_avg_kwh",
    "p1_days",
    "p2_label",
    "p2_total_kwh",
    "p2_daily_avg_kwh",
    "p2_days",
    "delta_kwh",
    "delta_pct",
    "trend",
]


def daily_rollup(rollup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Per key and date: exact sum; one row per date with any reading."""
    return rollup.groupBy(*on, "reading_date").agg(F.sum("kwh_sum").alias("kwh_sum"))


def coverage_of(rollup: DataFrame, on: Sequence[str]) -> DataFrame:
    return rollup.groupBy(*on).agg(F.min("reading_date").alias("min_date"), F.max("reading_date").alias("max_date"))


def _both(values: DataFrame, by: Sequence[str], column: str, name: str) -> list[Column]:
    return [
        F.max(F.when(F.col("period") == 1, F.col(column))).alias(f"p1_{name}"),
        F.max(F.when(F.col("period") == 2, F.col(column))).alias(f"p2_{name}"),
    ]


def period_totals(rollup: DataFrame, periods: DataFrame, by: Sequence[str] = (), on: Sequence[str] | None = None):
    """Per key and period: exact total and distinct dates with readings.

    Every period of ``periods`` gets a row, with 0 and 0 when it holds no readings.
    """
    on = list(by) if on is None else list(on)
    rollup, on_keys = scoped(rollup, on)
    periods, _ = scoped(periods, on) if not on else (periods, on)
    out_keys = list(by) if by else on_keys
    days = daily_rollup(rollup, on_keys)
    joined = rows_in_periods(periods, days, on_keys)
    stats = joined.groupBy(*out_keys, "period").agg(
        F.sum("kwh_sum").alias("total"), F.count(F.lit(1)).alias("days")
    )
    keys = periods.select(*out_keys, "period", "label")
    result = keys.join(stats, [*out_keys, "period"], "left")
    return result.select(
        *out_keys,
        "period",
        "label",
        F.coalesce(F.col("total"), F.lit(0).cast(SUM_TYPE)).alias("total"),
        F.coalesce(F.col("days"), F.lit(0).cast("bigint")).alias("days"),
    )


def totals_columns(p1_label, p1_total, p1_days, p2_label, p2_total, p2_days) -> list[Column]:
    """Rounded period figures, then the change computed from the rounded totals."""
    t1 = rounded_decimal(p1_total, 2)
    t2 = rounded_decimal(p2_total, 2)
    change = delta(t1, t2)
    return [
        p1_label.alias("p1_label"),
        t1.cast("double").alias("p1_total_kwh"),
        F.coalesce(round_even(exact_ratio(p1_total, p1_days), 2), F.lit(0.0)).alias("p1_daily_avg_kwh"),
        p1_days.alias("p1_days"),
        p2_label.alias("p2_label"),
        t2.cast("double").alias("p2_total_kwh"),
        F.coalesce(round_even(exact_ratio(p2_total, p2_days), 2), F.lit(0.0)).alias("p2_daily_avg_kwh"),
        p2_days.alias("p2_days"),
        change.cast("double").alias("delta_kwh"),
        percent_change(change, t1).alias("delta_pct"),
        trend(change).alias("trend"),
    ]


def pair_periods(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with period 1 and period 2 side by side."""
    paired = totals.groupBy(*keys).agg(
        *_both(totals, keys, "label", "label"),
        *_both(totals, keys, "total", "total"),
        *_both(totals, keys, "days", "days"),
    )
    return paired.select(
        *keys,
        *totals_columns(
            F.col("p1_label"), F.col("p1_total"), F.col("p1_days"),
            F.col("p2_label"), F.col("p2_total"), F.col("p2_days"),
        ),
    )


def compare_totals(rollup: DataFrame, periods: DataFrame, by: Sequence[str] = (), on: Sequence[str] | None = None):
    """Totals, days and daily averages of both periods, the delta, percentage and trend."""
    totals = period_totals(rollup, periods, by, on)
    keys = list(by) if by else [c for c in totals.columns if c not in ("period", "label", "total", "days")]
    return unscoped(pair_periods(totals, keys))


def compare_by_day(rollup: DataFrame, periods: DataFrame, by: Sequence[str] = (), on: Sequence[str] | None = None):
    """Both periods' daily totals aligned by position among the dates with readings.

    The n-th date of period 1 meets the n-th date of period 2; the shorter period
    is padded with 0. Values are rounded to 3 places.
    """
    on = list(by) if on is None else list(on)
    rollup, on_keys = scoped(rollup, on)
    periods, _ = scoped(periods, on) if not on else (periods, on)
    out_keys = list(by) if by else on_keys
    days = daily_rollup(rollup, on_keys)
    joined = rows_in_periods(periods, days, on_keys)
    position = Window.partitionBy(*out_keys, "period").orderBy("reading_date")
    indexed = joined.withColumn("day_index", F.row_number().over(position))
    aligned = indexed.groupBy(*out_keys, "day_index").agg(
        F.max(F.when(F.col("period") == 1, F.col("kwh_sum"))).alias("p1"),
        F.max(F.when(F.col("period") == 2, F.col("kwh_sum"))).alias("p2"),
    )
    result = aligned.select(
        *out_keys,
        F.col("day_index").cast("int").alias("day_index"),
        day_label(F.col("day_index")).alias("day_label"),
        F.coalesce(round_even(F.col("p1"), 3), F.lit(0.0)).alias("p1_kwh"),
        F.coalesce(round_even(F.col("p2"), 3), F.lit(0.0)).alias("p2_kwh"),
    )
    return unscoped(result)


def compare_by_hour(rollup: DataFrame, periods: DataFrame, by: Sequence[str] = (), on: Sequence[str] | None = None):
    """Both periods' mean reading per hour of day, always 24 rows per key.

    An hour with no value in a period is 0. Values are rounded to 3 places.
    """
    on = list(by) if on is None else list(on)
    rollup, on_keys = scoped(rollup, on)
    periods, _ = scoped(periods, on) if not on else (periods, on)
    out_keys = list(by) if by else on_keys
    joined = rows_in_periods(periods, rollup, on_keys)
    hours = joined.groupBy(*out_keys, "hour").agg(
        F.sum(F.when(F.col("period") == 1, F.col("kwh_sum"))).alias("s1"),
        F.sum(F.when(F.col("period") == 1, F.col("values"))).alias("v1"),
        F.sum(F.when(F.col("period") == 2, F.col("kwh_sum"))).alias("s2"),
        F.sum(F.when(F.col("period") == 2, F.col("values"))).alias("v2"),
    )
    grid = periods.select(*out_keys).distinct().select(
        *out_keys, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    filled = grid.join(hours, [*out_keys, "hour"], "left")
    result = filled.select(
        *out_keys,
        F.col("hour").cast("int").alias("hour"),
        hour_label(F.col("hour")).alias("hour_label"),
        F.coalesce(round_even(exact_ratio(F.col("s1"), F.col("v1")), 3), F.lit(0.0)).alias("p1_kwh"),
        F.coalesce(round_even(exact_ratio(F.col("s2"), F.col("v2")), 3), F.lit(0.0)).alias("p2_kwh"),
    )
    return unscoped(result)


def month_over_month(rollup: DataFrame, first_month: str, last_month: str, by: Sequence[str] = ("meter_id",)):
    """Each calendar month against the month before, with the comparison's figures.

    Every daily total is counted twice without any join: as period 2 of its own
    month and as period 1 of the next month. Months run from ``first_month`` to
    ``last_month`` (first days), and a row exists when either month has readings.
    """
    days = daily_rollup(rollup, by)
    month = F.trunc(F.col("reading_date"), "month")
    tagged = days.select(
        *by,
        "reading_date",
        "kwh_sum",
        F.inline(
            F.array(
                F.struct(month.alias("month"), F.lit(2).alias("period")),
                F.struct(F.add_months(month, 1).alias("month"), F.lit(1).alias("period")),
            )
        ),
    ).where(F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    stats = tagged.groupBy(*by, "month").agg(
        F.sum(F.when(F.col("period") == 1, F.col("kwh_sum"))).alias("t1"),
        F.count(F.when(F.col("period") == 1, F.lit(1))).alias("d1"),
        F.sum(F.when(F.col("period") == 2, F.col("kwh_sum"))).alias("t2"),
        F.count(F.when(F.col("period") == 2, F.lit(1))).alias("d2"),
    )
    previous = F.add_months(F.col("month"), -1)
    label1 = F.concat(F.date_format(previous, "yyyy-MM-dd"), F.lit(" to "), F.date_format(F.last_day(previous), "yyyy-MM-dd"))
    label2 = F.concat(
        F.date_format(F.col("month"), "yyyy-MM-dd"), F.lit(" to "), F.date_format(F.last_day(F.col("month")), "yyyy-MM-dd")
    )
    zero = F.lit(0).cast(SUM_TYPE)
    return stats.select(
        *by,
        "month",
        *totals_columns(
            label1, F.coalesce(F.col("t1"), zero), F.col("d1"), label2, F.coalesce(F.col("t2"), zero), F.col("d2")
        ),
    )
