"""Date-range figures for many ranges at once, by running totals instead of range joins.

Serving thousands of requests, each asking for one meter over its own date range,
would re-aggregate the same readings once per request. Instead, running totals are
kept per meter (and hour of day) at the dates that ranges ask about. A range's figure
is the running total at its last date minus the one on the day before its first date:
two equi-join lookups per range, whatever its length. Only meters with a range are
read, and only dates with readings or asked about have a row, so neither a long range
nor a date far from all others costs more than any other.

Input is an hourly rollup (``meter keys, reading_date, hour, readings, values,
kwh_sum``); a ranges table has an id, the meter keys and ``start_date``/``end_date``
(null bounds cover everything).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.operators.consumption import SUM_TYPE
from wattlens.operators.periods import rows_in_periods


#: Stands for the end of an open range; later than any reading.
LAST_DATE = "9999-12-31"


def _hours():
    """The 24 hours of a day, as an array column."""
    return F.sequence(F.lit(0), F.lit(23))


def _bounded(ranges: DataFrame) -> DataFrame:
    """Ranges with the dates to look up: ``hi``, the last one, and ``lo``, the day before the first.

    An open start has no ``lo``; reversed bounds have neither and cover nothing.
    """
    end = F.coalesce("end_date", F.lit(LAST_DATE).cast("date"))
    valid = F.col("start_date").isNull() | (F.col("start_date") <= end)
    return ranges.withColumns({"hi": F.when(valid, end), "lo": F.when(valid, F.date_sub("start_date", 1))})


def _asked(bounded: DataFrame, on: Sequence[str]) -> DataFrame:
    """The distinct dates that are looked up, per key."""
    dates = bounded.select(*on, F.explode(F.array("hi", "lo")).alias("reading_date"))
    return dates.where(F.col("reading_date").isNotNull()).distinct()


def _running(rows: DataFrame, asked: DataFrame, keys: Sequence[str], sums: dict[str, str]) -> DataFrame:
    """Running sums of ``rows`` over ``reading_date`` per key, with a row at every asked date."""
    known = rows.join(asked.select(*[k for k in keys if k != "hour"]).distinct(), [k for k in keys if k != "hour"], "left_semi")
    together = known.unionByName(asked, allowMissingColumns=True).groupBy(*keys, "reading_date").agg(
        *[F.sum(name).alias(name) for name in sums]
    )
    upto = Window.partitionBy(*keys).orderBy("reading_date").rowsBetween(Window.unboundedPreceding, 0)
    return together.select(*keys, "reading_date", *[F.sum(name).over(upto).alias(out) for name, out in sums.items()])


def running_hours(rollup: DataFrame, asked: DataFrame, on: Sequence[str]) -> DataFrame:
    """Per key, hour and date with readings or asked about: running readings, values and sum."""
    hourly = asked.select("*", F.explode(_hours()).alias("hour"))
    sums = {"readings": "c_readings", "values": "c_values", "kwh_sum": "c_sum"}
    return _running(rollup.select(*on, "reading_date", "hour", *sums), hourly, [*on, "hour"], sums)


def running_days(rollup: DataFrame, asked: DataFrame, on: Sequence[str]) -> DataFrame:
    """Per key and date with readings or asked about: running dates with readings, readings and sum."""
    days = rollup.groupBy(*on, "reading_date").agg(
        F.lit(1).alias("days"), F.sum("readings").alias("readings"), F.sum("kwh_sum").alias("kwh_sum")
    )
    return _running(days, asked, on, {"days": "c_days", "readings": "c_readings", "kwh_sum": "c_sum"})


def _difference(df: DataFrame, names: Sequence[str]) -> DataFrame:
    zero = {"c_sum": F.lit(0).cast(SUM_TYPE)}
    columns = {}
    for name in names:
        default = zero.get(name, F.lit(0).cast("bigint"))
        columns[name[2:]] = F.coalesce(F.col(f"hi_{name}"), default) - F.coalesce(F.col(f"lo_{name}"), default)
    return df.withColumns(columns).drop(*[f"hi_{n}" for n in names], *[f"lo_{n}" for n in names])


def _lookup(df: DataFrame, running: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    for side in ("hi", "lo"):
        renamed = running.select(
            *keys, F.col("reading_date").alias(side), *[F.col(n).alias(f"{side}_{n}") for n in names]
        )
        df = df.join(renamed, [*keys, side], "left")
    return df


def range_days(ranges: DataFrame, rollup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Per range: dates with readings, readings and exact sum within its bounds."""
    bounded = _bounded(ranges)
    names = ["c_days", "c_readings", "c_sum"]
    looked = _lookup(bounded, running_days(rollup, _asked(bounded, on), on), on, names)
    return _difference(looked, names).drop("hi", "lo")


def range_hours(ranges: DataFrame, rollup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Per range and hour of day: readings, non-null values and exact sum within the range."""
    bounded = _bounded(ranges)
    running = running_hours(rollup, _asked(bounded, on), on)
    names = ["c_readings", "c_values", "c_sum"]
    looked = _lookup(bounded.select("*", F.explode(_hours()).alias("hour")), running, [*on, "hour"], names)
    return _difference(looked, names).drop("hi", "lo")


def range_dates(ranges: DataFrame, rollup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Per range and date with readings: readings and exact sum, for per-day series.

    Use it only where the output itself has a row per date.
    """
    days = rollup.groupBy(*on, "reading_date").agg(
        F.sum("readings").alias("readings"), F.sum("kwh_sum").alias("kwh_sum")
    )
    return rows_in_periods(ranges, days, on)
