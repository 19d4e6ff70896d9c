"""Periods: the default half-against-half split and the readings a period covers.

A periods table has the grouping keys, ``period`` (1 or 2), inclusive bounds
``start_date`` and ``end_date`` and a display ``label``. A null bound means the
period is unfiltered and covers every reading of its key.

Readings meet periods through an equi-join on the key and the calendar month, so a period
is compared with the readings of its own months only, whatever its key's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.functions.labels import iso_date, period_label

SCOPE = "_scope"


def scoped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an unkeyed table a constant key, so keyed and unkeyed plans are the same."""
    if by:
        return df, list(by)
    return df.withColumn(SCOPE, F.lit(0)), [SCOPE]


def unscoped(df: DataFrame) -> DataFrame:
    return df.drop(SCOPE) if SCOPE in df.columns else df


def midpoint(lo, hi):
    """The last date of the first half: ``lo`` plus half the days to ``hi``, rounded down."""
    return F.date_add(lo, F.floor(F.datediff(hi, lo) / 2).cast("int"))


def split_coverage(coverage: DataFrame, by: Sequence[str]) -> DataFrame:
    """Two periods per key from ``min_date``/``max_date``: first to mid, mid + 1 to last.

    A key whose readings all fall on one date gets no periods.
    """
    lo, hi = F.col("min_date"), F.col("max_date")
    mid = midpoint(lo, hi)
    halves = F.array(
        F.struct(F.lit(1).alias("period"), lo.alias("start_date"), mid.alias("end_date")),
        F.struct(F.lit(2).alias("period"), F.date_add(mid, 1).alias("start_date"), hi.alias("end_date")),
    )
    split = coverage.where(hi > lo).select(*by, F.inline(halves))
    return split.withColumn("label", period_label(iso_date(F.col("start_date")), iso_date(F.col("end_date"))))


def fixed_periods(spark, start1, end1, start2, end2) -> DataFrame:
    """A periods table of two literal periods, for comparisons over all readings."""
    rows = [(1, start1, end1), (2, start2, end2)]
    df = spark.createDataFrame(rows, "period int, start_date string, end_date string")
    df = df.select("period", F.col("start_date").cast("date"), F.col("end_date").cast("date"))
    return df.withColumn("label", period_label(iso_date(F.col("start_date")), iso_date(F.col("end_date"))))


def rows_in_periods(periods: DataFrame, rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of each period's key whose ``reading_date`` lies in the period.

    A missing bound is open and reversed bounds cover nothing. Each period gets a row per
    month in which its key has rows; no calendar is built, so a mistyped year costs nothing.
    """
    month = F.trunc("reading_date", "month")
    months = rows.groupBy(*on).agg(F.collect_set(month).alias("_months"))
    first, last = F.trunc("start_date", "month"), F.col("end_date")
    covered = F.filter("_months", lambda m: (first.isNull() | (m >= first)) & (last.isNull() | (m <= last)))
    by_month = periods.join(months, list(on)).withColumn("_month", F.explode(covered)).drop("_months")
    after = F.col("start_date").isNull() | (F.col("reading_date") >= F.col("start_date"))
    before = F.col("end_date").isNull() | (F.col("reading_date") <= F.col("end_date"))
    return by_month.join(rows.withColumn("_month", month), [*on, "_month"]).where(after & before).drop("_month")
