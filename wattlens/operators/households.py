"""Monthly reports of households: every site's figures, their change, and the meter behind the change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.labels import day_month, hour_label
from wattlens.functions.numeric import exact_ratio, round_even, rounded_decimal, with_intensity
from wattlens.operators.consumption import headline_aggregates, headline_columns

REPORT = ["site_id", "month"]


def site_hours(site_rollup: DataFrame) -> DataFrame:
    """The hourly rollup of each site's meters together, with the month of each date."""
    sums = [F.sum(name).alias(name) for name in ("readings", "values", "kwh_sum")]
    return site_rollup.groupBy("site_id", F.trunc("reading_date", "month").alias("month"), "reading_date", "hour").agg(*sums)


def month_changes(site_rollup: DataFrame) -> DataFrame:
    """Per site and month: the meters whose energy rose and fell most against the month before, and by how much.

    Each meter's month counts for itself and, negated, for the month after, so no month is joined with another. On
    ties the smallest meter_id stands.
    """
    month = F.trunc("reading_date", "month")
    meter_months = site_rollup.groupBy("site_id", "meter_id", month.alias("month")).agg(F.sum("kwh_sum").alias("kwh"))
    counted = F.array(
        F.struct(F.col("month"), F.col("kwh").alias("change")),
        F.struct(F.add_months("month", 1).alias("month"), (-F.col("kwh")).alias("change")),
    )
    changes = meter_months.select("site_id", "meter_id", F.inline(counted)).groupBy(*REPORT, "meter_id").agg(F.sum("change").alias("change"))
    meter = F.struct("meter_id", "change")
    return changes.groupBy(*REPORT).agg(
        F.max_by(meter, F.struct(F.col("change"), -F.col("meter_id"))).alias("risen"),
        F.min_by(meter, F.struct("change", "meter_id")).alias("fallen"),
    )


def monthly_summary(hours: DataFrame, changes: DataFrame) -> DataFrame:
    """Headline figures of each site and month with readings, the change and the meter that drove it.

    ``hours`` comes from :func:`site_hours` and ``changes`` from :func:`month_changes`. The change is that of the
    rounded totals; a month without readings counts as 0.
    """
    figures = headline_aggregates(hours, REPORT).withColumn("rounded", rounded_decimal(F.col("total"), 2))
    site = Window.partitionBy("site_id").orderBy("month")
    follows = F.lag("month").over(site) == F.add_months("month", -1)
    before = F.coalesce(F.when(follows, F.lag("rounded").over(site)), F.lit(0))
    driver = F.when(F.col("delta") > 0, F.col("risen")).when(F.col("delta") < 0, F.col("fallen"))
    joined = figures.withColumn("delta", F.col("rounded") - before).join(changes, REPORT).withColumn("driver", driver)
    return joined.select(
        *REPORT,
        *headline_columns(F.col("total"), F.col("days"), F.col("best")),
        F.col("delta").cast("double").alias("change_kwh"),
        F.col("driver.meter_id").alias("driver_meter_id"),
        round_even(F.col("driver.change"), 2).alias("driver_change_kwh"),
    )


def monthly_days(hours: DataFrame) -> DataFrame:
    """Total energy of each site per date, with ``dd/MM`` labels."""
    days = hours.groupBy(*REPORT, "reading_date").agg(F.sum("kwh_sum").cast("double").alias("kwh"))
    return days.select(*REPORT, "reading_date", day_month(F.col("reading_date")).alias("day_label"), "kwh")


def monthly_profile(hours: DataFrame) -> DataFrame:
    """Mean reading of each site and month per hour of day, with bar length and colour."""
    mean = exact_ratio(F.sum("kwh_sum"), F.sum("values")).cast("double")
    profile = hours.groupBy(*REPORT, "hour").agg(mean.alias("avg_kwh"))
    table = profile.select(*REPORT, "hour", hour_label(F.col("hour")).alias("hour_label"), "avg_kwh")
    return with_intensity(table, "avg_kwh", F.max("avg_kwh").over(Window.partitionBy(*REPORT)))
