"""Lasting changes of a meter's consumption against that of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.operators.quality import medians

#: Dates that each side of a change must have at least.
LEAST_DATES = 14


def level_shifts(daily: DataFrame, least_dates: int = LEAST_DATES) -> DataFrame:
    """The date that best parts each meter's levels into two runs, the runs' means and the share of variance explained.

    ``daily`` has meter_id, reading_date and kwh as an exact decimal. A level is a total over the median total of all
    meters on that date, so that a season shared by all is no change. Meters with fewer than twice ``least_dates``
    levels, or with equal ones only, have no row.
    """
    # Whole numbers, so that equal ratios give equal levels.
    millionths = lambda kwh: (kwh * 1_000_000).cast("double")
    typical = medians(daily, ["reading_date"], "kwh").where(F.col("twice_median") != 0)
    levels = daily.join(typical, "reading_date").select(
        "meter_id", "reading_date", (2 * millionths(F.col("kwh")) / millionths(F.col("twice_median"))).alias("level")
    )

    meter = Window.partitionBy("meter_id")
    earlier = meter.orderBy("reading_date").rowsBetween(Window.unboundedPreceding, -1)
    n, total = F.count("*"), F.sum("level")
    cuts = levels.select(
        "*",
        n.over(earlier).alias("n_before"),
        total.over(earlier).alias("sum_before"),
        n.over(meter).alias("n"),
        total.over(meter).alias("sum"),
        F.var_pop("level").over(meter).alias("variance"),
        (F.min("level").over(meter) < F.max("level").over(meter)).alias("varies"),
    )
    n_after = F.col("n") - F.col("n_before")
    before, after = F.col("sum_before") / F.col("n_before"), (F.col("sum") - F.col("sum_before")) / n_after
    # What a cut takes off the sum of squared differences, over that sum.
    explained = F.col("n_before") * n_after * F.pow(before - after, F.lit(2)) / (F.col("n") * F.col("n") * F.col("variance"))
    cut = F.struct(F.col("reading_date").alias("shift_date"), before.alias("level_before"), after.alias("level_after"), explained.alias("explained_share"))
    # Rounded, so that equally good cuts are ties, of which the earliest wins.
    rank = F.struct(F.round(explained, 12), -F.unix_date("reading_date"))
    allowed = cuts.where(F.col("varies") & (F.col("n_before") >= least_dates) & (n_after >= least_dates))
    return allowed.groupBy("meter_id").agg(F.max_by(cut, rank).alias("cut")).select("meter_id", "cut.*")
