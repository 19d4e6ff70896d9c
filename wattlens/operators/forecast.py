"""Short-term forecasts of daily consumption."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 4
HORIZON_DAYS = 7


def forecast_daily_totals(daily: DataFrame, last_date: dt.date, weeks: int = WEEKS) -> DataFrame:
    """Expected total of each meter for each of the seven dates after ``last_date``.

    ``daily`` holds meter_id, reading_date and kwh. The forecast lies halfway between the
    median of the same weekday and the median of all dates, over the last ``weeks`` weeks;
    medians keep outages and spikes from moving it. Where the weekday has no data, the
    median of all dates stands alone. Meters without a total in the last week have no
    forecast, and totals after ``last_date`` are never looked at.
    """
    last = F.lit(last_date)
    past = daily.where(F.col("reading_date").between(F.date_sub(last, 7 * weeks - 1), last))
    ahead = F.sequence(F.date_add(last, 1), F.date_add(last, HORIZON_DAYS))
    same_weekday = F.date_diff("forecast_date", "reading_date") % 7 == 0
    medians = past.withColumn("forecast_date", F.explode(ahead)).groupBy("meter_id", "forecast_date").agg(
        F.median("kwh").alias("usual"),
        F.median(F.when(same_weekday, F.col("kwh"))).alias("on_weekday"),
        F.max("reading_date").alias("last_seen"),
    )
    active = medians.where(F.col("last_seen") > F.date_sub(last, 7))
    expected = (F.col("usual") + F.coalesce("on_weekday", "usual")) / 2
    return active.select("meter_id", "forecast_date", expected.alias("forecast_kwh"))
