"""Write the monthly report of every household, and fetch single ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.operators import fleet, households
from wattlens.plans import jobs
from wattlens.plans.requests import top_days
from wattlens.sources import storage
from wattlens.sources.sinks import REPORT_DATASETS


def monthly_site_reports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every site's report of every month as four datasets under ``folder``; return the summaries.

    The datasets have a folder for each month, in which sites lie in order, so that the number of files doesn't grow
    with the number of sites and one report is still read alone (see :func:`read_site_report`). Running again replaces
    the months' reports; without a folder each run writes to a new one.
    """
    folder = folder or storage.run_folder(spark, "monthly-reports")
    site_rollup = fleet.site_rollup(jobs.rollup(spark, tables_dir), jobs.meters(spark, tables_dir))
    hours = households.site_hours(site_rollup).checkpoint()
    days = households.monthly_days(hours)
    datasets = {
        "summary": households.monthly_summary(hours, households.month_changes(site_rollup)),
        "daily": days,
        "hourly": households.monthly_profile(hours),
        "top_days": top_days(days.drop("day_label"), households.REPORT),
    }
    for name, table in datasets.items():
        ordered = table.repartitionByRange("month", "site_id").sortWithinPartitions("month", "site_id")
        writer = ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month").parquet(storage.subpath(folder, name))
    summary = datasets["summary"]
    return spark.read.schema(summary.schema).parquet(storage.subpath(folder, "summary")).select(*summary.columns)


def read_site_report(spark: SparkSession, folder: str, site_id: int, month: dt.date) -> dict[str, DataFrame]:
    """The four datasets of one site's report; only the month's files that can hold the site are read."""
    wanted = (F.col("month") == F.lit(month)) & (F.col("site_id") == site_id)
    return {name: spark.read.parquet(storage.subpath(folder, name)).where(wanted) for name in REPORT_DATASETS}
