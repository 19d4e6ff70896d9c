"""Named batch jobs over a folder of raw tables.

Each job takes a Spark session and the folder that holds the raw tables
(``meter_readings.parquet``, ``meters.parquet`` and the request logs) and returns
its result as a DataFrame. Jobs that read a rollup several times checkpoint it, and jobs
that must leave tables behind write them
under the session's shared checkpoint folder (see :mod:`wattlens.sources.storage`)
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.functions.labels import fixed, minute_stamp, shortest
from wattlens.functions.numeric import with_intensity
from wattlens.operators import balance, comparison, consumption, distribution, estimates, fleet, periods, quality, shapes, shifts, usage
from wattlens.operators.forecast import forecast_daily_totals
from wattlens.plans import requests
from wattlens.plans.sql_helpers import (
    DEFAULT_PERIODS_CTE,
    PARSED_CTE,
    READINGS_CTE,
    exact_round,
    hour_label,
    iso,
    paired_totals_select,
)
from wattlens.sources import readings as rd
from wattlens.sources import sinks, storage
from wattlens.sources.tables import read_raw_readings, read_table, table_path

METER = ("meter_id",)
#: Tasks that compare and add up the readings of one task that reads raw rows. It sets how many they hold in memory.
ROLLUP_PARTS = 16
#: Columns of the readings that jobs on energy by meter and hour need.
ENERGY_COLUMNS = ("msg_id", "meter_id", "reading_date", "hour", "reading_ts", "kwh")


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_readings(spark, table_path(tables_dir, "meter_readings"))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table, computed from the raw rows (one row per readable message)."""
    return rd.load_readings(raw_readings(spark, tables_dir))


def written_readings(spark: SparkSession, tables_dir: str, columns=rd.READINGS_COLUMNS) -> DataFrame:
    """The readings table, or the named columns of it, written once for jobs that read it in several places."""
    path = storage.run_folder(spark, "readings")
    loaded = rd.weekly_readings(raw_readings(spark, tables_dir), columns)
    loaded.write.parquet(path)
    return spark.read.schema(loaded.schema).parquet(path)


def checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable raw rows with copies kept, for distinct-value and date-bound questions."""
    return rd.checked_rows(raw_readings(spark, tables_dir))


# --- loading -----------------------------------------------------------------


def write_readings_tables(raw: DataFrame, folder: str) -> tuple[str, str]:
    """Write the readings table and its quarantine under ``folder``; return both paths."""
    readings_path = storage.subpath(folder, "readings")
    quarantine_path = storage.subpath(folder, "quarantine")
    rd.distinct_readings(raw).sortWithinPartitions("reading_date").write.mode("overwrite").parquet(readings_path)
    rd.rejected_readings(raw).write.mode("overwrite").parquet(quarantine_path)
    return readings_path, quarantine_path


def load_readings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load raw rows into the tables ``readings`` and ``quarantine`` of ``folder``; return the readings.

    Without a folder each run writes to a new one.
    """
    folder = folder or storage.run_folder(spark, "load-readings")
    readings_path, _ = write_readings_tables(raw_readings(spark, tables_dir), folder)
    return spark.read.schema(rd.READINGS_SCHEMA).parquet(readings_path)


REJECTED_READINGS_SQL = f"""
WITH {PARSED_CTE.strip()}
SELECT msg_id, reason, meter_id, reading_day, hour_slot, consumption_kwh, received_at
FROM parsed WHERE copy = 1 AND reason IS NOT NULL
"""


def rejected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the load rejects, one per message, with the first failed check."""
    return rd.rejected_readings(raw_readings(spark, tables_dir))


# --- headline figures, profiles, totals, coverage ----------------------------


def _headline_sql(keys: str, readings_filter: str = "TRUE") -> str:
    """Headline figures per key (``keys`` a column list, or empty for one row)."""
    group = f"GROUP BY {keys}" if keys else ""
    key_cols = f"{keys}, " if keys else ""
    join = f"USING ({keys})" if keys else "ON TRUE"
    return f"""
WITH {READINGS_CTE.strip()},
r AS (SELECT * FROM readings WHERE {readings_filter}),
tot AS (SELECT {key_cols} coalesce(sum(kwh), 0) AS total, count(DISTINCT reading_date) AS days FROM r {group}),
hrs AS (SELECT {key_cols} hour, sum(kwh) AS s, count(kwh) AS v FROM r {("GROUP BY " + keys + ", hour") if keys else "GROUP BY hour"}),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER ({("PARTITION BY " + keys) if keys else ""} ORDER BY s::DOUBLE / v DESC, hour) AS k
    FROM hrs WHERE v > 0) WHERE k = 1)
SELECT {key_cols}
  round_even(tot.total, 2)::DOUBLE AS total_kwh,
  coalesce({exact_round("tot.total", "tot.days", 2)}, 0.0) AS daily_avg_kwh,
  coalesce({hour_label("best.hour")}, 'N/A') AS peak_hour,
  coalesce({exact_round("best.s", "best.v", 3)}, 0.0) AS peak_hour_kwh
FROM tot LEFT JOIN best {join}
"""


SUMMARY_SQL = _headline_sql("")
SUMMARY_BY_METER_SQL = _headline_sql("meter_id")

HOURLY_PROFILE_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT hour, {hour_label("hour")} AS hour_label, sum(kwh)::DOUBLE / count(kwh) AS avg_kwh
FROM readings GROUP BY hour
"""

HOURLY_PROFILE_BY_METER_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT meter_id, hour, {hour_label("hour")} AS hour_label, sum(kwh)::DOUBLE / count(kwh) AS avg_kwh
FROM readings GROUP BY meter_id, hour
"""

DAILY_TOTALS_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT reading_date, coalesce(sum(kwh), 0)::DOUBLE AS kwh FROM readings GROUP BY reading_date
"""

DAILY_TOTALS_BY_METER_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT meter_id, reading_date, coalesce(sum(kwh), 0)::DOUBLE AS kwh FROM readings GROUP BY meter_id, reading_date
"""

RANGE_TOTALS_BY_METER_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT meter_id, reading_date, coalesce(sum(kwh), 0)::DOUBLE AS kwh FROM readings
WHERE reading_date BETWEEN DATE '2024-06-01' AND DATE '2024-08-31'
GROUP BY meter_id, reading_date
"""

DATE_COVERAGE_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT min(reading_date) AS min_date, max(reading_date) AS max_date FROM readings
"""

DATE_COVERAGE_BY_METER_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT meter_id, min(reading_date) AS min_date, max(reading_date) AS max_date,
  count(DISTINCT reading_date) AS days
FROM readings GROUP BY meter_id
"""

SUMMARY_RANGE_BY_METER_SQL = f"""
WITH keys AS (
  SELECT DISTINCT meter_id FROM ({_headline_sql("meter_id")})
),
fig AS ({_headline_sql("meter_id", "reading_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'")})
SELECT meter_id, coalesce(total_kwh, 0.0) AS total_kwh, coalesce(daily_avg_kwh, 0.0) AS daily_avg_kwh,
  coalesce(peak_hour, 'N/A') AS peak_hour, coalesce(peak_hour_kwh, 0.0) AS peak_hour_kwh
FROM keys LEFT JOIN fig USING (meter_id)
"""


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumption.summary(readings(spark, tables_dir))


def summary_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumption.summary(readings(spark, tables_dir), METER)


def summary_range_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per meter for March 2024, keeping meters without readings in it."""
    return consumption.summary_keeping_keys(readings(spark, tables_dir), METER, "2024-03-01", "2024-03-31")


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumption.hourly_profile(readings(spark, tables_dir))


def hourly_profile_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumption.hourly_profile(readings(spark, tables_dir), METER)


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumption.daily_totals(readings(spark, tables_dir))


def daily_totals_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumption.daily_totals(readings(spark, tables_dir), METER)


def range_totals_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per meter within the summer quarter, June to August 2024."""
    return consumption.range_totals(readings(spark, tables_dir), "2024-06-01", "2024-08-31", METER)


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumption.date_coverage(checked(spark, tables_dir))


def date_coverage_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumption.date_coverage(checked(spark, tables_dir), METER, with_days=True)


# --- comparisons -------------------------------------------------------------

# The fixed comparison of all readings: first half of 2024 against the second.
FIRST_HALF = ("2024-01-01", "2024-06-30")
SECOND_HALF = ("2024-07-01", "2024-12-31")


def single_use_rollup(spark: SparkSession, tables_dir: str, by=METER) -> DataFrame:
    """The hourly rollup of the readings, for jobs that read it in one place.

    One shuffle, by the rollup's keys, serves both the deduplication and the rollup. The number of its tasks
    grows with the input, so that the memory of one doesn't.
    """
    keys = [*by, "reading_date", "hour"]
    raw = raw_readings(spark, tables_dir)
    parts = ROLLUP_PARTS * max(raw.rdd.getNumPartitions(), 1)
    return consumption.hourly_rollup(rd.distinct_readings(raw, ["msg_id", *keys, "kwh"], keys, [parts]), by)


def rollup(spark: SparkSession, tables_dir: str, by=METER) -> DataFrame:
    """The hourly rollup of the readings, checkpointed to the shared folder.

    Comparison, request and fleet jobs read the rollup in several branches (dates
    covered, daily totals, hourly means). Checkpointing computes the deduplication
    and the aggregation once and cuts the lineage, so every branch reads the small
    rollup instead of rescanning and reshuffling the raw rows, and a lost executor
    recomputes nothing upstream of it.
    """
    storage.shared_root(spark)
    return single_use_rollup(spark, tables_dir, by).checkpoint()


def _default_periods(meter_rollup: DataFrame) -> DataFrame:
    return periods.split_coverage(comparison.coverage_of(meter_rollup, METER), METER)


def _fixed_periods(spark: SparkSession) -> DataFrame:
    return periods.fixed_periods(spark, *FIRST_HALF, *SECOND_HALF)


DEFAULT_PERIODS_BY_METER_SQL = f"""
WITH {READINGS_CTE.strip()}, {DEFAULT_PERIODS_CTE.strip()}
SELECT meter_id, period, start_date, end_date FROM periods
"""


def default_periods_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's coverage split into two halves for the default comparison."""
    coverage = consumption.date_coverage(checked(spark, tables_dir), METER)
    return periods.split_coverage(coverage, METER).select(
        "meter_id", F.col("period").cast("int"), "start_date", "end_date"
    )


_FIXED_PERIODS_CTE = f"""
p AS (SELECT * FROM (VALUES (1, DATE '{FIRST_HALF[0]}', DATE '{FIRST_HALF[1]}'),
                            (2, DATE '{SECOND_HALF[0]}', DATE '{SECOND_HALF[1]}')) t(period, start_date, end_date))"""

COMPARE_TOTALS_SQL = f"""
WITH {READINGS_CTE.strip()}, {_FIXED_PERIODS_CTE.strip()},
st AS (
  SELECT p.period, {iso("p.start_date")} || ' to ' || {iso("p.end_date")} AS label,
    coalesce(sum(r.kwh), 0) AS total, count(DISTINCT r.reading_date) AS days
  FROM p LEFT JOIN readings r ON r.reading_date BETWEEN p.start_date AND p.end_date
  GROUP BY p.period, p.start_date, p.end_date
)
{paired_totals_select("", "st")}
"""


def compare_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings, first half of 2024 against the second: totals, days, change, trend."""
    return comparison.compare_totals(single_use_rollup(spark, tables_dir, ()), _fixed_periods(spark))


COMPARE_TOTALS_BY_METER_SQL = f"""
WITH {READINGS_CTE.strip()}, {DEFAULT_PERIODS_CTE.strip()},
st AS (
  SELECT p.meter_id, p.period, {iso("p.start_date")} || ' to ' || {iso("p.end_date")} AS label,
    coalesce(sum(r.kwh), 0) AS total, count(DISTINCT r.reading_date) AS days
  FROM periods p LEFT JOIN readings r
    ON r.meter_id = p.meter_id AND r.reading_date BETWEEN p.start_date AND p.end_date
  GROUP BY p.meter_id, p.period, p.start_date, p.end_date
)
{paired_totals_select("meter_id", "st")}
"""


def compare_totals_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's two default halves compared: totals, days, averages, change, trend."""
    meter_rollup = rollup(spark, tables_dir)
    return comparison.compare_totals(meter_rollup, _default_periods(meter_rollup), METER)


def _by_day_sql(keys: str, periods_cte: str, join_on: str) -> str:
    key_cols = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}, period" if keys else "PARTITION BY period"
    return f"""
WITH {READINGS_CTE.strip()}, {periods_cte.strip()},
d AS (
  SELECT {("p." + keys + ", ") if keys else ""} p.period, r.reading_date, coalesce(sum(r.kwh), 0) AS total
  FROM {"periods" if keys else "p"} p JOIN readings r ON {join_on} r.reading_date BETWEEN p.start_date AND p.end_date
  GROUP BY {("p." + keys + ", ") if keys else ""} p.period, r.reading_date
),
i AS (SELECT *, row_number() OVER ({part} ORDER BY reading_date) AS day_index FROM d)
SELECT {key_cols} CAST(day_index AS INTEGER) AS day_index, 'Day ' || day_index AS day_label,
  coalesce(round_even(max(CASE WHEN period = 1 THEN total END), 3)::DOUBLE, 0.0) AS p1_kwh,
  coalesce(round_even(max(CASE WHEN period = 2 THEN total END), 3)::DOUBLE, 0.0) AS p2_kwh
FROM i GROUP BY {key_cols} day_index
"""


COMPARE_BY_DAY_SQL = _by_day_sql("", _FIXED_PERIODS_CTE, "")
COMPARE_BY_DAY_BY_METER_SQL = _by_day_sql("meter_id", DEFAULT_PERIODS_CTE, "r.meter_id = p.meter_id AND")


def compare_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings, both halves of 2024 aligned by position among dates with data."""
    return comparison.compare_by_day(single_use_rollup(spark, tables_dir, ()), _fixed_periods(spark))


def compare_by_day_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's default halves aligned day by day, by position among dates with data."""
    meter_rollup = rollup(spark, tables_dir)
    return comparison.compare_by_day(meter_rollup, _default_periods(meter_rollup), METER)


def _by_hour_sql(keys: str, periods_cte: str, join_on: str) -> str:
    key_cols = f"{keys}, " if keys else ""
    grid_from = "(SELECT DISTINCT meter_id FROM periods) k, range(24) h(hour)" if keys else "range(24) h(hour)"
    return f"""
WITH {READINGS_CTE.strip()}, {periods_cte.strip()},
m AS (
  SELECT {("p." + keys + ", ") if keys else ""} p.period, r.hour, sum(r.kwh) AS s, count(r.kwh) AS v
  FROM {"periods" if keys else "p"} p JOIN readings r ON {join_on} r.reading_date BETWEEN p.start_date AND p.end_date
  GROUP BY {("p." + keys + ", ") if keys else ""} p.period, r.hour
),
g AS (SELECT {key_cols} CAST(hour AS INTEGER) AS hour FROM {grid_from})
SELECT {("g." + keys + ", ") if keys else ""} g.hour, {hour_label("g.hour")} AS hour_label,
  coalesce({exact_round("m1.s", "m1.v", 3)}, 0.0) AS p1_kwh,
  coalesce({exact_round("m2.s", "m2.v", 3)}, 0.0) AS p2_kwh
FROM g
LEFT JOIN m m1 ON m1.period = 1 AND m1.hour = g.hour {("AND m1." + keys + " = g." + keys) if keys else ""}
LEFT JOIN m m2 ON m2.period = 2 AND m2.hour = g.hour {("AND m2." + keys + " = g." + keys) if keys else ""}
"""


COMPARE_BY_HOUR_SQL = _by_hour_sql("", _FIXED_PERIODS_CTE, "")
COMPARE_BY_HOUR_BY_METER_SQL = _by_hour_sql("meter_id", DEFAULT_PERIODS_CTE, "r.meter_id = p.meter_id AND")


def compare_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings, mean reading per hour of day in each half of 2024, 24 rows."""
    return comparison.compare_by_hour(single_use_rollup(spark, tables_dir, ()), _fixed_periods(spark))


def compare_by_hour_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's mean reading per hour of day in its two default halves, 24 rows each."""
    meter_rollup = rollup(spark, tables_dir)
    return comparison.compare_by_hour(meter_rollup, _default_periods(meter_rollup), METER)


def comparison_document_by_meter(spark: SparkSession, tables_dir: str, mode: str = "hours") -> DataFrame:
    """Each meter's whole comparison answer as one nested record.

    ``period1`` and ``period2`` summarise the halves, ``difference`` holds the change
    and ``series`` the chart points: by hour of day by default, by day with ``days``.
    """
    meter_rollup = rollup(spark, tables_dir)
    default = _default_periods(meter_rollup)
    totals = comparison.compare_totals(meter_rollup, default, METER)
    if mode == "days":
        series = comparison.compare_by_day(meter_rollup, default, METER)
        order, label = "day_index", "day_label"
    else:
        series = comparison.compare_by_hour(meter_rollup, default, METER)
        order, label = "hour", "hour_label"
    points = series.groupBy("meter_id").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col(order).alias("o"), F.col(label).alias("label"), "p1_kwh", "p2_kwh"))
        ).alias("points")
    )
    nested = totals.join(points, "meter_id", "left")

    def period(n: int):
        return F.struct(
            F.col(f"p{n}_label").alias("label"),
            F.col(f"p{n}_total_kwh").alias("total_kwh"),
            F.col(f"p{n}_daily_avg_kwh").alias("daily_avg_kwh"),
            F.col(f"p{n}_days").alias("days"),
        )

    return nested.select(
        "meter_id",
        period(1).alias("period1"),
        period(2).alias("period2"),
        F.struct(
            F.col("delta_kwh").alias("total_kwh"), F.col("delta_pct").alias("pct"), F.col("trend").alias("trend")
        ).alias("difference"),
        F.transform(
            F.coalesce(F.col("points"), F.array()),
            lambda p: F.struct(p["label"].alias("label"), p["p1_kwh"].alias("p1_kwh"), p["p2_kwh"].alias("p2_kwh")),
        ).alias("series"),
    )


def comparison_document_days_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's comparison answer with its day-by-day series, as the dashboard first shows it."""
    return comparison_document_by_meter(spark, tables_dir, mode="days")


def compare_text_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's comparison change as display text: delta, percentage and caption."""
    totals = compare_totals_by_meter(spark, tables_dir)
    sign = F.when(F.col("trend") == "up", F.lit("+")).otherwise(F.lit(""))
    caption = (
        F.when(F.col("trend") == "up", "increased").when(F.col("trend") == "down", "decreased").otherwise("unchanged")
    )
    return totals.select(
        "meter_id",
        fixed(F.col("p1_total_kwh"), 2).alias("total1_text"),
        fixed(F.col("p2_total_kwh"), 2).alias("total2_text"),
        F.concat(sign, fixed(F.col("delta_kwh"), 2), F.lit(" kWh")).alias("delta_text"),
        F.concat(F.lit("("), sign, shortest(F.col("delta_pct")), F.lit("%)")).alias("pct_text"),
        caption.alias("caption"),
    )


MONTH_OVER_MONTH_BY_METER_SQL = f"""
WITH {READINGS_CTE.strip()},
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
d AS (SELECT meter_id, reading_date, coalesce(sum(kwh), 0) AS total FROM readings GROUP BY meter_id, reading_date),
st AS (
  SELECT d.meter_id, months.month, x.period,
    CASE WHEN x.period = 1 THEN {iso("months.month - INTERVAL 1 MONTH")} || ' to ' || {iso("months.month - INTERVAL 1 DAY")}
         ELSE {iso("months.month")} || ' to ' || {iso("last_day(months.month)")} END AS label,
    sum(d.total) AS total, count(*) AS days
  FROM months, (VALUES (1), (2)) x(period), d
  WHERE d.reading_date BETWEEN (CASE WHEN x.period = 1 THEN months.month - INTERVAL 1 MONTH ELSE months.month END)
                           AND (CASE WHEN x.period = 1 THEN months.month - INTERVAL 1 DAY ELSE last_day(months.month) END)
  GROUP BY d.meter_id, months.month, x.period
),
full_st AS (
  SELECT k.meter_id, k.month, x.period,
    CASE WHEN x.period = 1 THEN {iso("k.month - INTERVAL 1 MONTH")} || ' to ' || {iso("k.month - INTERVAL 1 DAY")}
         ELSE {iso("k.month")} || ' to ' || {iso("last_day(k.month)")} END AS label,
    coalesce(st.total, 0) AS total, coalesce(st.days, 0) AS days
  FROM (SELECT DISTINCT meter_id, month FROM st) k CROSS JOIN (VALUES (1), (2)) x(period)
  LEFT JOIN st ON st.meter_id = k.meter_id AND st.month = k.month AND st.period = x.period
)
SELECT meter_id, month, * EXCLUDE (meter_id, month) FROM ({paired_totals_select("meter_id, month", "full_st")})
"""


def month_over_month_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's months of 2024 from February, each against the month before."""
    return comparison.month_over_month(single_use_rollup(spark, tables_dir), "2024-02-01", "2024-12-01", METER)


FLEET_DEFAULT_SPLIT_COMPARE_SQL = f"""
WITH {READINGS_CTE.strip()},
cov AS (SELECT min(reading_date) AS lo, max(reading_date) AS hi FROM readings),
p AS (
  SELECT 1 AS period, lo AS start_date, lo + CAST(floor((hi - lo) / 2) AS INTEGER) AS end_date FROM cov WHERE hi > lo
  UNION ALL
  SELECT 2, lo + CAST(floor((hi - lo) / 2) AS INTEGER) + 1, hi FROM cov WHERE hi > lo
),
st AS (
  SELECT p.period, {iso("p.start_date")} || ' to ' || {iso("p.end_date")} AS label,
    coalesce(sum(r.kwh), 0) AS total, count(DISTINCT r.reading_date) AS days
  FROM p LEFT JOIN readings r ON r.reading_date BETWEEN p.start_date AND p.end_date
  GROUP BY p.period, p.start_date, p.end_date
),
b AS (SELECT max(CASE WHEN period = 1 THEN start_date END) AS p1_start, max(CASE WHEN period = 1 THEN end_date END) AS p1_end,
             max(CASE WHEN period = 2 THEN start_date END) AS p2_start, max(CASE WHEN period = 2 THEN end_date END) AS p2_end
      FROM p)
SELECT b.*, c.* FROM b, ({paired_totals_select("", "st")}) c WHERE b.p1_start IS NOT NULL
"""


def fleet_default_split_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole fleet's coverage split in two halves and compared, as the default view does."""
    fleet_rollup, scope = periods.scoped(rollup(spark, tables_dir, ()), ())
    split = periods.split_coverage(comparison.coverage_of(fleet_rollup, scope), scope)
    compared = comparison.pair_periods(comparison.period_totals(fleet_rollup, split, scope), scope)
    bounds = split.groupBy(periods.SCOPE).agg(
        F.max(F.when(F.col("period") == 1, F.col("start_date"))).alias("p1_start"),
        F.max(F.when(F.col("period") == 1, F.col("end_date"))).alias("p1_end"),
        F.max(F.when(F.col("period") == 2, F.col("start_date"))).alias("p2_start"),
        F.max(F.when(F.col("period") == 2, F.col("end_date"))).alias("p2_end"),
    )
    return bounds.join(compared, periods.SCOPE).select(
        "p1_start", "p1_end", "p2_start", "p2_end", *comparison.TOTALS_COLUMNS
    )


# --- dashboard view requests -------------------------------------------------


def validate_view_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged view request, classified as servable or refused, with its range."""
    return requests.validate_view_requests(read_table(spark, tables_dir, "view_requests"))


def serve_summary_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures answering every valid summary request."""
    return requests.serve_summary_requests(validate_view_requests(spark, tables_dir), rollup(spark, tables_dir))


def serve_hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day means answering every valid hourly-profile request."""
    return requests.serve_hourly_requests(validate_view_requests(spark, tables_dir), rollup(spark, tables_dir))


def serve_daily_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals answering every valid daily-totals and range request."""
    return requests.serve_daily_requests(validate_view_requests(spark, tables_dir), rollup(spark, tables_dir))


def serve_coverage_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading dates answering every valid coverage request."""
    return requests.serve_coverage_requests(validate_view_requests(spark, tables_dir), checked(spark, tables_dir))


# --- comparison requests -----------------------------------------------------


def validate_comparison_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged comparison request, classified, with both periods and the series mode."""
    return requests.validate_comparison_requests(read_table(spark, tables_dir, "comparison_requests"))


def serve_comparison_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both period summaries, change and trend for every valid comparison request."""
    raw = read_table(spark, tables_dir, "comparison_requests")
    return requests.serve_comparison_requests(
        requests.validate_comparison_requests(raw), raw, rollup(spark, tables_dir)
    )


def serve_comparison_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart series of every valid comparison request, by hour or by day position."""
    raw = read_table(spark, tables_dir, "comparison_requests")
    return requests.serve_comparison_series(requests.validate_comparison_requests(raw), raw, rollup(spark, tables_dir))


# --- report requests ---------------------------------------------------------


def _validated_reports(spark: SparkSession, tables_dir: str, meter_rollup: DataFrame):
    raw = read_table(spark, tables_dir, "report_requests")
    return raw, requests.validate_report_requests(raw, meter_rollup)


def validate_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged report request with its status, resolved range and title."""
    return _validated_reports(spark, tables_dir, rollup(spark, tables_dir))[1]


def report_requests_by_meter_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and refused report requests per meter and month of the request."""
    asked = read_table(spark, tables_dir, "report_requests").select("request_id", "requested_at")
    checked_requests = validate_report_requests(spark, tables_dir).join(asked, "request_id")
    month = F.trunc(F.col("requested_at").cast("date"), "month").alias("month")
    return checked_requests.groupBy("meter_id", month).agg(
        F.count_if(F.col("status") == "ok").alias("valid"), F.count_if(F.col("status") != "ok").alias("refused")
    )


def report_summary_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary block of every valid report."""
    meter_rollup = rollup(spark, tables_dir)
    raw, validated = _validated_reports(spark, tables_dir, meter_rollup)
    return requests.report_summary(validated, raw, meter_rollup)


def report_daily_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily consumption series of every valid report."""
    meter_rollup = rollup(spark, tables_dir)
    return requests.report_daily(_validated_reports(spark, tables_dir, meter_rollup)[1], meter_rollup)


def report_hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly table of every valid report, with bar length and intensity colour."""
    meter_rollup = rollup(spark, tables_dir)
    return requests.report_hourly(_validated_reports(spark, tables_dir, meter_rollup)[1], meter_rollup)


def report_top_days_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest-consumption days of every valid report, with bar length and colour."""
    meter_rollup = rollup(spark, tables_dir)
    return requests.report_top_days(_validated_reports(spark, tables_dir, meter_rollup)[1], meter_rollup)


def report_text_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed summary lines of every valid report, as fixed-decimal text with units."""
    meter_rollup = rollup(spark, tables_dir)
    raw, validated = _validated_reports(spark, tables_dir, meter_rollup)
    summary_rows = requests.report_summary(validated, raw, meter_rollup)
    typed = raw.select("request_id", "start_date", "end_date")
    joined = summary_rows.join(typed, summary_rows["report_id"] == typed["request_id"])
    return joined.select(
        "report_id",
        F.concat(fixed(F.col("total_kwh"), 2), F.lit(" kWh")).alias("total_text"),
        F.concat(fixed(F.col("daily_avg_kwh"), 2), F.lit(" kWh/day")).alias("daily_avg_text"),
        F.concat(F.col("peak_hour"), F.lit(" ("), fixed(F.col("peak_hour_kwh"), 3), F.lit(" kWh)")).alias("peak_text"),
        F.concat(F.col("days").cast("string"), F.lit(" days")).alias("days_text"),
        F.concat(F.col("readings").cast("string"), F.lit(" readings")).alias("readings_text"),
        F.concat(
            F.lit("Period: "),
            F.col("start_date"),
            F.lit(" to "),
            F.col("end_date"),
            F.lit(" | Generated: "),
            minute_stamp(F.col("generated_at")),
        ).alias("header_text"),
    )


def top_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten dates with the highest total energy over all meters, with bar and colour."""
    daily, scope = periods.scoped(consumption.daily_totals(readings(spark, tables_dir)), ())
    return requests.top_days(daily, scope).drop(periods.SCOPE)


def top_days_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's ten highest-consumption dates over its history, with bar and colour."""
    return requests.top_days(consumption.daily_totals(readings(spark, tables_dir), METER), list(METER))


def hourly_intensity_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's mean reading per hour of day, with relative bar length and colour."""
    profile = consumption.hourly_profile(readings(spark, tables_dir), METER)
    peak = F.max("avg_kwh").over(Window.partitionBy("meter_id"))
    return with_intensity(profile, "avg_kwh", peak)


# --- fleet -------------------------------------------------------------------


def meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meters")


def site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per site, pooling the readings of all its meters."""
    return fleet.site_summary(rollup(spark, tables_dir), meters(spark, tables_dir))


def site_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reading per hour of day for every site, pooling all its meters."""
    return fleet.site_hourly_profile(single_use_rollup(spark, tables_dir), meters(spark, tables_dir))


def site_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total energy per site and date across its meters."""
    return fleet.site_daily_totals(single_use_rollup(spark, tables_dir), meters(spark, tables_dir))


def peak_hour_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters counted by the hour of day in which their mean reading peaks."""
    return fleet.peak_hour_histogram(summary_by_meter(spark, tables_dir))


def meter_ranking_by_daily_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 meters with the highest average daily consumption over their history."""
    return fleet.meter_ranking_by_daily_avg(single_use_rollup(spark, tables_dir), 20)


def silent_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered meters with no reading in December 2024, with their last reading date."""
    return fleet.silent_meters(checked(spark, tables_dir), meters(spark, tables_dir), "2024-12-01", "2024-12-31")


def site_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When all meters of a site were silent at once: power cuts and network failures rather than single faulty meters."""
    storage.shared_root(spark)
    slots = checked(spark, tables_dir).select("meter_id", "reading_ts").distinct().checkpoint()
    return fleet.site_outages(slots, meters(spark, tables_dir))


def trusted_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy per meter and hour with a value, suspect readings left out, for jobs that read it several times."""
    trusted = quality.trusted_readings(written_readings(spark, tables_dir, ENERGY_COLUMNS))
    return trusted.groupBy("meter_id", "reading_ts").agg(F.sum("kwh").alias("kwh")).checkpoint()


def site_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each site's energy its plugs don't explain, month by month, without suspect readings."""
    return balance.site_balance(trusted_hours(spark, tables_dir), meters(spark, tables_dir))


def estimated_totals(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Daily totals with estimates for missing hours, so that outages don't pass for savings.

    The hourly series behind them is written to ``folder``, or to a new one without it.
    """
    path = storage.subpath(folder or storage.run_folder(spark, "estimated-hours"), "hours")
    hours = estimates.estimated_hours(trusted_hours(spark, tables_dir))
    hours.write.mode("overwrite").parquet(path)
    return estimates.estimated_totals(spark.read.schema(hours.schema).parquet(path))


def usage_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each plugged appliance ran, for how long, and the energy that each run took."""
    plugs = meters(spark, tables_dir).where("kind = 'plug'").select("meter_id")
    return usage.usage_sessions(trusted_hours(spark, tables_dir).join(plugs, "meter_id", "left_semi"))


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date on which each meter's consumption changed most against the fleet's."""
    trusted = quality.trusted_readings(written_readings(spark, tables_dir, ENERGY_COLUMNS))
    return shifts.level_shifts(trusted.groupBy("meter_id", "reading_date").agg(F.sum("kwh").alias("kwh")).checkpoint())


def load_shape_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters in groups that use energy at the same times of day, so that each can be compared with its like."""
    return shapes.load_shape_groups(shapes.load_shapes(quality.trusted_readings(written_readings(spark, tables_dir, ENERGY_COLUMNS))).checkpoint())


def range_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet's usual daily totals and active meters in every date range that reports ask for."""
    meter_rollup = rollup(spark, tables_dir)
    validated = _validated_reports(spark, tables_dir, meter_rollup)[1]
    daily = consumption.daily_totals(meter_rollup.withColumnRenamed("kwh_sum", "kwh"), METER)
    return distribution.range_distribution(validated.where("status = 'ok'"), daily)


def unknown_meter_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of the three logs naming an unregistered meter, per log and meter."""
    logs = {
        "view": read_table(spark, tables_dir, "view_requests"),
        "comparison": read_table(spark, tables_dir, "comparison_requests"),
        "report": read_table(spark, tables_dir, "report_requests"),
    }
    return fleet.unknown_meter_requests(logs, meters(spark, tables_dir))


def approx_active_meters_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of meters reporting on each date."""
    return fleet.approx_active_meters_by_day(checked(spark, tables_dir))


def approx_meter_day_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of meter-day totals per date."""
    return fleet.approx_meter_day_quantiles(single_use_rollup(spark, tables_dir))


# --- data quality ------------------------------------------------------------


def chronological_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's readings in reading-time order with their position."""
    return quality.chronological_readings(written_readings(spark, tables_dir, ENERGY_COLUMNS))


def quality_by_meter_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness and cleanliness of each meter's data per date."""
    return quality.quality_by_meter_day(rd.loaded_and_rejected_by_message(raw_readings(spark, tables_dir)))


def meter_reliability_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and month: the share of expected hour slots delivered, and of late and rejected messages."""
    return quality.meter_reliability_by_month(readings(spark, tables_dir), rejected_readings(spark, tables_dir))


def reading_gaps_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of every meter: when readings stopped, when they resumed, and the hours missing."""
    return quality.reading_gaps(checked(spark, tables_dir))


def duplicate_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter hours reported by more than one distinct message."""
    return quality.duplicate_slots(readings(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived more than 24 hours after their slot ended."""
    return quality.late_readings(readings(spark, tables_dir))


def suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings too odd to trust: negative ones and spikes far above their meter's usual reading."""
    return quality.suspect_readings(written_readings(spark, tables_dir, ENERGY_COLUMNS))


# --- forecasts ---------------------------------------------------------------

LAST_KNOWN_DATE = dt.date(2024, 11, 30)


def forecast_daily_totals_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected daily totals of every active meter for the first week of December 2024."""
    return forecast_daily_totals(daily_totals_by_meter(spark, tables_dir), LAST_KNOWN_DATE)


# --- exports -----------------------------------------------------------------


def json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export per-meter headline figures as JSON records and read them back."""
    result = summary_by_meter(spark, tables_dir)
    path = storage.subpath(storage.run_folder(spark, "json-export"), "summary_by_meter")
    sinks.export_json(result, path)
    return sinks.read_json_export(spark, path, result)


def write_reports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every valid report as four datasets partitioned by report; return the summaries.

    Reports written to the same ``folder`` again replace their earlier files and no others;
    without a folder each run writes to a new one.
    """
    meter_rollup = rollup(spark, tables_dir)
    raw, validated = _validated_reports(spark, tables_dir, meter_rollup)
    path, like = _write_reports(validated.checkpoint(), raw, meter_rollup, folder or storage.run_folder(spark, "reports"))
    return sinks.read_report_dataset(spark, path, like)


def _write_reports(validated: DataFrame, raw: DataFrame, meter_rollup: DataFrame, folder: str) -> tuple[str, DataFrame]:
    """Write the valid reports; return where their summaries lie, whose many folders take long to list, and their form."""
    datasets = {
        "summary": requests.report_summary(validated, raw, meter_rollup),
        "daily": requests.report_daily(validated, meter_rollup),
        "hourly": requests.report_hourly(validated, meter_rollup),
        "top_days": requests.report_top_days(validated, meter_rollup),
    }
    paths = sinks.write_report_datasets(datasets, folder, validated.where("status = 'ok'").count())
    return paths["summary"], datasets["summary"]


def reissue_reports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write anew the reports that readings received since their request have made outdated or possible; list these.

    Their files in ``folder`` are replaced, and those of all other reports stay as they are.
    """
    loaded = written_readings(spark, tables_dir)
    meter_rollup = consumption.hourly_rollup(loaded, METER).checkpoint()
    raw, validated = _validated_reports(spark, tables_dir, meter_rollup)
    validated = validated.checkpoint()
    outdated = requests.outdated_reports(validated, raw, loaded).checkpoint()
    again = validated.join(outdated.select(F.col("report_id").alias("request_id")), "request_id", "left_semi")
    _write_reports(again, raw, meter_rollup, folder or storage.run_folder(spark, "reports"))
    return outdated


def build_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per meter, date and hour rollup of readings; return it read back."""
    path = storage.subpath(storage.run_folder(spark, "hourly-rollup"), "rollup")
    sinks.write_rollup(single_use_rollup(spark, tables_dir), path)
    return spark.read.parquet(path).select(
        "meter_id", "reading_date", "hour", "readings", "values", F.col("kwh_sum").cast("decimal(28,6)")
    )


# --- statements of the fleet, quality and request-validation jobs --------------

SITE_DAILY_TOTALS_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT m.site_id, r.reading_date, coalesce(sum(r.kwh), 0)::DOUBLE AS kwh, count(DISTINCT r.meter_id) AS meters
FROM readings r JOIN meters m USING (meter_id) GROUP BY m.site_id, r.reading_date
"""

PEAK_HOUR_HISTOGRAM_SQL = f"""
SELECT peak_hour, count(*) AS meters FROM ({SUMMARY_BY_METER_SQL}) GROUP BY peak_hour
"""

METER_RANKING_BY_DAILY_AVG_SQL = f"""
WITH {READINGS_CTE.strip()},
a AS (SELECT meter_id, coalesce(sum(kwh), 0) AS total, count(DISTINCT reading_date) AS days FROM readings GROUP BY meter_id)
SELECT CAST(row_number() OVER (ORDER BY total::DOUBLE / days DESC, meter_id) AS INTEGER) AS rank,
  meter_id, {exact_round("total", "days", 2)} AS daily_avg_kwh, days
FROM a ORDER BY total::DOUBLE / days DESC, meter_id LIMIT 20
"""

SILENT_METERS_SQL = f"""
WITH {READINGS_CTE.strip()},
a AS (SELECT meter_id, max(reading_date) AS last_date,
        max(CASE WHEN reading_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' THEN 1 ELSE 0 END) AS active
      FROM readings GROUP BY meter_id)
SELECT m.meter_id, m.meter_name, m.kind, a.last_date
FROM meters m LEFT JOIN a USING (meter_id) WHERE coalesce(a.active, 0) = 0
"""

UNKNOWN_METER_REQUESTS_SQL = """
WITH logs AS (
  SELECT 'view' AS log, meter_id, requested_at FROM view_requests
  UNION ALL SELECT 'comparison', meter_id, requested_at FROM comparison_requests
  UNION ALL SELECT 'report', meter_id, requested_at FROM report_requests
)
SELECT log, meter_id, count(*) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM logs WHERE meter_id IS NOT NULL AND meter_id NOT IN (SELECT meter_id FROM meters)
GROUP BY log, meter_id
"""

DUPLICATE_SLOTS_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT meter_id, reading_date, hour, count(*) AS messages, count(*) - count(kwh) AS null_values,
  sum(kwh) AS total_kwh, min(kwh) AS min_kwh, max(kwh) AS max_kwh
FROM readings GROUP BY meter_id, reading_date, hour HAVING count(*) >= 2
"""

LATE_READINGS_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT msg_id, meter_id, reading_date, hour, received_at,
  CAST(floor(epoch_us(received_at) / 1000000 - epoch(reading_date::TIMESTAMP + to_hours(hour + 1))) AS BIGINT) AS lag_seconds
FROM readings
WHERE received_at > reading_date::TIMESTAMP + to_hours(hour + 1) + INTERVAL 24 HOUR
"""

CHRONOLOGICAL_READINGS_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT meter_id, row_number() OVER (PARTITION BY meter_id ORDER BY reading_date, hour, msg_id) AS seq, msg_id,
  reading_date::TIMESTAMP + to_hours(hour) AS reading_ts, hour, kwh
FROM readings
"""

BUILD_HOURLY_ROLLUP_SQL = f"""
WITH {READINGS_CTE.strip()}
SELECT meter_id, reading_date, hour, count(*) AS readings, count(kwh) AS "values",
  CAST(coalesce(sum(kwh), 0) AS DECIMAL(28,6)) AS kwh_sum
FROM readings GROUP BY meter_id, reading_date, hour
"""

QUALITY_BY_METER_DAY_SQL = f"""
WITH {PARSED_CTE.strip()},
located AS (
  SELECT msg_id, copies, meter_id, reason,
    try_strptime(trim(reading_day), '%Y-%m-%d')::DATE AS reading_date,
    TRY_CAST(regexp_extract(trim(hour_slot), '^([0-9]{{1,2}}):[0-9]{{2}}', 1) AS INTEGER) AS hour,
    CASE WHEN regexp_matches(trim(consumption_kwh), '^-?[0-9]+(\\.[0-9]+)?$')
         THEN TRY_CAST(trim(consumption_kwh) AS DECIMAL(18,6)) END AS kwh
  FROM parsed WHERE copy = 1 AND (reason IS NULL OR reason = 'bad_value')
),
h AS (
  SELECT meter_id, reading_date, hour, sum(copies) AS rows_received, count(*) AS messages,
    count(*) FILTER (WHERE reason IS NULL) AS readings,
    count(*) FILTER (WHERE reason IS NULL AND kwh IS NULL) AS null_values,
    count(*) FILTER (WHERE reason = 'bad_value') AS bad_values
  FROM located GROUP BY meter_id, reading_date, hour
)
SELECT meter_id, reading_date, sum(rows_received)::BIGINT AS rows_received, sum(messages)::BIGINT AS messages,
  sum(readings)::BIGINT AS readings, sum(null_values)::BIGINT AS null_values, sum(bad_values)::BIGINT AS bad_values,
  count(*) FILTER (WHERE readings > 0) AS hours_covered, count(*) FILTER (WHERE readings >= 2) AS repeated_hours
FROM h GROUP BY meter_id, reading_date
"""

VALIDATE_VIEW_REQUESTS_SQL = r"""
WITH v AS (
  SELECT *,
    start_date IS NOT NULL AND trim(start_date) <> '' AS has_start,
    end_date IS NOT NULL AND trim(end_date) <> '' AS has_end,
    CASE WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
         THEN try_strptime(trim(start_date), '%Y-%m-%d')::DATE END AS s,
    CASE WHEN regexp_matches(trim(end_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
         THEN try_strptime(trim(end_date), '%Y-%m-%d')::DATE END AS e
  FROM view_requests
),
c AS (
  SELECT *, CASE WHEN meter_id IS NULL THEN 'no_meter'
    WHEN view NOT IN ('summary', 'hours', 'days', 'range', 'coverage') THEN 'bad_view'
    WHEN (has_start AND s IS NULL) OR (has_end AND e IS NULL) THEN 'bad_date'
    WHEN view = 'range' AND NOT (has_start AND has_end) THEN 'missing_bound'
    ELSE 'ok' END AS status
  FROM v
)
SELECT request_id, meter_id, view, status,
  CASE WHEN status = 'ok' AND view <> 'coverage' AND has_start AND has_end THEN s END AS range_start,
  CASE WHEN status = 'ok' AND view <> 'coverage' AND has_start AND has_end THEN e END AS range_end
FROM c
"""


def dashboard_snapshot_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the dashboard shows first for every meter: coverage, headline figures, default comparison.

    All three parts come from one checkpointed rollup; the comparison columns are
    null for a meter whose readings fall on one date.
    """
    meter_rollup = rollup(spark, tables_dir)
    coverage = comparison.coverage_of(meter_rollup, METER)
    figures = consumption.summary_from_rollup(meter_rollup, METER)
    compared = comparison.compare_totals(meter_rollup, _default_periods(meter_rollup), METER).select(
        "meter_id", "p1_total_kwh", "p2_total_kwh", "delta_kwh", "delta_pct", "trend"
    )
    return coverage.join(figures, "meter_id").join(compared, "meter_id", "left").select(
        "meter_id",
        "min_date",
        "max_date",
        "total_kwh",
        "daily_avg_kwh",
        "peak_hour",
        "peak_hour_kwh",
        "p1_total_kwh",
        "p2_total_kwh",
        "delta_kwh",
        "delta_pct",
        "trend",
    )
