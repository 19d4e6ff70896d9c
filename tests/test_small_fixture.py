"""Hand-checked figures on a small invented two-meter table, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattlens.operators import comparison, consumption, periods
from wattlens.plans import requests
from wattlens.sources.readings import load_readings, rejected_readings

# Invented readings of two meters; B has a blank value, and the odd rows below fail checks.
ROWS = [
    (1, 1, "2030-03-01", "00:00-01:00", "1"),
    (2, 1, "2030-03-01", "23:00-24:00", "3"),
    (3, 1, "2030-03-02", "00:00-01:00", "3"),
    (4, 1, "2030-03-02", "07:00-08:00", "1"),
    (5, 1, "2030-03-04", "07:00-08:00", "5"),
    (6, 1, "2030-03-05", "00:00-01:00", "2"),
    (7, 2, "2030-03-01", "07:00-08:00", "0"),
    (8, 2, "2030-03-05", "07:00-08:00", "4"),
    (9, 2, "2030-03-05", "08:00-09:00", ""),
    (9, 2, "2030-03-05", "08:00-09:00", ""),
    (10, None, "2030-03-05", "08:00-09:00", "1"),
    (11, 2, "2030-02-30", "08:00-09:00", "1"),
    (12, 2, "2030-03-05", "24:00-25:00", "1"),
    (13, 2, "2030-03-05", "9:00-10:00", "0,45"),
]
SCHEMA = "msg_id bigint, meter_id bigint, reading_day string, hour_slot string, consumption_kwh string"


@pytest.fixture(scope="module")
def raw(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.withColumn("received_at", F.lit(dt.datetime(2030, 3, 6)).cast("timestamp_ntz"))


@pytest.fixture(scope="module")
def readings(raw):
    return load_readings(raw)


def by_meter(df):
    return {row["meter_id"]: row for row in df.collect()}


def test_load_and_quarantine(raw, readings):
    assert readings.count() == 9
    reasons = {r.msg_id: r.reason for r in rejected_readings(raw).collect()}
    assert reasons == {10: "no_meter", 11: "bad_date", 12: "bad_slot", 13: "bad_value"}


def test_summary_ties_nulls_and_ranges(readings):
    a = by_meter(consumption.summary(readings, ["meter_id"]))[1]
    assert (a.total_kwh, a.daily_avg_kwh, a.peak_hour, a.peak_hour_kwh) == (15.0, 3.75, "07:00", 3.0)
    b = by_meter(consumption.summary(readings, ["meter_id"]))[2]
    assert (b.total_kwh, b.daily_avg_kwh, b.peak_hour, b.peak_hour_kwh) == (4.0, 2.0, "07:00", 2.0)
    lone = by_meter(consumption.summary(readings, ["meter_id"], start="2030-03-04"))[1]
    assert lone.total_kwh == 15.0
    kept = by_meter(consumption.summary_keeping_keys(readings, ["meter_id"], "2030-03-02", "2030-03-04"))[2]
    assert (kept.total_kwh, kept.daily_avg_kwh, kept.peak_hour, kept.peak_hour_kwh) == (0.0, 0.0, "N/A", 0.0)


def test_default_split_and_comparison(readings):
    rollup = consumption.hourly_rollup(readings, ["meter_id"])
    split = periods.split_coverage(comparison.coverage_of(rollup, ["meter_id"]), ["meter_id"])
    bounds = {(r.meter_id, r.period): (str(r.start_date), str(r.end_date)) for r in split.collect()}
    assert bounds[(1, 1)] == ("2030-03-01", "2030-03-03")
    assert bounds[(1, 2)] == ("2030-03-04", "2030-03-05")
    totals = by_meter(comparison.compare_totals(rollup, split, ["meter_id"]))
    a, b = totals[1], totals[2]
    assert (a.p1_total_kwh, a.p2_total_kwh, a.delta_kwh, a.delta_pct, a.trend) == (8.0, 7.0, -1.0, -12.5, "down")
    assert (b.p1_total_kwh, b.p2_total_kwh, b.delta_kwh, b.delta_pct, b.trend) == (0.0, 4.0, 4.0, 0.0, "up")
    hours = comparison.compare_by_hour(rollup, split, ["meter_id"]).where("meter_id = 1")
    values = {r.hour: (r.p1_kwh, r.p2_kwh) for r in hours.collect()}
    assert len(values) == 24
    assert values[0] == (2.0, 2.0) and values[7] == (1.0, 5.0) and values[23] == (3.0, 0.0)


def test_overlapping_periods_by_day(spark, readings):
    rollup = consumption.hourly_rollup(readings, ["meter_id"])
    overlapping = periods.fixed_periods(spark, "2030-03-01", "2030-03-04", "2030-03-04", "2030-03-05")
    overlapping = overlapping.withColumn("meter_id", F.lit(1).cast("bigint"))
    days = comparison.compare_by_day(rollup, overlapping, ["meter_id"])
    got = [(r.day_index, r.p1_kwh, r.p2_kwh) for r in days.orderBy("day_index").collect()]
    assert got == [(1, 4.0, 5.0), (2, 4.0, 2.0), (3, 5.0, 0.0)]


def test_top_days_and_bars(readings):
    daily = consumption.daily_totals(readings, ["meter_id"]).where("meter_id = 1")
    top = requests.top_days(daily, ["meter_id"]).orderBy("rank").collect()
    assert [str(r.reading_date) for r in top] == ["2030-03-04", "2030-03-01", "2030-03-02", "2030-03-05"]
    assert [r.bar_length for r in top] == [120, 96, 96, 48]
    assert (top[0].red, top[0].green, top[0].blue) == (239, 68, 68)
