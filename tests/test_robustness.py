"""Restarts, far dates, session settings, reruns and monthly reliability, on invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from wattlens.operators import comparison, consumption, ranges
from wattlens.sources import readings as rd
from wattlens.sources.tables import read_raw_readings

RAW = "msg_id bigint, meter_id bigint, reading_day string, hour_slot string, consumption_kwh string, received_at timestamp_ntz"


def raw(spark, rows):
    return spark.createDataFrame([(i, m, day, slot, kwh, dt.datetime.fromisoformat(at)) for i, m, day, slot, kwh, at in rows], RAW)


def message(i, day=None):
    day = day or f"2030-03-{i:02d}"
    return (i, 1, day, "07:00-08:00", "1", f"2030-03-{i:02d} 08:01:00")


def test_each_text_is_parsed_once(spark):
    plan = rd.load_readings(raw(spark, [message(1)]))._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("regexp_extract(") == 1 and plan.count("rlike") == 2


def test_slots_start_at_an_hour_of_the_day(spark):
    slots = {"0:00": 0, "00:30-01:30": 0, "9:00-10:00": 9, "09:00": 9, "19:59": 19, "23:00-24:00": 23, "24:00-25:00": None, "30:00": None, "123:00": None, "7:0": None, ":00": None, "--": None}
    rows = raw(spark, [(i, 1, "2030-03-01", slot, "1", "2030-03-01 09:00:00") for i, slot in enumerate(slots)])
    assert {r.hour_slot: r.hour for r in rd.parse_raw(rows).collect()} == slots


def test_readings_of_a_meter_and_week_stay_together(spark):
    rows = raw(spark, [message(i) for i in range(1, 29)] * 2).repartition(5)
    weekly = rd.weekly_readings(rows)
    assert sorted(weekly.collect()) == sorted(rd.distinct_readings(rows).collect())
    places = {(r.week, r.task) for r in weekly.select(F.trunc("reading_date", "week").alias("week"), F.spark_partition_id().alias("task")).collect()}
    assert len(places) == len({week for week, _ in places}) == 5


def test_values_that_would_change_are_quarantined(spark):
    values = ["1234567890123", "0.1234567", "000123456789012.1234560", "-0.5"]
    rows = raw(spark, [(i, 1, "2030-03-01", "07:00-08:00", v, "2030-03-01 09:00:00") for i, v in enumerate(values)])
    assert {(r.msg_id, r.reason) for r in rd.rejected_readings(rows).collect()} == {(0, "bad_value"), (1, "bad_value")}
    assert {r.msg_id: str(r.kwh) for r in rd.load_readings(rows).collect()} == {2: "123456789012.123456", 3: "-0.500000"}


def test_a_mistyped_year_adds_only_its_own_rows(spark):
    rollup = consumption.hourly_rollup(rd.load_readings(raw(spark, [message(1), message(3), message(5, "0204-01-05")])), ["meter_id"])
    asked = spark.createDataFrame(
        [(1, 1, "2030-03-01", "2030-03-03"), (2, 1, None, None), (3, 1, "0001-01-02", "9998-12-31"), (4, 1, "2030-03-02", "2030-03-02"), (5, 9, "0100-01-01", "2030-03-03"), (6, 1, "2030-03-03", "2030-03-01")],
        "request_id int, meter_id bigint, start string, end string",
    ).select("request_id", "meter_id", F.col("start").cast("date").alias("start_date"), F.col("end").cast("date").alias("end_date"))
    days = {r.request_id: (r.days, r.readings, float(r["sum"])) for r in ranges.range_days(asked, rollup, ["meter_id"]).collect()}
    assert days == {1: (2, 2, 2.0), 2: (3, 3, 3.0), 3: (3, 3, 3.0), 4: (0, 0, 0.0), 5: (0, 0, 0.0), 6: (0, 0, 0.0)}
    hours = ranges.range_hours(asked, rollup, ["meter_id"]).where("readings > 0")
    assert {(r.request_id, r.hour, r.readings) for r in hours.collect()} == {(1, 7, 2), (2, 7, 3), (3, 7, 3)}
    assert {(r.request_id, r.n) for r in ranges.range_dates(asked, rollup, ["meter_id"]).groupBy("request_id").agg(F.count("*").alias("n")).collect()} == {(1, 2), (2, 3), (3, 3)}
    bounded = ranges._bounded(asked)
    assert ranges.running_days(rollup, ranges._asked(bounded, ["meter_id"]), ["meter_id"]).count() < 20


def test_a_missing_path_reads_as_no_readings(spark, tmp_path):
    assert read_raw_readings(spark, str(tmp_path / "none")).count() == 0


def test_comparison_by_day_ignores_far_dates(spark):
    rollup = consumption.hourly_rollup(rd.load_readings(raw(spark, [message(1), message(3), message(5, "0204-01-05")])), ["meter_id"])
    halves = spark.createDataFrame([(1, 1, "0204-01-05", "1117-01-01", "a"), (1, 2, "1117-01-02", "2030-03-03", "b")], "meter_id bigint, period int, s string, e string, label string")
    halves = halves.select("meter_id", "period", F.col("s").cast("date").alias("start_date"), F.col("e").cast("date").alias("end_date"), "label")
    assert [(r.day_index, r.p1_kwh, r.p2_kwh) for r in comparison.compare_by_day(rollup, halves, ["meter_id"]).orderBy("day_index").collect()] == [(1, 1.0, 1.0), (2, 0.0, 1.0)]
