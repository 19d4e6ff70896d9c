"""Request-serving jobs against brute-force versions that filter readings per request."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from wattlens.operators import consumption
from wattlens.plans import jobs


def _per_request_readings(spark, tables_dir, validated):
    readings = jobs.readings(spark, tables_dir)
    in_range = F.col("range_start").isNull() | F.col("reading_date").between(F.col("range_start"), F.col("range_end"))
    return validated.join(readings, "meter_id").where(in_range)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summary_requests_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    validated = jobs.validate_view_requests(spark, tables_dir)
    wanted = validated.where("status = 'ok' AND view = 'summary'")
    brute = consumption.summary(_per_request_readings(spark, tables_dir, wanted).drop("meter_id"), ["request_id"])
    expected = wanted.select("request_id", "meter_id").join(brute, "request_id", "left").fillna(
        {"total_kwh": 0.0, "daily_avg_kwh": 0.0, "peak_hour": "N/A", "peak_hour_kwh": 0.0}
    )
    got = jobs.serve_summary_requests(spark, tables_dir)
    assert got.columns == ["request_id", "meter_id", "total_kwh", "daily_avg_kwh", "peak_hour", "peak_hour_kwh"]
    assert normalise(got.collect()) == normalise(expected.select(*got.columns).collect())
    assert got.count() == wanted.count() > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hourly_and_daily_requests_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    validated = jobs.validate_view_requests(spark, tables_dir)
    hours = validated.where("status = 'ok' AND view = 'hours'")
    brute_hours = consumption.hourly_profile(
        _per_request_readings(spark, tables_dir, hours).drop("meter_id"), ["request_id"]
    )
    got_hours = jobs.serve_hourly_requests(spark, tables_dir)
    assert normalise(got_hours.collect()) == normalise(brute_hours.select(*got_hours.columns).collect())
    days = validated.where("status = 'ok' AND view IN ('days', 'range')")
    brute_days = consumption.daily_totals(
        _per_request_readings(spark, tables_dir, days).drop("meter_id"), ["request_id"]
    )
    got_days = jobs.serve_daily_requests(spark, tables_dir)
    assert normalise(got_days.collect()) == normalise(brute_days.select(*got_days.columns).collect())


def test_view_validation_statuses(spark, odd):
    validated = jobs.validate_view_requests(spark, odd)
    statuses = {r.status for r in validated.select("status").distinct().collect()}
    assert statuses <= {"ok", "no_meter", "bad_view", "bad_date", "missing_bound"}
    raw = spark.read.parquet(f"{odd}/view_requests.parquet")
    assert validated.count() == raw.count()
    lone = validated.where("status = 'ok' AND (range_start IS NULL) <> (range_end IS NULL)")
    assert lone.count() == 0
