"""Dashboard tables, suspect readings and forecasts, on rows invented for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from wattlens.operators.forecast import forecast_daily_totals


def test_forecasts_follow_the_weekday_and_ignore_later_totals(spark):
    last = dt.date(2030, 3, 31)
    past = [(1, last - dt.timedelta(days=d), 9.0 if d % 7 == 0 else 1.0) for d in range(60)]
    silent = [(2, last - dt.timedelta(days=d), 5.0) for d in range(7, 30)]
    new = [(3, last, 4.0)]
    later = [(m, last + dt.timedelta(days=d), 1000.0) for m in (1, 2, 3, 4) for d in range(1, 8)]

    def forecast(rows):
        daily = spark.createDataFrame(rows, "meter_id bigint, reading_date date, kwh double")
        return {(r.meter_id, (r.forecast_date - last).days): r.forecast_kwh for r in forecast_daily_totals(daily, last).collect()}

    found = forecast(past + silent + new)
    assert found == {(1, d): 5.0 if d == 7 else 1.0 for d in range(1, 8)} | {(3, d): 4.0 for d in range(1, 8)}
    assert forecast(past + silent + new + later) == found
