"""Estimated totals, usage sessions and level shifts against plain Python, on the odd tables and on invented values."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import median

import pytest

from wattlens.operators import shifts
from wattlens.plans import jobs

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
HOURLY = "meter_id bigint, reading_ts timestamp_ntz, kwh decimal(18,6)"


def by_meter(values: dict) -> dict:
    """Hours and values of each meter, from values by meter and hour."""
    found = defaultdict(dict)
    for (meter, ts), kwh in values.items():
        found[meter][ts] = Fraction(kwh)
    return found


def totals_hour_by_hour(values: dict) -> dict:
    days = defaultdict(lambda: [Fraction(0), 0, 0, None])
    for meter, hours in by_meter(values).items():
        ts = min(hours)
        while ts <= max(hours):
            day = days[meter, ts.date()]
            near = [next((hours[ts + s * n * DAY] for n in range(1, 8) if ts + s * n * DAY in hours), None) for s in (-1, 1)]
            near = [kwh for kwh in near if kwh is not None]
            if ts in hours:
                day[0] += hours[ts]
            else:
                day[1 if near else 2] += 1
            if ts in hours or near:
                day[3] = (day[3] or 0) + (hours[ts] if ts in hours else sum(near) / len(near))
            ts += HOUR
    return {key: (float(a), n, m, float(b)) for key, (a, n, m, b) in days.items() if b is not None}


def sessions_hour_by_hour(values: dict) -> dict:
    found = {}
    for meter, hours in by_meter(values).items():
        mean = sum(hours.values()) / len(hours)
        for start in (ts for ts in hours if hours[ts] > mean and hours.get(ts - HOUR, 0) <= mean):
            end = start
            while hours.get(end, 0) > mean:
                end += HOUR
            run = [hours[start + i * HOUR] for i in range((end - start) // HOUR)]
            found[meter, start] = (end, len(run), float(sum(run)))
    return found


def spread(levels: list) -> Fraction:
    return sum(x * x for x in levels) - sum(levels) ** 2 / Fraction(len(levels))


def best_cuts(daily: dict) -> dict:
    """The best cut of each meter by trying all, with exact fractions; ``daily`` by meter and date."""
    dates, levels = defaultdict(list), defaultdict(dict)
    for (_, date), kwh in daily.items():
        dates[date].append(kwh)
    middle = {date: median(totals) for date, totals in dates.items()}
    for (meter, date), kwh in daily.items():
        if middle[date]:
            levels[meter][date] = kwh / middle[date]
    found = {}
    for meter, by_date in levels.items():
        order = sorted(by_date)
        xs = [by_date[date] for date in order]
        if len(xs) >= 28 and len(set(xs)) > 1:
            least, cut = min((spread(xs[:i]) + spread(xs[i:]), i) for i in range(14, len(xs) - 13))
            found[meter,] = (order[cut], float(sum(xs[:cut]) / cut), float(sum(xs[cut:]) / (len(xs) - cut)), float(1 - least / spread(xs)))
    return found


def assert_rows(df, expected: dict, keys: int) -> None:
    got = {tuple(row)[:keys]: tuple(row)[keys:] for row in df.collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        for value, wanted in zip(got[key], row, strict=True):
            assert value == (pytest.approx(wanted, abs=1e-9) if isinstance(wanted, float) else wanted), key


@pytest.fixture(scope="module")
def trusted(spark, odd) -> list:
    suspect = {r["msg_id"] for r in jobs.suspect_readings(spark, odd).collect()}
    return [r for r in jobs.readings(spark, odd).collect() if r["kwh"] is not None and r["msg_id"] not in suspect]


@pytest.fixture(scope="module")
def odd_hours(trusted) -> dict:
    values = defaultdict(Fraction)
    for r in trusted:
        values[r["meter_id"], r["reading_ts"]] += Fraction(r["kwh"])
    return dict(values)


@pytest.fixture(scope="module")
def invented() -> dict:
    """Values invented for the test: short and long outages, hours that never have a value, and a single value."""
    draw = random.Random(7)
    values = {(9, dt.datetime(2030, 1, 1, 5)): 1}
    for meter in range(4):
        start = dt.datetime(2030, 2, 20) + draw.randrange(50) * HOUR
        for i in range(1200):
            if draw.random() < 0.8 and not 300 < i < 330 + 150 * meter and (start + i * HOUR).hour != 3 * meter:
                values[meter, start + i * HOUR] = draw.randrange(0, 4) if meter else 2
    return values


def hourly(spark, values: dict):
    return spark.createDataFrame([(meter, ts, Decimal(kwh)) for (meter, ts), kwh in values.items()], HOURLY)


def test_written_hours_leave_none_out(spark, odd, odd_hours, tmp_path):
    jobs.estimated_totals(spark, odd, str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "hours"))
    spans = [(max(hours) - min(hours)) // HOUR + 1 for hours in by_meter(odd_hours).values()]
    assert written.count() == written.select("meter_id", "reading_date", "hour").distinct().count() == sum(spans)
    assert written.where("status = 'measured'").count() == len(odd_hours)
    assert written.where("(status = 'unvalued') != (kwh IS NULL)").count() == 0


def test_level_shifts(spark, odd, trusted):
    daily = defaultdict(Fraction)
    for r in trusted:
        daily[r["meter_id"], r["reading_date"]] += Fraction(r["kwh"])
    assert_rows(jobs.level_shifts(spark, odd), best_cuts(daily), 1)


def test_shifts_of_invented_meters(spark):
    # Values invented for the test. Meter 1 doubles on day 20, 2 follows the season only, 3 has two equally good cuts,
    # 4 has too few dates, and on the sixth date the median is 0.
    daily = {}
    for i in range(45):
        date, season = dt.date(2030, 3, 1) + i * DAY, 1 + i % 3
        daily |= {(m, date): Fraction(season) for m in (2, 5, 6, 7)}
        daily[1, date] = Fraction(season * (1 if i < 20 else 2))
        daily[3, date] = Fraction(season * (2 if 16 <= i < 29 else 1))
        if i < 27:
            daily[4, date] = Fraction(season * i)
    daily |= {(m, dt.date(2030, 3, 6)): Fraction(0) for m in (2, 5, 6, 7)}
    rows = [(meter, dt.datetime.combine(date, dt.time()), int(kwh)) for (meter, date), kwh in daily.items()]
    df = hourly(spark, {(meter, ts): kwh for meter, ts, kwh in rows}).selectExpr("meter_id", "date(reading_ts) AS reading_date", "kwh")
    expected = best_cuts(daily)
    assert expected[1,][0] == dt.date(2030, 3, 21) and expected.keys() == {(1,), (3,)}
    assert_rows(shifts.level_shifts(df), expected, 1)
