"""The balance of sites against going through every hour, on values invented for the test."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from wattlens.plans import jobs

HOUR = dt.timedelta(hours=1)


def every_hour(values: dict, meters: dict) -> dict:
    """The rows by site and month; ``values`` by meter and hour, ``meters`` with site and kind."""
    service = {}
    for meter, ts in values:
        first, last = service.get(meter, (ts, ts))
        service[meter] = (min(first, ts), max(last, ts))
    rows = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for site in {site for site, _ in meters.values()}:
        own = {m: service[m] for m, (s, kind) in meters.items() if s == site and kind in ("main", "plug") and m in service}
        ts = min((first for first, _ in own.values()), default=None)
        while own and ts <= max(last for _, last in own.values()):
            serving = [m for m, (first, last) in own.items() if first <= ts <= last]
            if {meters[m][1] for m in serving} == {"main", "plug"}:
                row = rows[site, ts.date().replace(day=1)]
                complete = all((m, ts) in values for m in serving)
                row[0 if complete else 1] += 1
                for m in serving if complete else ():
                    row[2 if meters[m][1] == "main" else 3] += values[m, ts]
            ts += HOUR
    return {key: (c, s, float(a), float(b), float(a - b), float(a - b) / float(a) if a else None) for key, (c, s, a, b) in rows.items()}


def found(df) -> dict:
    return {tuple(row)[:2]: tuple(row)[2:] for row in df.collect()}


def test_balance_of_odd_tables(spark, odd):
    suspect = {r["msg_id"] for r in jobs.suspect_readings(spark, odd).collect()}
    values = defaultdict(Decimal)
    for r in jobs.readings(spark, odd).collect():
        if r["kwh"] is not None and r["msg_id"] not in suspect:
            values[r["meter_id"], r["reading_ts"]] += r["kwh"]
    meters = {r["meter_id"]: (r["site_id"], r["kind"]) for r in spark.read.parquet(f"{odd}/meters.parquet").collect()}
    expected = every_hour(dict(values), meters)
    got = found(jobs.site_balance(spark, odd))
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row), key
