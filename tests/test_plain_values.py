"""Whole results of jobs on the table of odd rows, against the same figures worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from fractions import Fraction

import pytest

from tests import plain
from tests.compare import normalise
from wattlens.plans import jobs


@pytest.fixture(scope="module")
def readings(spark, odd):
    """All readings by meter."""
    rows = [r.asDict() for r in jobs.readings(spark, odd).select("meter_id", "reading_date", "hour", "kwh").collect()]
    for row in rows:
        row["kwh"] = None if row["kwh"] is None else int(row["kwh"].scaleb(6))
    return plain.grouped(rows, "meter_id")


def requests(spark, odd, log):
    return [r.asDict() for r in spark.read.parquet(f"{odd}/{log}_requests.parquet").collect()]


@pytest.fixture(scope="module")
def reports(spark, odd, readings):
    """Every report request with its status and the readings that it covers."""
    found = requests(spark, odd, "report")
    for r in found:
        start, end = r["start_date"], r["end_date"]
        r["covered"] = []
        if r["meter_id"] is None:
            r["status"] = "no_meter"
        elif start is None or end is None:
            r["status"] = "missing_bound"
        elif plain.is_bad(start) or plain.is_bad(end):
            r["status"] = "bad_date"
        else:
            r["covered"] = plain.covered(readings.get(r["meter_id"], []), start, end)
            r["status"] = "ok" if r["covered"] else "no_data"
    return found


def same(df, expected):
    """The same rows in any order, each as often, and at least one."""
    got, want = normalise(df.collect()), normalise(expected)
    assert want and len(got) == len(want)
    assert not [(g, w) for g, w in zip(got, want) if g != w][:3]


def test_validated_reports(spark, odd, reports):
    def row(r):
        dates = (None, None)
        if r["start_date"] and r["end_date"] and not plain.is_blank(r["start_date"]) and not plain.is_blank(r["end_date"]):
            dates = (plain.date_of(r["start_date"]), plain.date_of(r["end_date"]))
        title = r["title"] if r["title"] and not plain.is_blank(r["title"]) else "Electricity consumption report"
        return (r["request_id"], r["meter_id"], r["status"], *dates, title)

    same(jobs.validate_report_requests(spark, odd), map(row, reports))
    assert {"ok", "no_meter", "missing_bound", "bad_date", "no_data"} == {r["status"] for r in reports}
    months = Counter((r["meter_id"], r["requested_at"].date().replace(day=1), r["status"] == "ok") for r in reports)
    keys = {key[:2] for key in months}
    same(jobs.report_requests_by_meter_month(spark, odd), [(*key, months[*key, True], months[*key, False]) for key in keys])


def test_report_summaries_and_texts(spark, odd, reports, tmp_path):
    summaries, texts = [], []
    for r in reports:
        if r["status"] == "ok":
            days, n = len({x["reading_date"] for x in r["covered"]}), len(r["covered"])
            total, average, peak, peak_kwh = plain.summary(r["covered"])
            title = r["title"] if r["title"] and not plain.is_blank(r["title"]) else "Electricity consumption report"
            at = r["requested_at"].replace(second=0, microsecond=0)
            period = f"{r['start_date']} to {r['end_date']}"
            summaries.append((r["request_id"], r["meter_id"], title, period, total, average, peak, peak_kwh, days, n, at))
            figures = (f"{total:.2f} kWh", f"{average:.2f} kWh/day", f"{peak} ({peak_kwh:.3f} kWh)", f"{days} days", f"{n} readings")
            texts.append((r["request_id"], *figures, f"Period: {period} | Generated: {at:%d/%m/%Y %H:%M}"))
    same(jobs.report_summary_requests(spark, odd), summaries)
    same(jobs.report_text_requests(spark, odd), texts)
    same(jobs.write_reports(spark, odd, str(tmp_path)), summaries)
    for name in ("summary", "daily", "hourly", "top_days"):
        assert {int(p.name.removeprefix("report_id=")) for p in (tmp_path / name).glob("report_id=*")} == {row[0] for row in summaries}


def test_report_series(spark, odd, reports):
    ok = [r for r in reports if r["status"] == "ok"]
    daily = [(r["request_id"], day, f"{day:%d/%m}", float(plain.total(rows))) for r in ok for day, rows in plain.grouped(r["covered"], "reading_date").items()]
    same(jobs.report_daily_requests(spark, odd), daily)
    same(jobs.report_hourly_requests(spark, odd), [(r["request_id"], *row) for r in ok for row in plain.hours(r["covered"])])
    same(jobs.report_top_days_requests(spark, odd), [(r["request_id"], *row) for r in ok for row in plain.top_days(r["covered"])])


def test_coverage_requests(spark, odd, readings):
    expected = []
    for r in requests(spark, odd, "view"):
        bounds = [b for b in (r["start_date"], r["end_date"]) if b is not None]
        if r["meter_id"] is not None and r["view"] == "coverage" and not any(map(plain.is_bad, bounds)):
            dates = [x["reading_date"] for x in readings.get(r["meter_id"], [])]
            expected.append((r["request_id"], r["meter_id"], min(dates, default=None), max(dates, default=None)))
    same(jobs.serve_coverage_requests(spark, odd), expected)


def series(first, second, mode) -> list[tuple]:
    """Position, label and both values of a comparison's chart."""
    if mode == "hours":
        means = [{hour: plain.mean(rows) or 0 for hour, rows in plain.grouped(p, "hour").items()} for p in (first, second)]
        return [(h, f"{h:02}:00", *(plain.rounded(Fraction(m.get(h, 0)), 3) for m in means)) for h in range(24)]
    days = [[plain.total(rows) for _, rows in sorted(plain.grouped(p, "reading_date").items())] for p in (first, second)]
    value = lambda totals, i: plain.rounded(totals[i], 3) if i < len(totals) else 0.0
    return [(i + 1, f"Day {i + 1}", value(days[0], i), value(days[1], i)) for i in range(max(map(len, days)))]


def test_comparison_requests(spark, odd, readings):
    checked, totals, charts = [], [], []
    for r in requests(spark, odd, "comparison"):
        bounds = [r[b] for b in ("start1", "end1", "start2", "end2")]
        mode = "days" if r["mode"] == "days" else "hours"
        if r["meter_id"] is None:
            status = "no_meter"
        elif None in bounds:
            status = "missing_bound"
        else:
            status = "bad_date" if any(map(plain.is_bad, bounds)) else "ok"
        dates = [None] * 4
        if status == "ok":
            for i in (0, 2):
                if not any(map(plain.is_blank, bounds[i : i + 2])):
                    dates[i : i + 2] = map(plain.date_of, bounds[i : i + 2])
            own = readings.get(r["meter_id"], [])
            periods = [plain.covered(own, *bounds[i : i + 2]) for i in (0, 2)]
            a, b = (f"{bounds[i]} to {bounds[i + 1]}" for i in (0, 2))
            found = plain.compared(*periods)
            totals.append((r["request_id"], r["meter_id"], a, *found[:3], b, *found[3:]))
            charts += [(r["request_id"], *row) for row in series(*periods, mode)]
        checked.append((r["request_id"], r["meter_id"], status, *dates, mode))
    same(jobs.validate_comparison_requests(spark, odd), checked)
    same(jobs.serve_comparison_requests(spark, odd), totals)
    same(jobs.serve_comparison_series(spark, odd), charts)


def test_comparison_documents_and_texts(spark, odd, readings):
    halves = {(r["meter_id"], r["period"]): (r["start_date"], r["end_date"]) for r in jobs.default_periods_by_meter(spark, odd).collect()}
    documents, texts = {"hours": [], "days": []}, []
    for meter in {meter for meter, _ in halves}:
        bounds = [halves[meter, n] for n in (1, 2)]
        periods = [[r for r in readings[meter] if start <= r["reading_date"] <= end] for start, end in bounds]
        t1, avg1, days1, t2, avg2, days2, change, percent, trend = plain.compared(*periods)
        one, two = (f"{start} to {end}" for start, end in bounds)
        for mode, found in documents.items():
            points = tuple(row[1:] for row in series(*periods, mode))
            found.append((meter, (one, t1, avg1, days1), (two, t2, avg2, days2), (change, percent, trend), points))
        sign, caption = {"up": ("+", "increased"), "down": ("", "decreased"), "flat": ("", "unchanged")}[trend]
        texts.append((meter, f"{t1:.2f}", f"{t2:.2f}", f"{sign}{change:.2f} kWh", f"({sign}{percent:g}%)", caption))
    for job, mode in ((jobs.comparison_document_by_meter, "hours"), (jobs.comparison_document_days_by_meter, "days")):
        got = [(r[0], *map(tuple, r[1:4]), tuple(map(tuple, r[4]))) for r in job(spark, odd).collect()]
        assert sorted(map(repr, normalise(got))) == sorted(map(repr, normalise(documents[mode])))
    assert any(len(row[4]) > 10 for row in documents["days"])
    same(jobs.compare_text_by_meter(spark, odd), texts)


def test_days_hours_and_sites(spark, odd, readings):
    everything = [r for rows in readings.values() for r in rows]
    same(jobs.json_export(spark, odd), [(meter, *plain.summary(rows)) for meter, rows in readings.items()])
    same(jobs.top_days(spark, odd), plain.top_days(everything))
    same(jobs.top_days_by_meter(spark, odd), [(meter, *row) for meter, rows in readings.items() for row in plain.top_days(rows)])
    same(jobs.hourly_intensity_by_meter(spark, odd), [(meter, *row) for meter, rows in readings.items() for row in plain.hours(rows)])
    site_of = {r["meter_id"]: r["site_id"] for r in spark.read.parquet(f"{odd}/meters.parquet").collect()}
    sites = {}
    for meter, rows in readings.items():
        if meter in site_of:
            sites.setdefault(site_of[meter], []).append(rows)
    same(jobs.site_summary(spark, odd), [(site, len(parts), *plain.summary(sum(parts, []))) for site, parts in sites.items()])


def test_estimates_lie_within_their_bounds(spark, odd, readings):
    totals = {}
    for meter, rows in readings.items():
        for day, found in plain.grouped(rows, "reading_date").items():
            totals.setdefault(day, []).append(float(plain.total(found)))
    active = {r["reading_date"]: r["active_meters"] for r in jobs.approx_active_meters_by_day(spark, odd).collect()}
    assert active.keys() == totals.keys()
    assert all(abs(active[day] - len(found)) <= 0.05 * len(found) + 0.5 for day, found in totals.items())
    quantiles = jobs.approx_meter_day_quantiles(spark, odd).collect()
    assert len(quantiles) == len(totals)
    for row in quantiles:
        found = sorted(totals[row["reading_date"]])
        assert row["meters"] == len(found)
        for q, value in ((0.5, row["p50_kwh"]), (0.9, row["p90_kwh"]), (0.99, row["p99_kwh"])):
            rank = math.ceil(q * len(found))
            ranks = [i + 1 for i, x in enumerate(found) if x == pytest.approx(value)]
            assert min(abs(r - rank) for r in ranks) <= 0.01 * len(found)


def test_reissuing_does_not_read_summaries_back(spark, tiny, tmp_path, monkeypatch):
    read = []
    monkeypatch.setattr(jobs.sinks, "read_report_dataset", lambda *args: read.append(args))
    jobs.reissue_reports(spark, tiny, str(tmp_path))
    assert not read and list(tmp_path.glob("summary"))


def test_reissued_reports(spark, odd, reports, tmp_path):
    received = plain.grouped([r.asDict() for r in jobs.readings(spark, odd).collect()], "meter_id")
    jobs.write_reports(spark, odd, str(tmp_path))
    files = {path: path.stat().st_mtime_ns for path in tmp_path.glob("*/report_id=*/*.parquet")}
    expected = []
    for r in reports:
        if r["status"] == "ok":
            now = plain.covered(received[r["meter_id"]], r["start_date"], r["end_date"])
            then = [x for x in now if x["received_at"] <= r["requested_at"]]
            if len(now) > len(then):
                totals = [plain.rounded(sum((Fraction(x["kwh"]) for x in part if x["kwh"] is not None), Fraction(0)), 2) for part in (then, now)]
                expected.append((r["request_id"], r["meter_id"], len(then), totals[0], len(now), totals[1], max(x["received_at"] for x in now)))
    same(jobs.reissue_reports(spark, odd, str(tmp_path)), expected)
    outdated = {row[0] for row in expected}
    assert 0 < len(outdated) < sum(r["status"] == "ok" for r in reports)
    for path, changed in files.items():
        is_outdated = int(path.parent.name.removeprefix("report_id=")) in outdated
        assert path.exists() != is_outdated and (is_outdated or path.stat().st_mtime_ns == changed)
    for name in ("summary", "daily", "hourly", "top_days"):
        assert {int(p.name.removeprefix("report_id=")) for p in (tmp_path / name).glob("report_id=*")} == {r["request_id"] for r in reports if r["status"] == "ok"}


def test_distribution_of_ranges(spark, odd, readings, reports):
    totals = [(day, meter, float(plain.total(rows))) for meter, own in readings.items() for day, rows in plain.grouped(own, "reading_date").items()]
    ranges = {tuple(r)[3:5] for r in jobs.validate_report_requests(spark, odd).collect() if r["status"] == "ok"}
    found = jobs.range_distribution(spark, odd).collect()
    assert {tuple(r)[:2] for r in found} == ranges and len(found) == len(ranges) > 5
    for row in found:
        within = [t for t in totals if row["range_start"] is None or row["range_start"] <= t[0] <= row["range_end"]]
        assert row["meter_days"] == len(within)
        assert abs(row["active_meters"] - len({meter for _, meter, _ in within})) <= 0.05 * len({meter for _, meter, _ in within})
        values = sorted(kwh for _, _, kwh in within)
        for q, value in ((0.5, row["p50_kwh"]), (0.9, row["p90_kwh"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert min(abs(r - math.ceil(q * len(values))) for r in ranks) <= 0.01 * len(values)
