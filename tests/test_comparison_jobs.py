"""Comparison jobs against plain-SQL statements of the same results."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wattlens.plans import jobs

CASES = [
    (jobs.default_periods_by_meter, jobs.DEFAULT_PERIODS_BY_METER_SQL),
    (jobs.compare_totals, jobs.COMPARE_TOTALS_SQL),
    (jobs.compare_totals_by_meter, jobs.COMPARE_TOTALS_BY_METER_SQL),
    (jobs.compare_by_day, jobs.COMPARE_BY_DAY_SQL),
    (jobs.compare_by_day_by_meter, jobs.COMPARE_BY_DAY_BY_METER_SQL),
    (jobs.compare_by_hour, jobs.COMPARE_BY_HOUR_SQL),
    (jobs.compare_by_hour_by_meter, jobs.COMPARE_BY_HOUR_BY_METER_SQL),
    (jobs.month_over_month_by_meter, jobs.MONTH_OVER_MONTH_BY_METER_SQL),
    (jobs.fleet_default_split_compare, jobs.FLEET_DEFAULT_SPLIT_COMPARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables_dir), tables_dir, sql) > 0


def test_dashboard_snapshot_agrees_with_its_parts(spark, odd):
    snapshot = {r.meter_id: r for r in jobs.dashboard_snapshot_by_meter(spark, odd).collect()}
    summary = {r.meter_id: r for r in jobs.summary_by_meter(spark, odd).collect()}
    compared = {r.meter_id: r for r in jobs.compare_totals_by_meter(spark, odd).collect()}
    coverage = {r.meter_id: r for r in jobs.date_coverage_by_meter(spark, odd).collect()}
    assert set(snapshot) == set(summary) == set(coverage)
    for meter, row in snapshot.items():
        assert (row.total_kwh, row.peak_hour) == (summary[meter].total_kwh, summary[meter].peak_hour)
        assert (row.min_date, row.max_date) == (coverage[meter].min_date, coverage[meter].max_date)
        if meter in compared:
            assert (row.delta_kwh, row.trend) == (compared[meter].delta_kwh, compared[meter].trend)
        else:
            assert row.delta_kwh is None and row.trend is None
