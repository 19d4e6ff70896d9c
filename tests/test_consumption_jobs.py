"""Consumption jobs against plain-SQL statements of the same results."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wattlens.plans import jobs

CASES = [
    (jobs.summary, jobs.SUMMARY_SQL),
    (jobs.summary_by_meter, jobs.SUMMARY_BY_METER_SQL),
    (jobs.summary_range_by_meter, jobs.SUMMARY_RANGE_BY_METER_SQL),
    (jobs.hourly_profile, jobs.HOURLY_PROFILE_SQL),
    (jobs.hourly_profile_by_meter, jobs.HOURLY_PROFILE_BY_METER_SQL),
    (jobs.daily_totals, jobs.DAILY_TOTALS_SQL),
    (jobs.daily_totals_by_meter, jobs.DAILY_TOTALS_BY_METER_SQL),
    (jobs.range_totals_by_meter, jobs.RANGE_TOTALS_BY_METER_SQL),
    (jobs.date_coverage, jobs.DATE_COVERAGE_SQL),
    (jobs.date_coverage_by_meter, jobs.DATE_COVERAGE_BY_METER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables_dir), tables_dir, sql) > 0


def test_tasks_of_the_rollup_grow_with_those_that_read(spark, tiny):
    reading = jobs.raw_readings(spark, tiny).rdd.getNumPartitions()
    assert jobs.single_use_rollup(spark, tiny).rdd.getNumPartitions() == jobs.ROLLUP_PARTS * reading
