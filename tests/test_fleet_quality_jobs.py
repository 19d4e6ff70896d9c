"""Fleet, quality and validation jobs against plain-SQL statements of the same results."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wattlens.plans import jobs

CASES = [
    (jobs.rejected_readings, jobs.REJECTED_READINGS_SQL),
    (jobs.site_daily_totals, jobs.SITE_DAILY_TOTALS_SQL),
    (jobs.peak_hour_histogram, jobs.PEAK_HOUR_HISTOGRAM_SQL),
    (jobs.meter_ranking_by_daily_avg, jobs.METER_RANKING_BY_DAILY_AVG_SQL),
    (jobs.silent_meters, jobs.SILENT_METERS_SQL),
    (jobs.unknown_meter_requests, jobs.UNKNOWN_METER_REQUESTS_SQL),
    (jobs.duplicate_slots, jobs.DUPLICATE_SLOTS_SQL),
    (jobs.late_readings, jobs.LATE_READINGS_SQL),
    (jobs.chronological_readings, jobs.CHRONOLOGICAL_READINGS_SQL),
    (jobs.build_hourly_rollup, jobs.BUILD_HOURLY_ROLLUP_SQL),
    (jobs.quality_by_meter_day, jobs.QUALITY_BY_METER_DAY_SQL),
    (jobs.validate_view_requests, jobs.VALIDATE_VIEW_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)
