"""The six trip reports against their DuckDB statements on the bundled tables."""

import pytest

from fareline.plans import jobs, reports
from tests.compare import assert_matches_sql

CASES = [
    (jobs.max_tip_trips, reports.MAX_TIP_TRIPS_SQL, False),
    (jobs.monthly_max_toll_trips, reports.MONTHLY_MAX_TOLL_TRIPS_SQL, False),
    (jobs.period_averages_by_zone, reports.PERIOD_AVERAGES_BY_ZONE_SQL, True),
    (jobs.period_averages_by_location, reports.PERIOD_AVERAGES_BY_LOCATION_SQL, True),
    (jobs.peak_passenger_hours, reports.PEAK_PASSENGER_HOURS_SQL, True),
    (jobs.top_tip_days, reports.TOP_TIP_DAYS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_small, job, sql, ordered):
    assert_matches_sql(job(spark, sf_small), sf_small, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, ordered=ordered)
