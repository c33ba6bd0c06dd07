"""Reports that do time arithmetic give the same answer in a session whose time
zone has daylight saving (the bundled trips include a pickup inside the
spring-forward gap of New York time)."""

import pytest

from fareline.plans import jobs, reports, summaries, timeseries
from tests.compare import assert_matches_sql

CASES = [
    (jobs.trip_duration_by_zone, summaries.TRIP_DURATION_BY_ZONE_SQL),
    (jobs.average_speed_by_hour, summaries.AVERAGE_SPEED_BY_HOUR_SQL),
    (jobs.period_averages_by_zone, reports.PERIOD_AVERAGES_BY_ZONE_SQL),
    (jobs.tumbling_window_means, summaries.TUMBLING_WINDOW_MEANS_SQL),
    (jobs.hourly_zone_pickups, summaries.HOURLY_ZONE_PICKUPS_SQL),
    (jobs.sliding_window_trip_counts, timeseries.SLIDING_WINDOW_TRIP_COUNTS_SQL),
    (jobs.longest_pickup_gap_per_zone, timeseries.LONGEST_PICKUP_GAP_PER_ZONE_SQL),
    (jobs.daily_trip_counts, summaries.DAILY_TRIP_COUNTS_SQL),
]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_answer_in_new_york_time(spark, sf_small, new_york, job, sql):
    assert_matches_sql(job(spark, sf_small), sf_small, sql)
