"""Summaries, time series, quality and enrichment reports against DuckDB."""

import pytest

from fareline.plans import enrichment, jobs, quality, summaries, timeseries
from tests.compare import assert_matches_sql

CASES = [
    (jobs.trips_with_zone_names, enrichment.TRIPS_WITH_ZONE_NAMES_SQL, False),
    (jobs.trips_without_zone, enrichment.TRIPS_WITHOUT_ZONE_SQL, False),
    (jobs.max_tip_trips_per_destination, enrichment.MAX_TIP_TRIPS_PER_DESTINATION_SQL, False),
    (jobs.validate_trips, enrichment.VALIDATE_TRIPS_SQL, False),
    (jobs.dedupe_trips, quality.DEDUPE_TRIPS_SQL, False),
    (jobs.duplicate_trip_groups, quality.DUPLICATE_TRIP_GROUPS_SQL, False),
    (jobs.trip_amount_consistency, quality.TRIP_AMOUNT_CONSISTENCY_SQL, False),
    (jobs.fare_per_mile_outliers, quality.FARE_PER_MILE_OUTLIERS_SQL, False),
    (jobs.zone_name_collisions, quality.ZONE_NAME_COLLISIONS_SQL, False),
    (jobs.stray_period_trips, quality.STRAY_PERIOD_TRIPS_SQL, True),
    (jobs.null_field_profile, quality.NULL_FIELD_PROFILE_SQL, False),
    (jobs.zone_pair_flows, summaries.ZONE_PAIR_FLOWS_SQL, False),
    (jobs.borough_pair_flows, summaries.BOROUGH_PAIR_FLOWS_SQL, False),
    (jobs.monthly_revenue_by_borough, summaries.MONTHLY_REVENUE_BY_BOROUGH_SQL, False),
    (jobs.revenue_rollup_by_borough_zone, summaries.REVENUE_ROLLUP_BY_BOROUGH_ZONE_SQL, False),
    (jobs.daily_trip_counts, summaries.DAILY_TRIP_COUNTS_SQL, True),
    (jobs.average_speed_by_hour, summaries.AVERAGE_SPEED_BY_HOUR_SQL, True),
    (jobs.tip_rate_by_payment_type, summaries.TIP_RATE_BY_PAYMENT_TYPE_SQL, False),
    (jobs.fare_by_rate_code, summaries.FARE_BY_RATE_CODE_SQL, False),
    (jobs.airport_trip_summary, summaries.AIRPORT_TRIP_SUMMARY_SQL, False),
    (jobs.trip_duration_by_zone, summaries.TRIP_DURATION_BY_ZONE_SQL, False),
    (jobs.vendor_monthly_summary, summaries.VENDOR_MONTHLY_SUMMARY_SQL, False),
    (jobs.weekday_hour_passenger_grid, summaries.WEEKDAY_HOUR_PASSENGER_GRID_SQL, True),
    (jobs.daily_tip_percentage, summaries.DAILY_TIP_PERCENTAGE_SQL, True),
    (jobs.tumbling_window_means, summaries.TUMBLING_WINDOW_MEANS_SQL, True),
    (jobs.passenger_count_distribution, summaries.PASSENGER_COUNT_DISTRIBUTION_SQL, False),
    (jobs.trip_distance_histogram, summaries.TRIP_DISTANCE_HISTOGRAM_SQL, False),
    (jobs.refund_summary_by_month, summaries.REFUND_SUMMARY_BY_MONTH_SQL, False),
    (jobs.period_averages_by_borough, summaries.PERIOD_AVERAGES_BY_BOROUGH_SQL, False),
    (jobs.busiest_pickup_zones_by_month, summaries.BUSIEST_PICKUP_ZONES_BY_MONTH_SQL, True),
    (jobs.top_destinations_per_zone, summaries.TOP_DESTINATIONS_PER_ZONE_SQL, False),
    (jobs.zone_peak_hours, summaries.ZONE_PEAK_HOURS_SQL, False),
    (jobs.hourly_zone_pickups, summaries.HOURLY_ZONE_PICKUPS_SQL, False),
    (jobs.zone_share_of_borough, summaries.ZONE_SHARE_OF_BOROUGH_SQL, False),
    (jobs.weekday_hour_trip_pivot, summaries.WEEKDAY_HOUR_TRIP_PIVOT_SQL, True),
    (jobs.longest_trips_top_k, summaries.LONGEST_TRIPS_TOP_K_SQL, True),
    (jobs.running_daily_revenue, timeseries.RUNNING_DAILY_REVENUE_SQL, True),
    (jobs.day_over_day_trip_change, timeseries.DAY_OVER_DAY_TRIP_CHANGE_SQL, True),
    (jobs.month_over_month_zone_growth, timeseries.MONTH_OVER_MONTH_ZONE_GROWTH_SQL, False),
    (jobs.sliding_window_trip_counts, timeseries.SLIDING_WINDOW_TRIP_COUNTS_SQL, True),
    (jobs.weekly_zone_rankings, timeseries.WEEKLY_ZONE_RANKINGS_SQL, False),
    (jobs.rolling_7day_average_trips, timeseries.ROLLING_7DAY_AVERAGE_TRIPS_SQL, False),
    (jobs.longest_pickup_gap_per_zone, timeseries.LONGEST_PICKUP_GAP_PER_ZONE_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_sql(spark, sf_small, job, sql, ordered):
    assert_matches_sql(job(spark, sf_small), sf_small, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, ordered=ordered)
