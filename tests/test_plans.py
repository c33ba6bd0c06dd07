"""Physical plans: the pickup range reaches the Parquet scan, scans read only the
columns a report needs, lookups are broadcast, and no Python runs."""

import pytest

from fareline.plans import jobs, reports
from fareline.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def report(plan, *tables):
    """The plan of a report over a tables folder, before its job runs and writes it."""
    def build(spark, folder):
        t = Tables(spark, folder)
        return plan(*[getattr(t, name) for name in tables])
    build.__name__ = plan.__name__
    return build


period_averages_by_zone = report(reports.period_averages_by_zone, "trips", "zones")
monthly_max_toll_trips = report(reports.monthly_max_toll_trips, "trips", "zones")
peak_passenger_hours = report(reports.peak_passenger_hours, "trips")
top_tip_days = report(reports.top_tip_days, "trips")

CORE = [
    report(reports.max_tip_trips, "trips", "zones"),
    monthly_max_toll_trips,
    period_averages_by_zone,
    report(reports.period_averages_by_location, "trips"),
    peak_passenger_hours,
    top_tip_days,
]


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_range_pushed_and_no_python(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "LessThan(tpep_pickup_datetime" in plan
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_zone_lookups_are_broadcast_and_columns_pruned(spark, sf_small):
    plan = plan_of(period_averages_by_zone(spark, sf_small))
    assert plan.count("BroadcastHashJoin") == 2
    assert (
        "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,trip_distance:double,"
        "PULocationID:bigint,DOLocationID:bigint,total_amount:double>" in plan
    )


def test_only_trips_at_a_months_highest_toll_are_ordered(spark, sf_small):
    plan = plan_of(monthly_max_toll_trips(spark, sf_small))
    assert "Window" not in plan
    ordered = plan[plan.index("partial_min"):]
    assert "LeftSemi" in ordered and ordered.index("LeftSemi") < ordered.index("FileScan")


WINDOWED = [
    peak_passenger_hours, top_tip_days, jobs.busiest_pickup_zones_by_month,
    jobs.top_destinations_per_zone, jobs.zone_peak_hours, jobs.zone_share_of_borough,
    jobs.running_daily_revenue, jobs.weekly_zone_rankings, jobs.rolling_7day_average_trips,
    jobs.longest_pickup_gap_per_zone, jobs.passenger_count_distribution, jobs.approx_top_pickup_zones,
]


@pytest.mark.parametrize("job", WINDOWED, ids=[j.__name__ for j in WINDOWED])
def test_windows_run_over_aggregated_rows(spark, sf_small, job):
    lines = plan_of(job(spark, sf_small)).splitlines()
    windows = [i for i, line in enumerate(lines) if "Window [" in line and "WindowGroupLimit" not in line]
    assert windows
    for i in windows:
        depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
        below = []
        for line in lines[i + 1:]:
            if len(line) - len(line.lstrip(" :+-")) <= depth:
                break
            below.append(line)
        assert any("HashAggregate" in line for line in below), lines[i]
