"""Fleet reports and the forecast backtest against DuckDB, and on hand-made rows."""

import datetime as dt
import random

import pytest

from fareline.plans import fleet, jobs, models
from fareline.sources.schema import TRIP_COLUMNS
from tests.compare import assert_matches_sql
from tests.rows import trip, trips_df

CASES = [
    (jobs.hourly_zone_car_balance, fleet.HOURLY_ZONE_CAR_BALANCE_SQL),
    (jobs.peak_trips_under_way, fleet.PEAK_TRIPS_UNDER_WAY_SQL),
    (jobs.shared_ride_potential, fleet.SHARED_RIDE_POTENTIAL_SQL),
    (jobs.demand_forecast_backtest, models.DEMAND_FORECAST_BACKTEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_peak_counts_spanned_days_and_handovers(spark):
    rows = trips_df(spark, [
        trip(pickup="2022-03-01 23:00:00", dropoff="2022-03-04 00:00:00"),
        # One car: the second ride starts as the first one ends.
        trip(pickup="2022-03-10 08:00:00", dropoff="2022-03-10 08:30:00"),
        trip(pickup="2022-03-10 08:30:00", dropoff="2022-03-10 09:00:00"),
        trip(pickup="2022-03-12 08:00:00", dropoff="2022-03-12 08:00:00"),
    ])
    got = {r.Day: (r.Peak, r.Peak_At) for r in fleet.peak_trips_under_way(rows).collect()}
    assert got == {
        dt.date(2022, 3, 1): (1, dt.datetime(2022, 3, 1, 23)),
        dt.date(2022, 3, 2): (1, dt.datetime(2022, 3, 2)),
        dt.date(2022, 3, 3): (1, dt.datetime(2022, 3, 3)),
        dt.date(2022, 3, 10): (1, dt.datetime(2022, 3, 10, 8)),
    }


def test_shared_rides_include_the_limit_and_ignore_repeats(spark):
    rows = [
        trip(pickup="2022-03-10 12:00:00"),
        trip(pickup="2022-03-10 12:05:00"),
        trip(pickup="2022-03-10 12:10:01"),
        trip(pickup="2022-03-10 12:10:01"),
        trip(pickup="2022-03-10 12:00:00", DOLocationID=2),
    ]
    potential = lambda minutes: [
        tuple(r) for r in fleet.shared_ride_potential(trips_df(spark, rows), minutes=minutes).collect()
    ]
    assert potential(5) == [(4, 4, 2)]
    assert potential(6) == [(4, 4, 3)]
    assert potential(0) == [(4, 4, 0)]


@pytest.mark.parametrize("minutes", [0, 5, 90, 800])
def test_shared_rides_equal_a_comparison_of_all_pairs(spark, minutes):
    rng = random.Random(minutes)
    start = dt.datetime(2022, 3, 10, 5, 30)
    rows = [
        trip(pickup=start + dt.timedelta(minutes=rng.randrange(60 * 60)), PULocationID=rng.choice([1, 2, None]),
             DOLocationID=rng.choice([3, 4, None]), tip_amount=rng.choice([1.0, None]))
        for _ in range(300)
    ]
    rows += [trip(pickup=dt.datetime(2022, 3, 12, hour, minute), PULocationID=5) for hour, minute in [(11, 58), (12, 2), (17, 54), (18, 0)]]
    at, zone, to = (TRIP_COLUMNS.index(c) for c in (fleet.PICKUP, "PULocationID", "DOLocationID"))
    known = [r for r in set(rows) if None not in (r[zone], r[to])]
    near = lambda a, b: a != b and a[zone] == b[zone] and a[to] == b[to] and abs(a[at] - b[at]) <= dt.timedelta(minutes=minutes)
    expected = {z: (sum(r[zone] == z for r in known), sum(r[zone] == z and any(near(r, o) for o in known) for r in known)) for z in (1, 2, 5)}
    found = fleet.shared_ride_potential(trips_df(spark, rows + rows[:50]), minutes=minutes).collect()
    assert {r.PULocationID: (r.Trips, r.Shareable) for r in found} == expected


def test_shared_rides_shuffle_distinct_trips_once(spark):
    plan = fleet.shared_ride_potential(trips_df(spark, [trip()]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3  # repeated records, routes, totals of the zones
