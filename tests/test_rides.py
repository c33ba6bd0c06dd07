"""App rides next to metered trips: joins against SQL, searches against brute force."""

import datetime as dt
import heapq
import itertools
import os
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from fareline.plans import jobs, revisions, rides, shifts
from fareline.sources.schema import APP_RIDE_SCHEMA
from fareline.sources.tables import Tables
from tests.compare import assert_matches_sql, assert_same_rows, duckdb_rows
from tests.rows import trip, trips_df


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_latest_metered_trip_before_each_ride(spark, folder):
    assert_matches_sql(jobs.app_ride_price_check(spark, folder), folder, rides.APP_RIDE_PRICE_CHECK_SQL)


def test_busy_ways_are_searched_by_the_hour(spark, folder, monkeypatch):
    monkeypatch.setattr(rides, "BUSY_WAY_ROWS", 2)
    assert_matches_sql(jobs.app_ride_price_check(spark, folder), folder, rides.APP_RIDE_PRICE_CHECK_SQL)


def test_quiet_ways_are_shuffled_once_after_their_trips_are_combined(spark, data_root):
    plan = jobs.app_ride_price_check(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution()
    plan.toRdd().count()
    ran = plan.executedPlan().toString().split("Initial Plan")[0]
    assert ran.count("Exchange hashpartitioning") == 2


def app_rides(spark, *changes):
    return spark.createDataFrame([tuple((dict.fromkeys(APP_RIDE_SCHEMA.names) | c).values()) for c in changes], APP_RIDE_SCHEMA)


@pytest.mark.parametrize("busy", [1, 100])
def test_price_check_of_repeated_rides_and_rides_without_zone_or_id(spark, monkeypatch, busy):
    monkeypatch.setattr(rides, "BUSY_WAY_ROWS", busy)
    at = lambda hour, minute=0: dt.datetime(2022, 3, 10, hour, minute)
    ride = {"ride_id": 1, "PULocationID": 4, "DOLocationID": 1, "tpep_pickup_datetime": at(15), "fare_amount": 7.0}
    made = app_rides(
        spark, ride, ride, ride | {"ride_id": None, "tpep_pickup_datetime": at(14)}, ride | {"ride_id": 2, "PULocationID": None},
        ride | {"ride_id": 3, "DOLocationID": None}, ride | {"ride_id": 4, "fare_amount": None, "tpep_pickup_datetime": at(12)},
        ride | {"ride_id": 5, "tpep_pickup_datetime": at(11, 59)}, ride | {"ride_id": 6, "tpep_pickup_datetime": None},
    )
    trips = trips_df(spark, [
        trip(pickup=at(12), fare_amount=9.0), trip(pickup=at(12), fare_amount=8.0), trip(pickup=at(12), fare_amount=8.0),
        trip(pickup=at(13), fare_amount=0.0), trip(pickup=at(13), fare_amount=None), trip(pickup=at(14), PULocationID=None),
    ])
    found = sorted(tuple(r) for r in rides.app_ride_price_check(made, trips).collect())
    known = (1, 7.0, at(12), 8.0, 10800)
    assert found == [known, known, (4, None, at(12), 8.0, 0), (5, 7.0, None, None, None)]


def test_merged_rides_are_replaced_by_a_rerun(spark, folder, tmp_path):
    output = str(tmp_path / "rides")
    jobs.merge_ride_feeds(spark, folder, output=output)
    assert_matches_sql(jobs.merge_ride_feeds(spark, folder, output=output), folder, rides.APP_SHARE_BY_ZONE_SQL)
    merged = spark.read.parquet(output)
    assert merged.columns == ["Feed", "ride_id", *rides.RIDE_COLUMNS] and len(rides.RIDE_COLUMNS) == 10
    assert merged.where("Feed = 'app'").count() == merged.select("ride_id").where("ride_id IS NOT NULL").distinct().count()


def test_revisions_do_not_depend_on_how_many_files_a_run_loads(spark, folder, tmp_path):
    table = Tables(spark, folder).app_rides.cache()
    landed = sorted(r[0] for r in table.select("landed_at").distinct().collect())
    once = revisions.publish_revisions(spark, table, str(tmp_path / "once"))
    assert_matches_sql(once, folder, revisions.MONTHLY_REVENUE_REVISIONS_SQL)
    output = str(tmp_path / "often")
    for upto in (landed[0], landed[len(landed) // 2], landed[-1], landed[-1]):
        known = table.where(rides.F.col("landed_at") <= rides.F.lit(str(upto)).cast("timestamp_ntz"))
        often = revisions.publish_revisions(spark, known, output)
    assert_same_rows([tuple(r) for r in often.collect()], [tuple(r) for r in once.collect()])


def test_a_run_that_stopped_adds_no_version(spark, data_root, tmp_path):
    table = Tables(spark, os.path.join(data_root, "sf0.001")).app_rides
    output = tmp_path / "table"
    revisions.publish_revisions(spark, table.where("landed_at < '2022-03-01'"), str(output))
    broken = output / "part-broken"
    revisions.new_versions(table, spark.createDataFrame([], revisions.VERSION_SCHEMA)).write.parquet(str(broken))
    (broken / "_SUCCESS").unlink()
    found = revisions.publish_revisions(spark, table, str(output))
    assert_matches_sql(found, os.path.join(data_root, "sf0.001"), revisions.MONTHLY_REVENUE_REVISIONS_SQL)


def quickest(links):
    """``{(a, b): (seconds, links)}`` by a search from every zone in turn."""
    out = defaultdict(dict)
    for (a, b), seconds in links.items():
        out[a][b] = seconds
    found = {}
    for start in list(out):
        waiting, done = [(0.0, 0, start)], {}
        while waiting:
            seconds, steps, zone = heapq.heappop(waiting)
            if zone not in done:
                done[zone] = (seconds, steps)
                for after, more in out.get(zone, {}).items():
                    heapq.heappush(waiting, (seconds + more, steps + 1, after))
        found.update({(start, z): v for z, v in done.items() if z != start})
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_travel_times_equal_a_search_from_every_zone(spark, data_root, name):
    folder = os.path.join(data_root, name)
    times = defaultdict(list)
    for a, b, seconds in duckdb_rows(folder, """
        SELECT PULocationID, DOLocationID, epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) FROM app_rides
        WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND PULocationID <> DOLocationID
          AND tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'"""):
        times[a, b].append(seconds)
    links = {way: float(median(s)) for way, s in times.items() if len(s) >= 2}
    expected = [(*way, seconds, n, links.get(way)) for way, (seconds, n) in quickest(links).items()]
    assert any(row[4] is not None and row[2] < row[4] for row in expected)
    found = jobs.zone_travel_times(spark, folder, min_rides=2)
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_travel_times_prefer_fewer_links_of_the_same_time(spark):
    start = dt.datetime(2022, 2, 1)
    way = {(1, 2): 60, (2, 3): 60, (1, 3): 120, (3, 4): 31, (4, 1): 5, (3, 3): 1, (5, 1): -4}
    rows = []
    for (a, b), seconds in way.items():
        values = dict.fromkeys(APP_RIDE_SCHEMA.names) | {"PULocationID": a, "DOLocationID": b, "tpep_pickup_datetime": start}
        rows.append(tuple((values | {"tpep_dropoff_datetime": start + dt.timedelta(seconds=seconds)}).values()))
    found = rides.zone_travel_times(spark.createDataFrame(rows, APP_RIDE_SCHEMA), min_rides=1).collect()
    got = {(r[0], r[1]): tuple(r)[2:] for r in found}
    assert got[1, 3] == (120.0, 1, 120.0) and got[1, 4] == (151.0, 2, None) and got[2, 1] == (96.0, 3, None)
    assert len(got) == 12


def cheapest_by_trial(days, min_days, cost):
    """The least score of any set of cuts, all sets tried."""
    def score(cuts):
        bounds = [0, *cuts, len(days)]
        parts = [days[a:b] for a, b in itertools.pairwise(bounds)]
        if min(map(len, parts)) < min_days:
            return float("inf")
        return sum(float(((p - p.mean()) ** 2).sum()) for p in parts) + cost * days.var() * len(cuts)

    possible = range(1, len(days))
    return min(score(c) for k in range(4) for c in itertools.combinations(possible, k)), score


def test_cuts_have_the_least_score():
    rng = random.Random(2)
    for trial in range(40):
        levels = [rng.choice([0, 5, 20, 21]) for _ in range(3)]
        days = np.array([float(levels[i // 5] + rng.randint(0, 2) * (trial % 3)) for i in range(15)])
        cuts = shifts.best_cuts(days, 4, 0.7)
        least, score = cheapest_by_trial(days, 4, 0.7)
        assert score(cuts) == pytest.approx(least)
        if score([]) == pytest.approx(least):
            assert cuts == []


def test_a_planted_change_of_demand_is_found(spark, data_root):
    trips = Tables(spark, os.path.join(data_root, "sf0.001")).trips.where("PULocationID IS NOT NULL").limit(1)
    plan = [("2022-01-01", 60, 3), ("2022-03-02", 121, 9)]
    rows = [(str(dt.date.fromisoformat(day) + dt.timedelta(days=i)), 7) for day, n, often in plan for i in range(n) for _ in range(often)]
    made = spark.createDataFrame(rows, "day string, zone long").selectExpr("CAST(day AS timestamp_ntz) AS p", "zone")
    own = trips.crossJoin(made).withColumns({"tpep_pickup_datetime": rides.F.col("p"), "PULocationID": rides.F.col("zone")})
    found = shifts.zone_demand_shifts(own.drop("p", "zone")).collect()
    assert [tuple(r) for r in found] == [(7, dt.date(2022, 3, 2), 3.0, 9.0)]


def test_no_zone_without_trips_changes(spark, folder):
    found = jobs.zone_demand_shifts(spark, folder, cost=0.5).collect()
    assert all(r.Before != r.After for r in found)
