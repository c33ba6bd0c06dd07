"""Model reports: held-out metrics against simple baselines, clusters against
their own dispersion, and the seasonal forecast against a brute-force mean."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

from fareline.plans import jobs, models
from tests.compare import duckdb_rows

YEAR = "tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'"


def _r2(pairs):
    mean = sum(a for a, _ in pairs) / len(pairs)
    return 1 - sum((a - p) ** 2 for a, p in pairs) / sum((a - mean) ** 2 for a, _ in pairs)


def test_fare_predictions_beat_the_mean_on_held_out_rides(spark, sf_small):
    rows = jobs.fare_prediction_model(spark, sf_small).collect()
    rides = duckdb.sql(f"SELECT count(*) FROM '{sf_small}/app_rides.parquet' WHERE {YEAR}").fetchall()[0][0]
    assert 0.17 < len(rows) / rides < 0.23 and len({r.ride_id for r in rows}) == len(rows)
    assert _r2([(r.total_amount, r.Predicted_Amount) for r in rows if r.total_amount > 0]) > 0.5


def test_duration_predictions_beat_the_mean_on_held_out_rides(spark, sf_small):
    rows = jobs.trip_duration_model(spark, sf_small).collect()
    assert _r2([(r.Minutes, r.Predicted_Minutes) for r in rows if 0 < r.Minutes <= 180]) > 0.5


def test_tip_chances_rank_tipped_rides_first(spark, sf_small):
    rows = sorted(jobs.tip_given_classifier(spark, sf_small).collect(), key=lambda r: r.Tip_Probability)
    tipped = [i for i, r in enumerate(rows, start=1) if r.Tipped]
    others = len(rows) - len(tipped)
    area = (sum(tipped) - len(tipped) * (len(tipped) + 1) / 2) / (len(tipped) * others)
    assert area > 0.6, area


def test_demand_clusters_group_similar_profiles(spark, sf_small):
    rows = jobs.demand_profile_clusters(spark, sf_small, k=6).collect()
    profiles = duckdb_rows(
        sf_small,
        f"SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER), count(*) FROM trips "
        f"WHERE {YEAR} AND PULocationID IS NOT NULL GROUP BY 1, 2",
    )
    counts = defaultdict(lambda: [0] * 24)
    for zone, hour, n in profiles:
        counts[zone][hour] = n
    shares = {z: [c / sum(v) for c in v] for z, v in counts.items()}
    assert {r.PULocationID for r in rows} == set(shares)
    assert {r.Cluster for r in rows} <= set(range(6))
    for r in rows:
        assert r.Trips == sum(counts[r.PULocationID])
        assert r.Peak_Hour == max(range(24), key=lambda h: (shares[r.PULocationID][h], -h))
    members = defaultdict(list)
    for r in rows:
        members[r.Cluster].append(shares[r.PULocationID])

    def spread(points):
        centre = [sum(p[h] for p in points) / len(points) for h in range(24)]
        return sum(sum((p[h] - centre[h]) ** 2 for h in range(24)) for p in points)

    within = sum(spread(ps) for ps in members.values())
    assert within < 0.8 * spread(list(shares.values()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_the_seasonal_mean(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {(r.PULocationID, r.Hour_Start): r.Forecast_Trips
           for r in jobs.zone_hour_demand_forecast(spark, tables, weeks=4).collect()}
    pickups = duckdb_rows(tables, f"SELECT PULocationID, tpep_pickup_datetime FROM trips WHERE {YEAR} "
                                  "AND PULocationID IS NOT NULL")
    last = max(p for _, p in pickups)
    horizon = last.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    start = horizon - dt.timedelta(weeks=4)
    history = Counter((zone, p.weekday(), p.hour) for zone, p in pickups if start <= p < horizon)
    hours = [horizon + dt.timedelta(hours=h) for h in range(168)]
    expected = {(zone, h): history[zone, h.weekday(), h.hour] / 4 for zone in {z for z, _ in pickups} for h in hours}
    assert got == pytest.approx(expected)


def test_forecast_counts_pickups_on_the_hour_in_their_hour(spark):
    """Made-up trips: one zone, every Monday at exactly 09:00:00, and a last trip that ends the history."""
    times = [dt.datetime(2022, 3, 7, 9) + dt.timedelta(weeks=w) for w in range(4)] + [dt.datetime(2022, 4, 3, 23, 59)]
    trips = spark.createDataFrame([(7, t) for t in times], "PULocationID long, tpep_pickup_datetime timestamp_ntz")
    rows = models.zone_hour_demand_forecast(trips).collect()
    found = {r.Hour_Start: r.Forecast_Trips for r in rows if r.Forecast_Trips}
    assert len(rows) == 168
    assert found == {dt.datetime(2022, 4, 4, 9): 1.0, dt.datetime(2022, 4, 10, 23): 0.25}
