"""Approximate reports against exact answers computed by DuckDB, within the
error each report promises; the sampler against its statistical bounds."""

import math
from collections import Counter

import pytest

from fareline.plans import jobs
from tests.compare import duckdb_rows

YEAR = "tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'"


def _rank_ok(value, sorted_values, p, tol_share):
    n = len(sorted_values)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    assert ranks, f"{value} does not occur"
    target = p * n
    return min(abs(r - target) for r in ranks) <= tol_share * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_percentiles_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r.PULocationID: r for r in jobs.approx_fare_percentiles_by_zone(spark, tables).collect()}
    exact = duckdb_rows(
        tables,
        f"SELECT PULocationID, list_sort(list(fare_amount)) FROM trips WHERE {YEAR} "
        "AND PULocationID IS NOT NULL AND fare_amount IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {z for z, _ in exact}
    for zone, fares in exact:
        row = got[zone]
        assert row.Trips == len(fares)
        for p, v in [(0.5, row.P50), (0.9, row.P90), (0.99, row.P99)]:
            assert _rank_ok(v, fares, p, 0.01), (zone, p, v)


def _distinct_within(got: dict, exact: dict):
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_zone_pairs_by_day(spark, sf_small):
    rows = jobs.approx_distinct_zone_pairs_by_day(spark, sf_small).collect()
    exact = duckdb_rows(
        sf_small,
        f"SELECT CAST(tpep_pickup_datetime AS DATE), count(*), "
        f"count(DISTINCT CASE WHEN PULocationID IS NOT NULL AND DOLocationID IS NOT NULL "
        f"THEN (PULocationID, DOLocationID) END) FROM trips WHERE {YEAR} GROUP BY 1",
    )
    assert {r.Pickup_Date: r.Trips for r in rows} == {d: n for d, n, _ in exact}
    _distinct_within({r.Pickup_Date: r.Pairs for r in rows}, {d: p for d, _, p in exact})


def test_distinct_destinations_per_zone(spark, sf_small):
    rows = jobs.approx_distinct_destinations_per_zone(spark, sf_small).collect()
    exact = duckdb_rows(
        sf_small,
        f"SELECT PULocationID, count(*), count(DISTINCT DOLocationID) FROM trips "
        f"WHERE {YEAR} AND PULocationID IS NOT NULL GROUP BY 1",
    )
    assert {r.PULocationID: r.Trips for r in rows} == {z: n for z, n, _ in exact}
    _distinct_within({r.PULocationID: r.Destinations for r in rows}, {z: d for z, _, d in exact})


def test_median_duration_by_hour(spark, sf_small):
    rows = jobs.approx_median_duration_by_hour(spark, sf_small).collect()
    exact = duckdb_rows(
        sf_small,
        f"SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER), "
        f"list_sort(list((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0)) "
        f"FROM trips WHERE {YEAR} AND tpep_dropoff_datetime >= tpep_pickup_datetime GROUP BY 1",
    )
    got = {r.Hour: r for r in rows}
    assert set(got) == {h for h, _ in exact}
    for hour, minutes in exact:
        assert got[hour].Trips == len(minutes)
        value = min(minutes, key=lambda m: abs(m - got[hour].Median_Minutes))
        assert math.isclose(value, got[hour].Median_Minutes, abs_tol=1e-9)
        assert _rank_ok(value, minutes, 0.5, 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_pickup_zones_bounds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r.PULocationID: r.Estimated_Trips for r in jobs.approx_top_pickup_zones(spark, tables).collect()}
    exact = dict(duckdb_rows(tables, f"SELECT PULocationID, count(*) FROM trips WHERE {YEAR} GROUP BY 1"))
    n = sum(exact.values())
    for zone, count in exact.items():
        if zone is None:
            continue
        if count > 0.01 * n:
            assert zone in got
        if count < 0.005 * n:
            assert zone not in got
        if zone in got:
            assert abs(got[zone] - count) <= 0.005 * n


def test_sample_is_reproducible_subset_within_bounds(spark, sf_small):
    sample = jobs.sample_trips_by_month(spark, sf_small, fraction=0.1, seed=7)
    rows = [tuple(r) for r in sample.collect()]
    again = [tuple(r) for r in jobs.sample_trips_by_month(spark, sf_small, fraction=0.1, seed=7).collect()]
    assert Counter(rows) == Counter(again)
    population = Counter(tuple(r) for r in duckdb_rows(sf_small, f"SELECT * FROM trips WHERE {YEAR}"))
    kept = Counter(rows)
    assert all(kept[r] <= population[r] for r in kept)
    per_month = Counter((r[1].year, r[1].month) for r in population.elements())
    kept_month = Counter((r[1].year, r[1].month) for r in rows)
    for month, n in per_month.items():
        assert abs(kept_month[month] - 0.1 * n) <= 4 * math.sqrt(n * 0.1) + 1
