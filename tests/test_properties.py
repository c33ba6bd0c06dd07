"""Random small trip tables with awkward values, split over several Parquet
files, against the DuckDB statements kept beside the reports. The values are
made up for the test: times on and next to period edges, stray years, nulls,
zero and negative money, unknown and missing location IDs, repeated rows."""

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fareline.plans import enrichment, jobs, quality, reports, summaries, timeseries
from fareline.sources.schema import TRIP_COLUMNS
from tests.compare import assert_matches_sql
from tests.rows import ZONES

TIMES = [
    dt.datetime(2021, 12, 31, 23, 59, 59),
    dt.datetime(2022, 1, 1, 0, 0, 0),
    dt.datetime(2022, 1, 15, 23, 59, 59),
    dt.datetime(2022, 1, 16, 0, 0, 0),
    dt.datetime(2022, 3, 1, 0, 0, 0),
    dt.datetime(2022, 3, 6, 23, 30, 0),
    dt.datetime(2022, 3, 31, 23, 59, 59),
    dt.datetime(2022, 4, 1, 0, 0, 0),
    dt.datetime(2022, 6, 30, 12, 0, 0),
    dt.datetime(2022, 7, 1, 8, 15, 0),
    dt.datetime(2009, 1, 1, 0, 5, 0),
    dt.datetime(2023, 1, 1, 0, 0, 0),
]
MONEY = st.sampled_from([0.0, -2.5, 1.25, 2.0, 7.0, 40.0, None])
IDS = st.sampled_from([1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 99, None])


@st.composite
def trip_rows(draw):
    pool = draw(st.lists(
        st.tuples(
            st.sampled_from(TIMES), st.integers(-30, 600), IDS, IDS, MONEY, MONEY, MONEY,
            st.sampled_from([0.0, 1.0, 2.0, 6.0, None]), st.sampled_from([0.0, 0.5, 3.2, 250.0, None]),
        ),
        min_size=1, max_size=12,
    ))
    picks = draw(st.lists(st.integers(0, len(pool) - 1), min_size=0, max_size=30))
    rows = []
    for i in picks:
        pickup, minutes, pu, do, tip, toll, fare, passengers, distance = pool[i]
        rows.append({
            "VendorID": 2, "tpep_pickup_datetime": pickup,
            "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=minutes),
            "passenger_count": passengers, "trip_distance": distance, "RatecodeID": 1.0,
            "store_and_fwd_flag": "N", "PULocationID": pu, "DOLocationID": do, "payment_type": 1,
            "fare_amount": fare, "extra": 0.0, "mta_tax": 0.5, "tip_amount": tip, "tolls_amount": toll,
            "improvement_surcharge": 0.3, "total_amount": None if fare is None else fare + 0.8,
            "congestion_surcharge": 0.0, "airport_fee": 0.0,
        })
    parts = draw(st.integers(1, 3))
    return rows, parts


TRIP_ARROW = pa.schema([
    ("VendorID", pa.int64()), ("tpep_pickup_datetime", pa.timestamp("us")),
    ("tpep_dropoff_datetime", pa.timestamp("us")), ("passenger_count", pa.float64()),
    ("trip_distance", pa.float64()), ("RatecodeID", pa.float64()), ("store_and_fwd_flag", pa.string()),
    ("PULocationID", pa.int64()), ("DOLocationID", pa.int64()), ("payment_type", pa.int64()),
    ("fare_amount", pa.float64()), ("extra", pa.float64()), ("mta_tax", pa.float64()),
    ("tip_amount", pa.float64()), ("tolls_amount", pa.float64()), ("improvement_surcharge", pa.float64()),
    ("total_amount", pa.float64()), ("congestion_surcharge", pa.float64()), ("airport_fee", pa.float64()),
])
ZONE_ARROW = pa.schema([("LocationID", pa.int64()), ("Borough", pa.string()), ("Zone", pa.string()),
                        ("service_zone", pa.string())])


def write_tables(folder: str, rows, parts: int) -> None:
    os.makedirs(f"{folder}/trips.parquet")
    for p in range(parts):
        chunk = rows[p::parts]
        table = pa.Table.from_pylist(chunk, schema=TRIP_ARROW) if chunk else TRIP_ARROW.empty_table()
        pq.write_table(table, f"{folder}/trips.parquet/part-{p}.parquet")
    zones = [dict(zip(["LocationID", "Borough", "Zone", "service_zone"], z)) for z in ZONES]
    pq.write_table(pa.Table.from_pylist(zones, schema=ZONE_ARROW), f"{folder}/zones.parquet")


CASES = [
    (jobs.max_tip_trips, reports.MAX_TIP_TRIPS_SQL, False),
    (jobs.monthly_max_toll_trips, reports.MONTHLY_MAX_TOLL_TRIPS_SQL, False),
    (jobs.period_averages_by_zone, reports.PERIOD_AVERAGES_BY_ZONE_SQL, True),
    (jobs.period_averages_by_location, reports.PERIOD_AVERAGES_BY_LOCATION_SQL, True),
    (jobs.peak_passenger_hours, reports.PEAK_PASSENGER_HOURS_SQL, True),
    (jobs.top_tip_days, reports.TOP_TIP_DAYS_SQL, True),
    (jobs.max_tip_trips_per_destination, enrichment.MAX_TIP_TRIPS_PER_DESTINATION_SQL, False),
    (jobs.trips_without_zone, enrichment.TRIPS_WITHOUT_ZONE_SQL, False),
    (jobs.trip_amount_consistency, quality.TRIP_AMOUNT_CONSISTENCY_SQL, False),
    (jobs.duplicate_trip_groups, quality.DUPLICATE_TRIP_GROUPS_SQL, False),
    (jobs.zone_pair_flows, summaries.ZONE_PAIR_FLOWS_SQL, False),
    (jobs.longest_trips_top_k, summaries.LONGEST_TRIPS_TOP_K_SQL, True),
    (jobs.day_over_day_trip_change, timeseries.DAY_OVER_DAY_TRIP_CHANGE_SQL, True),
    (jobs.longest_pickup_gap_per_zone, timeseries.LONGEST_PICKUP_GAP_PER_ZONE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=trip_rows())
def test_random_tables_match_sql(spark, tmp_path, job, sql, ordered, data):
    rows, parts = data
    folder = str(tmp_path / uuid.uuid4().hex)
    write_tables(folder, rows, parts)
    assert_matches_sql(job(spark, folder), folder, sql, ordered=ordered)


def test_columns_are_declared_order():
    assert len(TRIP_COLUMNS) == len(TRIP_ARROW.names) and TRIP_ARROW.names == TRIP_COLUMNS


# IDs of the test zones whose names are present and unique.
UNIQUE_NAMED = st.sampled_from([1, 2, 3, 4, 7, 8])


@st.composite
def known_zone_rows(draw):
    n = draw(st.integers(1, 25))
    rows = []
    for _ in range(n):
        pickup = draw(st.sampled_from(TIMES[:9]))
        rows.append({
            "VendorID": 1, "tpep_pickup_datetime": pickup,
            "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=10),
            "passenger_count": 1.0, "trip_distance": draw(st.sampled_from([0.0, 1.5, 4.25, None])),
            "RatecodeID": 1.0, "store_and_fwd_flag": "N",
            "PULocationID": draw(UNIQUE_NAMED), "DOLocationID": draw(UNIQUE_NAMED), "payment_type": 2,
            "fare_amount": 5.0, "extra": 0.0, "mta_tax": 0.5, "tip_amount": 0.0, "tolls_amount": 0.0,
            "improvement_surcharge": 0.3, "total_amount": draw(st.sampled_from([5.8, -5.8, 12.3, None])),
            "congestion_surcharge": 0.0, "airport_fee": 0.0,
        })
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=known_zone_rows())
def test_zone_and_location_periods_agree_when_names_are_unique(spark, tmp_path, rows):
    folder = str(tmp_path / uuid.uuid4().hex)
    write_tables(folder, rows, 2)
    by_zone = {r.Interval_Start.strftime("%Y-%m-%d %H:%M:%S"): (r.Average_Trip_Distance, r.Average_Total_Amount)
               for r in jobs.period_averages_by_zone(spark, folder).collect()
               if r.Interval_Start < dt.datetime(2022, 6, 30)}
    by_id = {r.Interval_Start: (r.Average_Trip_Distance, r.Average_Total_Amount)
             for r in jobs.period_averages_by_location(spark, folder).collect()
             if r.Interval_Start < "2022-06-30"}
    assert by_zone.keys() == by_id.keys()
    for key, (d1, t1) in by_zone.items():
        d2, t2 = by_id[key]
        assert (d1 is None and d2 is None) or abs(d1 - d2) < 1e-9
        assert (t1 is None and t2 is None) or abs(t1 - t2) < 1e-9
