"""Streaming jobs: files land in two rounds; the second run restarts from the
checkpoint. Final tables must equal a batch computation over every file, so a
file counted twice or missed shows up as a wrong count."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.streaming import jobs as sjobs
from fareline.streaming.sinks import DistinctTable, HourlyCountsWithLimit, KeyedTable
from tests.compare import assert_same_rows
from tests.rows import trip, trips_df


def _land(landing: str, source: str, names_and_filters):
    con = duckdb.connect()
    for name, where in names_and_filters:
        con.sql(f"COPY (SELECT * FROM read_parquet('{source}') WHERE {where}) TO '{landing}/{name}' (FORMAT parquet)")


def _expected(landing: str, sql: str):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW trips AS SELECT * FROM read_parquet('{landing}/*.parquet')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


FIRST = [
    ("m01.parquet", "month(tpep_pickup_datetime) = 1"),
    ("m02.parquet", "month(tpep_pickup_datetime) = 2"),
    ("m03.parquet", "month(tpep_pickup_datetime) = 3 OR year(tpep_pickup_datetime) <> 2022"),
]
SECOND = [
    ("m04.parquet", "month(tpep_pickup_datetime) IN (4, 5, 6) AND year(tpep_pickup_datetime) = 2022"),
    # A later file repeating rows of an earlier one, as a re-sent meter upload.
    ("resend.parquet", "month(tpep_pickup_datetime) = 2 AND PULocationID < 100"),
]

CASES = {
    "streaming_hourly_pickups": """
        SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime), count(*)
        FROM trips WHERE PULocationID IS NOT NULL GROUP BY 1, 2""",
    "streaming_zone_revenue_totals": """
        SELECT PULocationID, count(*), sum(total_amount), sum(tip_amount) FROM trips GROUP BY 1""",
    "streaming_max_tip_per_destination": """
        SELECT DOLocationID, max(tip_amount), count(*) FROM trips
        WHERE DOLocationID IS NOT NULL GROUP BY 1 HAVING max(tip_amount) IS NOT NULL""",
    "streaming_monthly_report_refresh": """
        SELECT CAST(year(tpep_pickup_datetime) AS INTEGER), CAST(month(tpep_pickup_datetime) AS INTEGER),
               count(*), avg(trip_distance), avg(total_amount) FROM trips GROUP BY 1, 2""",
    "streaming_sliding_zone_counts": """
        WITH q AS (SELECT PULocationID, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS b
                   FROM trips WHERE PULocationID IS NOT NULL)
        SELECT PULocationID, b - INTERVAL (15 * k) MINUTE, count(*) FROM q, range(4) r(k) GROUP BY 1, 2""",
    "streaming_dedupe_trips": "SELECT DISTINCT * FROM trips",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_restart_matches_batch(spark, tmp_path, data_root, name):
    source = os.path.join(data_root, "odd", "trips.parquet")
    landing, output = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    job = getattr(sjobs, name)
    _land(str(landing), source, FIRST)
    first = job(spark, str(landing), output=str(output), pattern="*.parquet", max_files_per_trigger=1)
    assert_same_rows([tuple(r) for r in first.collect()], _expected(str(landing), CASES[name]), tol=1e-9)
    _land(str(landing), source, SECOND)
    second = job(spark, str(landing), output=str(output), pattern="*.parquet", max_files_per_trigger=1)
    assert_same_rows([tuple(r) for r in second.collect()], _expected(str(landing), CASES[name]), tol=1e-9)
    again = job(spark, str(landing), output=str(output), pattern="*.parquet", max_files_per_trigger=1)
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in second.collect()], tol=1e-12)


def test_late_rows_are_dropped_after_the_watermark(spark, tmp_path, data_root):
    source = os.path.join(data_root, "sf0.001", "trips.parquet")
    landing, output = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    _land(str(landing), source, [("a_june.parquet", "tpep_pickup_datetime >= TIMESTAMP '2022-06-01' "
                                  "AND tpep_pickup_datetime < TIMESTAMP '2022-07-01'")])
    sjobs.streaming_late_trip_drop(spark, str(landing), output=str(output), pattern="*.parquet",
                                   max_files_per_trigger=1)
    # January rows arrive after June has moved the watermark on: all dropped.
    _land(str(landing), source, [("b_january.parquet", "tpep_pickup_datetime >= TIMESTAMP '2022-01-01' "
                                  "AND tpep_pickup_datetime < TIMESTAMP '2022-02-01'")])
    rows = sjobs.streaming_late_trip_drop(spark, str(landing), output=str(output), pattern="*.parquet",
                                          max_files_per_trigger=1).collect()
    assert rows
    assert all(r.Hour_Start.month == 6 for r in rows)
    june = dict(
        duckdb.sql(
            f"SELECT date_trunc('hour', tpep_pickup_datetime), count(*) FROM read_parquet('{source}') "
            "WHERE tpep_pickup_datetime >= TIMESTAMP '2022-06-01' AND tpep_pickup_datetime < TIMESTAMP '2022-07-01' "
            "GROUP BY 1"
        ).fetchall()
    )
    for r in rows:
        assert r.Trips == june[r.Hour_Start]


def test_continuous_query_keeps_table_current(spark, tmp_path, data_root):
    source = os.path.join(data_root, "sf0.001", "trips.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(str(landing), source, FIRST)
    table_path, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    query = sjobs.start_zone_revenue_totals(spark, str(landing), table_path, checkpoint,
                                            trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        _land(str(landing), source, SECOND)
        query.processAllAvailable()
    finally:
        query.stop()
    table = sjobs.table_at(sjobs.ZONE_REVENUE_TOTALS, table_path).read(spark)
    assert_same_rows([tuple(r) for r in table.collect()],
                     _expected(str(landing), CASES["streaming_zone_revenue_totals"]), tol=1e-9)


def test_snapshots_keep_reads_equal(spark, tmp_path, data_root):
    source = os.path.join(data_root, "odd", "trips.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(str(landing), source, FIRST + SECOND)
    plain = sjobs.table_at(sjobs.ZONE_REVENUE_TOTALS, str(tmp_path / "plain"), snapshot_every=0)
    snapped = sjobs.table_at(sjobs.ZONE_REVENUE_TOTALS, str(tmp_path / "snapped"), snapshot_every=2)
    for table, name in [(plain, "p"), (snapped, "s")]:
        q = sjobs._start_keyed(spark, sjobs.zone_revenue_totals_plan, table, str(landing),
                               str(tmp_path / f"ck_{name}"), "*.parquet", 1, None)
        q.awaitTermination()
    assert os.path.isdir(snapped.snapshots)
    assert isinstance(snapped, KeyedTable)
    expected = _expected(str(landing), CASES["streaming_zone_revenue_totals"])
    assert_same_rows([tuple(r) for r in snapped.read(spark).collect()], expected, tol=1e-9)
    assert_same_rows([tuple(r) for r in plain.read(spark).collect()], expected, tol=1e-9)
    for upto in range(5):
        assert_same_rows([tuple(r) for r in snapped.read(spark, upto=upto).collect()],
                         [tuple(r) for r in plain.read(spark, upto=upto).collect()], tol=1e-9)


def test_one_future_row_closes_no_hours(spark, tmp_path, data_root):
    source = os.path.join(data_root, "sf0.001", "trips.parquet")
    landing, output = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    _land(str(landing), source, [(f"m{m}.parquet", f"month(tpep_pickup_datetime) = {m} "
                                  "AND year(tpep_pickup_datetime) = 2022") for m in range(2, 7)])
    duckdb.sql(
        f"COPY (SELECT * FROM read_parquet('{source}') WHERE month(tpep_pickup_datetime) = 1 UNION ALL "
        f"(SELECT * REPLACE (TIMESTAMP '2023-01-01 05:00:00' AS tpep_pickup_datetime) FROM read_parquet('{source}') "
        f"LIMIT 1)) TO '{landing}/m1.parquet' (FORMAT parquet)")
    counted = sjobs.streaming_late_trip_drop(spark, str(landing), output=str(output), pattern="*.parquet",
                                             max_files_per_trigger=1)
    table = HourlyCountsWithLimit(f"{output}/table", 2)
    landed = _expected(str(landing), "SELECT count(*) FROM trips")[0][0]
    total = sum(r.Trips for r in counted.collect())
    late = table.read_late(spark).count()
    assert total + late == landed
    assert any(r.Hour_Start.year == 2023 for r in counted.collect())


def test_half_written_snapshot_and_replayed_batch_lose_no_key(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "table"), ["k"], T.StructType.fromDDL("k bigint, v bigint"), snapshot_every=2)
    batch = lambda low, high: spark.range(low, high).select(F.col("id").alias("k"), F.lit(high).cast("long").alias("v"))
    table.write_batch(batch(0, 100), 0)
    # Made-up remains of a snapshot that a stop cut short: 10 of 150 keys and no success mark.
    partial = f"{table.snapshots}/snapshot_id=1"
    batch(0, 10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(partial)
    assert not os.path.exists(f"{partial}/_SUCCESS")
    assert table.read(spark).count() == 100
    table.write_batch(batch(50, 150), 1)
    table.write_batch(batch(50, 150), 1)
    assert os.path.exists(f"{partial}/_SUCCESS")
    assert {r.k: r.v for r in table.read(spark).collect()} == {k: 100 if k < 50 else 150 for k in range(150)}


def test_dedupe_treats_signed_zeros_as_equal_and_replays_safely(spark, tmp_path):
    table = DistinctTable(str(tmp_path / "table"))
    first = trips_df(spark, [trip(extra=0.0), trip(extra=-0.0), trip(passenger_count=None)] + [trip()] * 50)
    table.write_batch(first, 0)
    assert table.read(spark).count() == 2
    second = trips_df(spark, [trip(extra=-0.0), trip(passenger_count=None), trip(pickup="2022-05-01 00:00:00")])
    for _ in range(2):
        table.write_batch(second, 1)
        assert table.read(spark).count() == 3


def test_default_folder_resumes(spark, tmp_path, data_root):
    source = os.path.join(data_root, "sf0.001", "trips.parquet")
    _land(str(tmp_path), source, [("trips.parquet", "true")])
    first = sjobs.streaming_late_trip_drop(spark, str(tmp_path)).collect()
    again = sjobs.streaming_late_trip_drop(spark, str(tmp_path)).collect()
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in first])
    assert sum(r.Trips for r in again) == _expected(str(tmp_path), "SELECT count(*) FROM trips")[0][0]
