"""Publishing clean trips: the monthly account, the tables behind it, reruns and failures."""

import pytest
from pyspark.sql import functions as F

from fareline.plans import jobs, publishing
from fareline.sources.schema import TRIP_COLUMNS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import trip, trips_df, zones_df


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_account_matches_sql_and_a_rerun_replaces_the_tables(spark, request, tmp_path, folder):
    tables, output = request.getfixturevalue(folder), str(tmp_path / "clean")
    for _ in range(2):
        account = jobs.publish_clean_trips(spark, tables, output=output)
        assert_matches_sql(account, tables, publishing.PUBLISH_CLEAN_TRIPS_SQL)
        parts = ["Repeats", "Out_Of_Period", "Dropoff_Before_Pickup", "Unknown_Zone", "Published"]
        assert account.where(F.col("Landed") != sum(F.col(c) for c in parts)).isEmpty()
        total = account.agg(F.sum("Published").alias("p"), F.sum(sum(F.col(c) for c in parts[1:4])).alias("r")).first()
        assert publishing.read_published(spark, output).count() == total.p
        assert publishing.read_quarantine(spark, output).count() == total.r


def test_rows_keep_their_values_and_first_reason(spark, tmp_path):
    rows = [
        trip(), trip(), trip(PULocationID=9),
        trip(pickup="2021-12-31 23:59:59", DOLocationID=999),
        trip(pickup="2022-03-01 10:00:00", dropoff="2022-03-01 09:00:00", DOLocationID=999),
        trip(DOLocationID=999), trip(PULocationID=None),
    ]
    output = str(tmp_path / "clean")
    account = publishing.publish_clean_trips(trips_df(spark, rows), zones_df(spark), output)
    assert_same_rows([tuple(r) for r in account.collect()],
                     [("2021-12", 1, 0, 1, 0, 0, 0), ("2022-03", 6, 1, 0, 1, 2, 2)])
    published = [tuple(r) for r in publishing.read_published(spark, output).collect()]
    assert_same_rows(published, [trip() + ("Alder Row", "Harbor Flats"), trip(PULocationID=9) + (None, "Harbor Flats")])
    reasons = publishing.read_quarantine(spark, output)
    assert reasons.columns == TRIP_COLUMNS + ["reason"]
    assert sorted(r.reason for r in reasons.collect()) == [
        "dropoff_before_pickup", "out_of_period", "unknown_zone", "unknown_zone"]


def test_empty_trips_publish_nothing(spark, tmp_path):
    account = publishing.publish_clean_trips(trips_df(spark, []), zones_df(spark), str(tmp_path / "clean"))
    assert account.collect() == []


def test_trip_files_of_several_layouts_are_read_together(spark, tmp_path):
    day = trips_df(spark, [trip(), trip()])
    day.write.parquet(str(tmp_path / "raw/a"))
    shuffled = day.select(*reversed(TRIP_COLUMNS)).withColumns(
        {"PULocationID": F.col("PULocationID").cast("double"), "passenger_count": F.lit(1).cast("bigint")})
    shuffled.write.parquet(str(tmp_path / "raw/b"))
    zones_df(spark).write.option("header", True).csv(str(tmp_path / "zones.csv"))
    loaded = jobs.load_raw_trip_files(spark, str(tmp_path / "raw"), str(tmp_path / "zones.csv"))
    assert_same_rows([tuple(r) for r in loaded.collect()], [trip() + ("Alder Row", "Harbor Flats")] * 4)
    day.drop("DOLocationID", "PULocationID").write.parquet(str(tmp_path / "raw/c"))
    with pytest.raises(ValueError, match="PULocationID, DOLocationID"):
        jobs.load_raw_trip_files(spark, str(tmp_path / "raw"), str(tmp_path / "zones.csv"))
