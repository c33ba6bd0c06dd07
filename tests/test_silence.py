"""Silent-zone alerts: files land late and out of order over two runs; alerts equal those over all trips at once."""

import os

import duckdb

from fareline.streaming.silence import SILENT_ZONE_ALERTS_SQL, streaming_silent_zone_alerts
from tests.compare import assert_same_rows

#: The middle of the year lands last and withdraws or changes alerts around it.
FILES = [
    ["PULocationID % 2 = 0 AND day(at) % 5 <> 0", "PULocationID % 2 = 1 AND hour(at) < 12"],
    ["PULocationID % 2 = 0 AND day(at) % 5 = 0", "PULocationID % 2 = 1 AND hour(at) >= 12 OR PULocationID IS NULL OR at IS NULL"],
]


def test_alerts_equal_those_over_all_trips(spark, tmp_path, data_root):
    source = os.path.join(data_root, "sf0.01", "trips.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    for run, parts in enumerate(FILES):
        for i, where in enumerate(parts):
            where = where.replace("at)", "tpep_pickup_datetime)").replace("at IS", "tpep_pickup_datetime IS")
            duckdb.sql(f"COPY (FROM read_parquet('{source}') WHERE {where}) TO '{landing}/r{run}-{i}.parquet'")
        got = streaming_silent_zone_alerts(
            spark, str(landing), output=str(tmp_path / "out"), pattern="*.parquet", max_files_per_trigger=1
        )
        con = duckdb.connect()
        con.sql(f"CREATE VIEW trips AS FROM read_parquet('{landing}/*.parquet')")
        expected = con.sql(SILENT_ZONE_ALERTS_SQL).fetchall()
        assert expected
        assert_same_rows([tuple(r) for r in got.collect()], expected, tol=0)
