"""Reports derived from the shared pre-aggregate equal the same reports computed
straight from trips, and the full report run writes the same rows either way."""

import datetime as dt
import os
import uuid

import pytest
from hypothesis import HealthCheck, given, settings

from fareline.plans import jobs, reports, shared
from fareline.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.test_properties import trip_rows, write_tables


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return text


def _csv_rows(spark, folder):
    rows = spark.read.option("header", True).csv(folder).collect()
    return sorted((tuple(_number(v) for v in r) for r in rows), key=str)


def _compare_all(spark, folder):
    t = Tables(spark, folder)
    trips, zones = t.trips, t.zones
    cube = shared.trip_cube(trips, "2022-01-01", "2023-01-01")
    pairs = [
        (shared.period_averages_by_zone(cube, zones), reports.period_averages_by_zone(trips, zones)),
        (shared.period_averages_by_location(cube), reports.period_averages_by_location(trips)),
        (shared.peak_passenger_hours(cube), reports.peak_passenger_hours(trips)),
        (shared.top_tip_days(cube), reports.top_tip_days(trips)),
        (shared.period_averages_by_zone(cube, zones, start="2022-02-03", end="2022-05-01", days=7),
         reports.period_averages_by_zone(trips, zones, start="2022-02-03", end="2022-05-01", days=7)),
    ]
    for from_cube, direct in pairs:
        assert from_cube.columns == direct.columns
        assert from_cube.schema == direct.schema
        assert_same_rows(_rows(from_cube), _rows(direct), ordered=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cube_reports_equal_direct_reports(spark, data_root, folder):
    _compare_all(spark, f"{data_root}/{folder}")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=trip_rows())
def test_cube_reports_on_random_tables(spark, tmp_path, data):
    rows, parts = data
    folder = str(tmp_path / uuid.uuid4().hex)
    write_tables(folder, rows, parts)
    _compare_all(spark, folder)


def test_midnight_rule():
    assert shared.cube_applies(["2022-01-01", dt.datetime(2022, 6, 30)])
    assert not shared.cube_applies(["2022-01-01", "2022-03-01 06:00:00"])


def test_run_writes_same_rows_with_and_without_cube(spark, tmp_path, sf_small):
    t = Tables(spark, sf_small)
    with_cube = jobs.write_all_reports(t.trips, t.zones, str(tmp_path / "a"))
    late_start = {"start": "2022-01-01 00:30:00", "end": "2023-01-01"}
    without = jobs.write_all_reports(t.trips, t.zones, str(tmp_path / "b"),
                                     overrides={"peak_passenger_hours": late_start})
    for name in with_cube:
        if name == "peak_passenger_hours":
            continue
        assert_same_rows(_csv_rows(spark, with_cube[name]), _csv_rows(spark, without[name]), ordered=True)
    assert os.path.isdir(without["peak_passenger_hours"])


def test_derived_reports_read_the_checkpointed_cube_not_trips(spark, sf_small):
    t = Tables(spark, sf_small)
    cube = shared.trip_cube(t.trips, "2022-01-01", "2023-01-01").checkpoint()
    for df in [shared.period_averages_by_location(cube), shared.peak_passenger_hours(cube),
               shared.top_tip_days(cube), shared.period_averages_by_zone(cube, t.zones)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "trips.parquet" not in plan
