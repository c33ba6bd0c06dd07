"""Round trips through the writers and the landing jobs."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareline.plans import jobs
from fareline.sources.schema import TRIP_COLUMNS
from fareline.sources.sinks import write_report
from fareline.sources.staging import read_landed_trips
from fareline.sources.tables import Tables, read_trips, read_zones
from tests.compare import assert_same_rows, duckdb_rows
from tests.rows import zones_df


def test_csv_report_round_trip_and_replace(spark, tmp_path):
    rows = [(1, "Core", "NA", None), (2, "Core", "Pier 4, North / South", "Core Zone"), (3, None, "Lark Meadow ", None)]
    path = str(tmp_path / "report")
    write_report(zones_df(spark, rows[:1]), path)
    write_report(zones_df(spark, rows), path)
    back = read_zones(spark, os.path.join(path, "*.csv"))
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(rows)


def test_staging_keeps_every_row_and_reruns_cleanly(spark, tmp_path, odd_dir):
    target = str(tmp_path / "landed")
    jobs.stage_trip_inputs(spark, odd_dir, target=target)
    landed = jobs.stage_trip_inputs(spark, odd_dir, target=target)
    source = Counter(duckdb_rows(odd_dir, "SELECT * FROM trips"))
    got = [tuple(r) for r in landed.collect()]
    assert Counter(r[:19] for r in got) == source
    for r in got:
        assert r[19] == (None if r[1] is None else r[1].strftime("%Y-%m"))
    assert landed.columns == TRIP_COLUMNS + ["pickup_month"]
    zones = spark.read.parquet(f"{target}/zones.parquet").collect()
    assert Counter(tuple(r) for r in zones) == Counter(duckdb_rows(odd_dir, "SELECT * FROM zones"))


def test_landed_table_prunes_months(spark, tmp_path, sf_tiny):
    target = str(tmp_path / "landed")
    jobs.stage_trip_inputs(spark, sf_tiny, target=target)
    march = read_landed_trips(spark, f"{target}/trips.parquet").where("pickup_month = '2022-03'")
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in plan
    assert march.count() == duckdb_rows(
        sf_tiny, "SELECT count(*) FROM trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2022-03'"
    )[0][0]


def test_validation_splits_every_row(spark, tmp_path, odd_dir):
    out = str(tmp_path / "checked")
    checked = jobs.validate_trips(spark, odd_dir, output=out)
    total = duckdb_rows(odd_dir, "SELECT count(*) FROM trips")[0][0]
    valid = spark.read.parquet(f"{out}/outcome=valid").count()
    quarantined = spark.read.parquet(f"{out}/outcome=quarantine")
    assert valid + quarantined.count() == total == checked.count()
    assert quarantined.where("reason IS NULL").count() == 0


def test_dedupe_is_idempotent(spark, tmp_path, odd_dir):
    once = jobs.dedupe_trips(spark, odd_dir, output=str(tmp_path / "once"))
    folder = tmp_path / "again_in"
    folder.mkdir()
    once.write.parquet(str(folder / "trips.parquet"))
    twice = jobs.dedupe_trips(spark, str(folder), output=str(tmp_path / "twice"))
    assert Counter(tuple(r) for r in twice.collect()) == Counter(tuple(r) for r in once.collect())
    surplus = sum(r.Copies - 1 for r in jobs.duplicate_trip_groups(spark, odd_dir).collect())
    assert once.count() == duckdb_rows(odd_dir, "SELECT count(*) FROM trips")[0][0] - surplus


def test_run_all_reports_writes_six_folders(spark, tmp_path, sf_tiny):
    out = str(tmp_path / "reports")
    summary = {r.Report: r.Rows for r in jobs.run_all_reports(spark, sf_tiny, output=out).collect()}
    assert set(summary) == {"max_tip_trips", "monthly_max_toll_trips", "period_averages_by_zone",
                            "period_averages_by_location", "peak_passenger_hours", "top_tip_days"}
    assert summary["peak_passenger_hours"] == 7
    assert summary["top_tip_days"] == 6
    header = open([os.path.join(out, "top_tip_days", f) for f in sorted(os.listdir(os.path.join(out, "top_tip_days")))
                   if f.endswith(".csv")][0]).readline().strip()
    assert header == "Month,Top1,Top2,Top3,Top4,Top5"


def test_reports_on_landed_trips_prune_months_and_agree(spark, tmp_path, sf_tiny):
    from fareline.plans import reports
    from fareline.sources.tables import Tables

    target = str(tmp_path / "landed")
    jobs.stage_trip_inputs(spark, sf_tiny, target=target)
    landed = read_landed_trips(spark, f"{target}/trips.parquet")
    raw = Tables(spark, sf_tiny)
    zones = raw.zones
    on_landed = reports.max_tip_trips(landed, zones)
    plan = on_landed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in plan and "2022-03" in plan
    assert on_landed.columns == reports.max_tip_trips(raw.trips, zones).columns
    assert Counter(tuple(r) for r in on_landed.collect()) == Counter(
        tuple(r) for r in reports.max_tip_trips(raw.trips, zones).collect()
    )
    a = [tuple(r) for r in reports.peak_passenger_hours(landed).collect()]
    b = [tuple(r) for r in reports.peak_passenger_hours(raw.trips).collect()]
    assert a == b


def test_landed_folder_is_a_tables_folder(spark, tmp_path, sf_tiny):
    target = str(tmp_path / "landed")
    jobs.stage_trip_inputs(spark, sf_tiny, target=target)
    for job in (jobs.max_tip_trips, jobs.longest_trips_top_k, jobs.trips_with_zone_names, jobs.daily_trip_counts):
        landed = job(spark, target)
        raw = job(spark, sf_tiny)
        assert landed.columns == raw.columns
        assert_same_rows([tuple(r) for r in landed.collect()], [tuple(r) for r in raw.collect()])


@pytest.mark.parametrize("job", [
    jobs.max_tip_trips, jobs.monthly_max_toll_trips, jobs.period_averages_by_zone, jobs.period_averages_by_location,
    jobs.peak_passenger_hours, jobs.top_tip_days], ids=lambda job: job.__name__)
def test_each_report_writes_its_rows_as_csv_and_a_rerun_replaces_them(spark, sf_tiny, tmp_path, job):
    out = str(tmp_path / "report")
    for _ in range(2):
        rows = job(spark, sf_tiny, output=out)
        written = spark.read.schema(rows.schema).option("header", True).option("enforceSchema", False).option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
        assert rows.count() > 0
        assert_same_rows([tuple(r) for r in written.collect()], [tuple(r) for r in rows.collect()])


def test_a_folder_of_files_with_different_number_types_is_one_table(spark, tmp_path, sf_tiny):
    """Months that store codes as doubles or short integers read, report and stage like one table."""
    whole = Tables(spark, sf_tiny).trips
    folder = str(tmp_path / "raw")
    months = [whole.where(f"month(tpep_pickup_datetime) % 3 = {k}") for k in range(3)]
    months[1] = months[1].withColumns({c: F.col(c).cast("double") for c in ("VendorID", "PULocationID", "payment_type")})
    months[2] = months[2].withColumns({c: F.col(c).cast("int") for c in ("VendorID", "DOLocationID")}).drop("airport_fee")
    for k, month in enumerate(months):
        month.coalesce(1).write.parquet(f"{folder}/trips.parquet/month={k}")
    Tables(spark, sf_tiny).zones.write.parquet(f"{folder}/zones.parquet")

    lost = F.when(F.month("tpep_pickup_datetime") % 3 != 2, F.col("airport_fee"))
    expected = whole.withColumn("airport_fee", lost)
    mixed = read_trips(spark, f"{folder}/trips.parquet")
    assert mixed.schema == expected.schema
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, expected.collect()))
    march = mixed.where("tpep_pickup_datetime >= timestamp_ntz'2022-03-01'")
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual") == 3

    landed = jobs.stage_trip_inputs(spark, folder, target=str(tmp_path / "landed"))
    assert Counter(r[:19] for r in landed.collect()) == Counter(map(tuple, expected.collect()))
    report = jobs.period_averages_by_zone(spark, folder, output=str(tmp_path / "report"))
    same = jobs.period_averages_by_zone(spark, sf_tiny, output=str(tmp_path / "same"))
    assert_same_rows([tuple(r) for r in report.collect()], [tuple(r) for r in same.collect()])
