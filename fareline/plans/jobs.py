"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir/<name>.parquet`` by declared schema and returns the report's lazy
DataFrame. Keyword arguments override the report's defaults.

The six study reports also write their rows as headed CSV, replacing the folder.
Jobs that land tables (staging, validation, deduplication, the full report
run) write below ``output`` when given, else into a fixed folder under the
session's ``spark.checkpoint.dir``, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.time import as_datetime
from fareline.operators.lookups import lookup_both_roles
from fareline.plans import defaults as D
from fareline.plans import (
    enrichment,
    fleet,
    graphs,
    models,
    publishing,
    quality,
    reports,
    revisions,
    rides,
    shared,
    shifts,
    sketches,
    summaries,
    timeseries,
)
from fareline.session import checkpoint_root, job_dir
from fareline.sources import staging
from fareline.sources.schema import TRIP_COLUMNS, TRIP_SCHEMA
from fareline.sources.sinks import write_report, write_table
from fareline.sources.tables import Tables, read_trip_files, read_zones

# ---------------------------------------------------------------- the six reports


def trips_with_zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.with_zone_names(t.trips, t.zones)


STUDY_REPORTS = [
    "max_tip_trips",
    "monthly_max_toll_trips",
    "period_averages_by_zone",
    "period_averages_by_location",
    "peak_passenger_hours",
    "top_tip_days",
]


def _report_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the CSV of a report goes unless the caller names a folder."""
    return f"{job_dir(spark, 'reports', tables_dir)}/{name}"


def max_tip_trips(spark: SparkSession, tables_dir: str, output: str | None = None, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = reports.max_tip_trips(t.trips, t.zones, **params)
    return write_report(report, output or _report_folder(spark, tables_dir, "max_tip_trips"))


def monthly_max_toll_trips(spark: SparkSession, tables_dir: str, output: str | None = None, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = reports.monthly_max_toll_trips(t.trips, t.zones, **params)
    return write_report(report, output or _report_folder(spark, tables_dir, "monthly_max_toll_trips"))


def period_averages_by_zone(spark: SparkSession, tables_dir: str, output: str | None = None, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = reports.period_averages_by_zone(t.trips, t.zones, **params)
    return write_report(report, output or _report_folder(spark, tables_dir, "period_averages_by_zone"))


def period_averages_by_location(spark: SparkSession, tables_dir: str, output: str | None = None, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = reports.period_averages_by_location(t.trips, **params)
    return write_report(report, output or _report_folder(spark, tables_dir, "period_averages_by_location"))


def peak_passenger_hours(spark: SparkSession, tables_dir: str, output: str | None = None, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = reports.peak_passenger_hours(t.trips, **params)
    return write_report(report, output or _report_folder(spark, tables_dir, "peak_passenger_hours"))


def top_tip_days(spark: SparkSession, tables_dir: str, output: str | None = None, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = reports.top_tip_days(t.trips, **params)
    return write_report(report, output or _report_folder(spark, tables_dir, "top_tip_days"))


def write_all_reports(
    trips: DataFrame,
    zones: DataFrame,
    output: str,
    overrides: dict[str, dict] | None = None,
) -> dict[str, str]:
    """Write the six reports as CSV folders below ``output``.

    ``overrides`` maps a report name to keyword arguments replacing its
    defaults (study period, destination, boundaries, k). When every period
    bound falls on a midnight, the two period averages, the peak hours and the
    tip days are derived from one shared pre-aggregate of trips
    (``shared.trip_cube``, checkpointed once), so trips are scanned three
    times for six reports; otherwise each report scans trips itself, pruned
    to its own columns and range. Returns report name -> folder.
    """
    o = overrides or {}
    year = {"start": D.YEAR_START, "end": D.YEAR_END}
    zone = {**year, "days": D.PERIOD_DAYS, **o.get("period_averages_by_zone", {})}
    location = {"boundaries": D.PERIOD_BOUNDARIES, **o.get("period_averages_by_location", {})}
    peak = {**year, **o.get("peak_passenger_hours", {})}
    tips = {**year, **o.get("top_tip_days", {})}
    bounds = [zone["start"], zone["end"], *location["boundaries"]]
    bounds += [peak["start"], peak["end"], tips["start"], tips["end"]]
    plans = {
        "max_tip_trips": reports.max_tip_trips(trips, zones, **o.get("max_tip_trips", {})),
        "monthly_max_toll_trips": reports.monthly_max_toll_trips(
            trips, zones, **o.get("monthly_max_toll_trips", {})
        ),
    }
    if isinstance(zone["days"], int) and shared.cube_applies(bounds):
        moments = [as_datetime(b) for b in bounds]
        checkpoint_root(trips.sparkSession)
        cube = shared.trip_cube(trips, min(moments), max(moments)).checkpoint()
        plans["period_averages_by_zone"] = shared.period_averages_by_zone(cube, zones, **zone)
        plans["period_averages_by_location"] = shared.period_averages_by_location(cube, **location)
        plans["peak_passenger_hours"] = shared.peak_passenger_hours(cube, **peak)
        plans["top_tip_days"] = shared.top_tip_days(cube, **tips)
    else:
        plans["period_averages_by_zone"] = reports.period_averages_by_zone(trips, zones, **zone)
        plans["period_averages_by_location"] = reports.period_averages_by_location(trips, **location)
        plans["peak_passenger_hours"] = reports.peak_passenger_hours(trips, **peak)
        plans["top_tip_days"] = reports.top_tip_days(trips, **tips)
    folders = {}
    for name in STUDY_REPORTS:
        folders[name] = f"{output}/{name}"
        write_report(plans[name], folders[name])
    return folders


def run_all_reports(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load trips and zones once, write all six report folders, and return one row
    per report with its folder and the row count read back from it."""
    output = output or job_dir(spark, "reports", tables_dir)
    t = Tables(spark, tables_dir)
    folders = write_all_reports(t.trips, t.zones, output)
    counts = [
        spark.read.option("header", True)
        .csv(path)
        .agg(F.count("*").alias("Rows"))
        .select(F.lit(name).alias("Report"), F.lit(path).alias("Folder"), "Rows")
        for name, path in folders.items()
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


# ---------------------------------------------------------------- staging and validation


def stage_trip_inputs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or job_dir(spark, "landed", tables_dir)
    t = Tables(spark, tables_dir)
    return staging.stage_inputs(spark, t.path("trips"), t.zones_path(), target)


CHECKED_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields + [T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())]
)


def validate_trips(spark: SparkSession, tables_dir: str, output: str | None = None, **params) -> DataFrame:
    """Write clean trips to ``output/outcome=valid`` and rejected ones, with their
    reason, to ``output/outcome=quarantine`` in one pass; return every row read
    back with its reason (null when clean). A RuntimeError tells when the rows
    written are not as many as those read."""
    output = output or job_dir(spark, "validated", tables_dir)
    t = Tables(spark, tables_dir)
    seen = Observation("validated trips")
    checked = enrichment.classify_trips(t.trips.observe(seen, F.count("*").alias("read")), t.zones, **params)
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    write_table(checked.withColumn("outcome", outcome), output, partition_by=["outcome"])
    written = spark.read.schema(CHECKED_SCHEMA).parquet(output)
    if written.count() != seen.get["read"]:
        raise RuntimeError(f"{seen.get['read']} trips were read, but {written.count()} written to {output}")
    return written.select(*TRIP_COLUMNS, "reason")


def publish_clean_trips(spark: SparkSession, tables_dir: str, output: str | None = None, **params) -> DataFrame:
    """Publish clean trips and quarantine the rest below ``output``, replacing the last
    run's tables; return the monthly account of every row."""
    t = Tables(spark, tables_dir)
    output = output or job_dir(spark, "published", tables_dir)
    return publishing.publish_clean_trips(t.trips, t.zones, output, **params)


def load_raw_trip_files(spark: SparkSession, trips_folder: str, zones_csv: str) -> DataFrame:
    """Monthly trip files whose number types differ, as one typed table with the names
    of both zones from the published CSV lookup. No trip is dropped: the names are
    null where an ID is null, unknown or has no name."""
    trips, zones = read_trip_files(spark, trips_folder), read_zones(spark, zones_csv)
    roles = [("PULocationID", "Zone", "Start"), ("DOLocationID", "Zone", "Destination")]
    return lookup_both_roles(trips, zones, "LocationID", roles, how="left")


def merge_ride_feeds(spark: SparkSession, tables_dir: str, output: str | None = None, **params) -> DataFrame:
    """Write metered trips and app rides as one table, replacing earlier output; return
    the app's share of rides per month and pickup zone."""
    output = output or job_dir(spark, "merged-rides", tables_dir)
    t = Tables(spark, tables_dir)
    merged = rides.merge_ride_feeds(t.trips, t.app_rides, **params)
    write_table(merged, output)
    return rides.app_share_by_zone(spark.read.schema(merged.schema).parquet(output))


def monthly_revenue_revisions(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publish a version of each month's app revenue for every file not published yet;
    return all versions."""
    output = output or job_dir(spark, "revenue-revisions", tables_dir)
    return revisions.publish_revisions(spark, Tables(spark, tables_dir).app_rides, output)


def app_ride_price_check(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rides.app_ride_price_check(t.app_rides, t.trips, **params)


def zone_travel_times(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return rides.zone_travel_times(Tables(spark, tables_dir).app_rides, **params)


def zone_demand_shifts(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return shifts.zone_demand_shifts(Tables(spark, tables_dir).trips, **params)


def trips_without_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrichment.trips_without_zone(t.trips, t.zones)


def max_tip_trips_per_destination(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrichment.max_tip_trips_per_destination(t.trips, t.zones, **params)


# ---------------------------------------------------------------- quality


def dedupe_trips(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the deduplicated trips table, replacing earlier output, and read it back."""
    output = output or job_dir(spark, "deduplicated", tables_dir)
    write_table(quality.dedupe_trips(Tables(spark, tables_dir).trips), output)
    return spark.read.schema(TRIP_SCHEMA).parquet(output)


def duplicate_trip_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_trip_groups(Tables(spark, tables_dir).trips)


def trip_amount_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_amount_consistency(Tables(spark, tables_dir).trips)


def fare_per_mile_outliers(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return quality.fare_per_mile_outliers(Tables(spark, tables_dir).trips, **params)


def zone_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.zone_name_collisions(Tables(spark, tables_dir).zones)


def stray_period_trips(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return quality.stray_period_trips(Tables(spark, tables_dir).trips, **params)


def null_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_field_profile(Tables(spark, tables_dir).trips)


# ---------------------------------------------------------------- summaries


def zone_pair_flows(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.zone_pair_flows(Tables(spark, tables_dir).trips, **params)


def monthly_revenue_by_borough(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.monthly_revenue_by_borough(t.trips, t.zones, **params)


def revenue_rollup_by_borough_zone(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.revenue_rollup_by_borough_zone(t.trips, t.zones, **params)


def daily_trip_counts(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.daily_trip_counts(Tables(spark, tables_dir).trips, **params)


def average_speed_by_hour(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.average_speed_by_hour(Tables(spark, tables_dir).trips, **params)


def tip_rate_by_payment_type(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.tip_rate_by_payment_type(t.trips, t.payment_types, **params)


def fare_by_rate_code(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.fare_by_rate_code(t.trips, t.rate_codes, **params)


def airport_trip_summary(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.airport_trip_summary(t.trips, t.zones, **params)


def trip_duration_by_zone(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.trip_duration_by_zone(Tables(spark, tables_dir).trips, **params)


def vendor_monthly_summary(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.vendor_monthly_summary(Tables(spark, tables_dir).trips, **params)


def weekday_hour_passenger_grid(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.weekday_hour_passenger_grid(Tables(spark, tables_dir).trips, **params)


def daily_tip_percentage(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.daily_tip_percentage(Tables(spark, tables_dir).trips, **params)


def tumbling_window_means(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.tumbling_window_means(Tables(spark, tables_dir).trips, **params)


def passenger_count_distribution(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.passenger_count_distribution(Tables(spark, tables_dir).trips, **params)


def trip_distance_histogram(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.trip_distance_histogram(Tables(spark, tables_dir).trips, **params)


def refund_summary_by_month(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.refund_summary_by_month(t.trips, t.payment_types, **params)


def period_averages_by_borough(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.period_averages_by_borough(t.trips, t.zones, **params)


def busiest_pickup_zones_by_month(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.busiest_pickup_zones_by_month(t.trips, t.zones, **params)


def top_destinations_per_zone(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.top_destinations_per_zone(Tables(spark, tables_dir).trips, **params)


def zone_peak_hours(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.zone_peak_hours(Tables(spark, tables_dir).trips, **params)


def hourly_zone_pickups(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.hourly_zone_pickups(Tables(spark, tables_dir).trips, **params)


def zone_share_of_borough(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.zone_share_of_borough(t.trips, t.zones, **params)


def weekday_hour_trip_pivot(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.weekday_hour_trip_pivot(Tables(spark, tables_dir).trips, **params)


def longest_trips_top_k(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return summaries.longest_trips_top_k(Tables(spark, tables_dir).trips, **params)


# ---------------------------------------------------------------- time series


def running_daily_revenue(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return timeseries.running_daily_revenue(Tables(spark, tables_dir).trips, **params)


def day_over_day_trip_change(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return timeseries.day_over_day_trip_change(Tables(spark, tables_dir).trips, **params)


def month_over_month_zone_growth(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return timeseries.month_over_month_zone_growth(Tables(spark, tables_dir).trips, **params)


def sliding_window_trip_counts(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return timeseries.sliding_window_trip_counts(Tables(spark, tables_dir).trips, **params)


def weekly_zone_rankings(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return timeseries.weekly_zone_rankings(Tables(spark, tables_dir).trips, **params)


def rolling_7day_average_trips(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return timeseries.rolling_7day_average_trips(Tables(spark, tables_dir).trips, **params)


def longest_pickup_gap_per_zone(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return timeseries.longest_pickup_gap_per_zone(Tables(spark, tables_dir).trips, **params)


# ---------------------------------------------------------------- sketches and fits


def approx_fare_percentiles_by_zone(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return sketches.approx_fare_percentiles_by_zone(Tables(spark, tables_dir).trips, **params)


def approx_distinct_zone_pairs_by_day(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return sketches.approx_distinct_zone_pairs_by_day(Tables(spark, tables_dir).trips, **params)


def approx_distinct_destinations_per_zone(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return sketches.approx_distinct_destinations_per_zone(Tables(spark, tables_dir).trips, **params)


def approx_median_duration_by_hour(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return sketches.approx_median_duration_by_hour(Tables(spark, tables_dir).trips, **params)


def approx_top_pickup_zones(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return sketches.approx_top_pickup_zones(Tables(spark, tables_dir).trips, **params)


def sample_trips_by_month(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return sketches.sample_trips_by_month(Tables(spark, tables_dir).trips, **params)


def fare_distance_fit(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return sketches.fare_distance_fit(Tables(spark, tables_dir).trips, **params)


# ---------------------------------------------------------------- trip graph


def zone_connected_groups(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return graphs.zone_connected_groups(Tables(spark, tables_dir).trips, **params)


def zone_flow_pagerank(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return graphs.zone_flow_pagerank(Tables(spark, tables_dir).trips, **params)


def zone_reachability_hops(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return graphs.zone_reachability_hops(Tables(spark, tables_dir).trips, **params)


def zone_communities(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return graphs.zone_communities(Tables(spark, tables_dir).trips, **params)


# ---------------------------------------------------------------- models


def tip_given_classifier(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.tip_given_classifier(t.app_rides, t.zones, **params)


def fare_prediction_model(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.fare_prediction_model(t.app_rides, t.zones, **params)


def trip_duration_model(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.trip_duration_model(t.app_rides, t.zones, **params)


def demand_profile_clusters(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return models.demand_profile_clusters(Tables(spark, tables_dir).trips, **params)


def zone_hour_demand_forecast(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return models.zone_hour_demand_forecast(Tables(spark, tables_dir).trips, **params)


def borough_pair_flows(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.borough_pair_flows(t.trips, t.zones, **params)


def demand_forecast_backtest(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return models.demand_forecast_backtest(Tables(spark, tables_dir).trips, **params)


# ---------------------------------------------------------------- fleet


def hourly_zone_car_balance(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return fleet.hourly_zone_car_balance(Tables(spark, tables_dir).trips, **params)


def peak_trips_under_way(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return fleet.peak_trips_under_way(Tables(spark, tables_dir).trips, **params)


def shared_ride_potential(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return fleet.shared_ride_potential(Tables(spark, tables_dir).trips, **params)
