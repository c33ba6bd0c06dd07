"""Streaming trip reports.

Each report has a ``start_*`` function that starts the streaming query
(landing folder in, result table and checkpoint folders out) and returns the
``StreamingQuery``, and a job of ``(spark, landing_dir)`` that processes every
file available now, stops, and returns the result table read back.

* ``hourly_pickups``            -- pickups per zone and clock hour.
* ``zone_revenue_totals``       -- running trips and money per pickup zone.
* ``max_tip_per_destination``   -- highest tip so far per drop-off zone.
* ``monthly_report_refresh``    -- monthly trips and means, late rows to their own month.
* ``sliding_zone_counts``       -- per-zone pickups in hour windows sliding by 15 minutes.
* ``dedupe``                    -- pass on each distinct record once, across files.
* ``late_trip_drop``            -- hourly pickups with a lateness limit; late rows kept apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.time import hour_start
from fareline.session import job_dir
from fareline.streaming.sinks import DistinctTable, HourlyCountsWithLimit, KeyedTable
from fareline.streaming.sources import prefer_rocksdb_state, trip_stream

PICKUP = "tpep_pickup_datetime"
TRIPS_PATTERN = "trips*.parquet"

HOURLY_PICKUPS = KeyedTable(
    "", ["PULocationID", "Hour_Start"],
    T.StructType([T.StructField("PULocationID", T.LongType()), T.StructField("Hour_Start", T.TimestampNTZType()),
                  T.StructField("Trips", T.LongType())]),
)
ZONE_REVENUE_TOTALS = KeyedTable(
    "", ["PULocationID"],
    T.StructType([T.StructField("PULocationID", T.LongType()), T.StructField("Trips", T.LongType()),
                  T.StructField("Total_Amount", T.DoubleType()), T.StructField("Tip_Amount", T.DoubleType())]),
)
MAX_TIP_PER_DESTINATION = KeyedTable(
    "", ["DOLocationID"],
    T.StructType([T.StructField("DOLocationID", T.LongType()), T.StructField("Max_Tip", T.DoubleType()),
                  T.StructField("Trips", T.LongType())]),
)
MONTHLY_REPORT = KeyedTable(
    "", ["Year", "Month"],
    T.StructType([T.StructField("Year", T.IntegerType()), T.StructField("Month", T.IntegerType()),
                  T.StructField("Trips", T.LongType()), T.StructField("Average_Trip_Distance", T.DoubleType()),
                  T.StructField("Average_Total_Amount", T.DoubleType())]),
)
SLIDING_ZONE_COUNTS = KeyedTable(
    "", ["PULocationID", "Window_Start"],
    T.StructType([T.StructField("PULocationID", T.LongType()), T.StructField("Window_Start", T.TimestampNTZType()),
                  T.StructField("Trips", T.LongType())]),
)


def table_at(table: KeyedTable, path: str, snapshot_every: int | None = None) -> KeyedTable:
    """One of the keyed result tables above, stored at ``path``."""
    every = table.snapshot_every if snapshot_every is None else snapshot_every
    return KeyedTable(path, table.keys, table.schema, every)


def hourly_pickups_plan(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("PULocationID").isNotNull() & F.col(PICKUP).isNotNull())
        .groupBy("PULocationID", hour_start(PICKUP).alias("Hour_Start"))
        .agg(F.count("*").alias("Trips"))
    )


def zone_revenue_totals_plan(trips: DataFrame) -> DataFrame:
    return trips.groupBy("PULocationID").agg(
        F.count("*").alias("Trips"),
        F.sum("total_amount").alias("Total_Amount"),
        F.sum("tip_amount").alias("Tip_Amount"),
    )


def max_tip_per_destination_plan(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("DOLocationID").isNotNull())
        .groupBy("DOLocationID")
        .agg(F.max("tip_amount").alias("Max_Tip"), F.count("*").alias("Trips"))
    )


def monthly_report_plan(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.year(PICKUP).alias("Year"), F.month(PICKUP).alias("Month"))
        .agg(
            F.count("*").alias("Trips"),
            F.avg("trip_distance").alias("Average_Trip_Distance"),
            F.avg("total_amount").alias("Average_Total_Amount"),
        )
    )


def sliding_zone_counts_plan(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("PULocationID").isNotNull() & F.col(PICKUP).isNotNull())
        .groupBy("PULocationID", F.window(PICKUP, "60 minutes", "15 minutes").alias("w"))
        .agg(F.count("*").alias("Trips"))
        .select("PULocationID", F.col("w.start").alias("Window_Start"), "Trips")
    )


def _start_keyed(
    spark: SparkSession,
    plan: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    landing_dir: str,
    checkpoint: str,
    pattern: str,
    max_files_per_trigger: int | None,
    trigger: dict | None,
) -> StreamingQuery:
    prefer_rocksdb_state(spark)
    updates = plan(trip_stream(spark, landing_dir, pattern, max_files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _run_keyed(spark, plan, table, landing_dir, output, pattern, max_files_per_trigger) -> DataFrame:
    table = table_at(table, f"{output}/table")
    query = _start_keyed(spark, plan, table, landing_dir, f"{output}/checkpoint", pattern, max_files_per_trigger, None)
    query.awaitTermination()
    return table.read(spark)


def start_hourly_pickups(spark, landing_dir, table_path, checkpoint, pattern="*.parquet",
                         max_files_per_trigger=None, trigger=None) -> StreamingQuery:
    return _start_keyed(spark, hourly_pickups_plan, table_at(HOURLY_PICKUPS, table_path), landing_dir, checkpoint,
                        pattern, max_files_per_trigger, trigger)


def start_zone_revenue_totals(spark, landing_dir, table_path, checkpoint, pattern="*.parquet",
                              max_files_per_trigger=None, trigger=None) -> StreamingQuery:
    return _start_keyed(spark, zone_revenue_totals_plan, table_at(ZONE_REVENUE_TOTALS, table_path), landing_dir,
                        checkpoint, pattern, max_files_per_trigger, trigger)


def start_max_tip_per_destination(spark, landing_dir, table_path, checkpoint, pattern="*.parquet",
                                  max_files_per_trigger=None, trigger=None) -> StreamingQuery:
    return _start_keyed(spark, max_tip_per_destination_plan, table_at(MAX_TIP_PER_DESTINATION, table_path),
                        landing_dir, checkpoint, pattern, max_files_per_trigger, trigger)


def start_monthly_report_refresh(spark, landing_dir, table_path, checkpoint, pattern="*.parquet",
                                 max_files_per_trigger=None, trigger=None) -> StreamingQuery:
    return _start_keyed(spark, monthly_report_plan, table_at(MONTHLY_REPORT, table_path), landing_dir, checkpoint,
                        pattern, max_files_per_trigger, trigger)


def start_sliding_zone_counts(spark, landing_dir, table_path, checkpoint, pattern="*.parquet",
                              max_files_per_trigger=None, trigger=None) -> StreamingQuery:
    return _start_keyed(spark, sliding_zone_counts_plan, table_at(SLIDING_ZONE_COUNTS, table_path), landing_dir,
                        checkpoint, pattern, max_files_per_trigger, trigger)


def streaming_hourly_pickups(spark: SparkSession, landing_dir: str, output: str | None = None,
                             pattern: str = TRIPS_PATTERN, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-zone hourly pickup counts kept current as trip files land."""
    output = output or job_dir(spark, "stream-hourly-pickups", landing_dir)
    return _run_keyed(spark, hourly_pickups_plan, HOURLY_PICKUPS, landing_dir, output, pattern,
                      max_files_per_trigger)


def streaming_zone_revenue_totals(spark: SparkSession, landing_dir: str, output: str | None = None,
                                  pattern: str = TRIPS_PATTERN, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trips, amount charged and tips per pickup zone (null its own group)."""
    output = output or job_dir(spark, "stream-zone-revenue", landing_dir)
    return _run_keyed(spark, zone_revenue_totals_plan, ZONE_REVENUE_TOTALS, landing_dir, output, pattern,
                      max_files_per_trigger)


def streaming_max_tip_per_destination(spark: SparkSession, landing_dir: str, output: str | None = None,
                                      pattern: str = TRIPS_PATTERN,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Highest tip seen so far per drop-off zone, with all its trips counted;
    zones whose tips are all null have no row."""
    output = output or job_dir(spark, "stream-max-tip", landing_dir)
    table = _run_keyed(spark, max_tip_per_destination_plan, MAX_TIP_PER_DESTINATION, landing_dir, output, pattern,
                       max_files_per_trigger)
    return table.where(F.col("Max_Tip").isNotNull())


def streaming_monthly_report_refresh(spark: SparkSession, landing_dir: str, output: str | None = None,
                                     pattern: str = TRIPS_PATTERN,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly trips and mean distance and total, each landed file replacing the
    rows of the months it touches; a late row updates its own pickup month."""
    output = output or job_dir(spark, "stream-monthly-report", landing_dir)
    return _run_keyed(spark, monthly_report_plan, MONTHLY_REPORT, landing_dir, output, pattern,
                      max_files_per_trigger)


def streaming_sliding_zone_counts(spark: SparkSession, landing_dir: str, output: str | None = None,
                                  pattern: str = TRIPS_PATTERN,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-zone pickups in hour-long windows sliding every 15 minutes."""
    output = output or job_dir(spark, "stream-sliding-zone-counts", landing_dir)
    return _run_keyed(spark, sliding_zone_counts_plan, SLIDING_ZONE_COUNTS, landing_dir, output, pattern,
                      max_files_per_trigger)


def _start_sink(spark, write_batch, landing_dir, checkpoint, pattern, max_files_per_trigger, trigger) -> StreamingQuery:
    writer = (
        trip_stream(spark, landing_dir, pattern, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_dedupe(spark, landing_dir, table_path, checkpoint, pattern="*.parquet", max_files_per_trigger=None,
                 trigger=None) -> StreamingQuery:
    """Append each record not seen before, in this file or any earlier one, to the
    ``DistinctTable`` at ``table_path``."""
    return _start_sink(spark, DistinctTable(table_path).write_batch, landing_dir, checkpoint, pattern,
                       max_files_per_trigger, trigger)


def streaming_dedupe_trips(spark: SparkSession, landing_dir: str, output: str | None = None,
                           pattern: str = TRIPS_PATTERN, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct trip records over every landed file, read back from the table."""
    output = output or job_dir(spark, "stream-dedupe", landing_dir)
    start_dedupe(spark, landing_dir, f"{output}/table", f"{output}/checkpoint", pattern,
                 max_files_per_trigger).awaitTermination()
    return DistinctTable(f"{output}/table").read(spark)


def start_late_trip_drop(spark, landing_dir, table_path, checkpoint, lateness_hours=2, pattern="*.parquet",
                         max_files_per_trigger=None, trigger=None) -> StreamingQuery:
    """Count pickups per hour into the ``HourlyCountsWithLimit`` at ``table_path``."""
    return _start_sink(spark, HourlyCountsWithLimit(table_path, lateness_hours).write_batch, landing_dir, checkpoint,
                       pattern, max_files_per_trigger, trigger)


def streaming_late_trip_drop(spark: SparkSession, landing_dir: str, output: str | None = None,
                             lateness_hours: float = 2, pattern: str = TRIPS_PATTERN,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly pickup counts with a lateness limit, hours still open included.

    A row whose hour ended more than ``lateness_hours`` before the pickups that
    earlier batches reached is stored under ``table/late`` instead of counted,
    and each batch logs how many those were.
    """
    output = output or job_dir(spark, "stream-late-drop", landing_dir)
    start_late_trip_drop(spark, landing_dir, f"{output}/table", f"{output}/checkpoint", lateness_hours, pattern,
                         max_files_per_trigger).awaitTermination()
    return HourlyCountsWithLimit(f"{output}/table", lateness_hours).read(spark)
