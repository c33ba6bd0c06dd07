"""Staging: land raw trips and the zone lookup as typed tables in shared storage.

Trips are written as Parquet split into ``pickup_month=yyyy-MM`` folders, so a
report over one period reads only that period's folders (partition pruning)
and, inside them, only the row groups whose pickup range matches: each task
sorts its own rows by month and pickup time before writing, which keeps every
file's min/max statistics narrow without shuffling the trips. Raw files hold
one landing month each, so a task writes to few month folders. Nothing is
filtered, cleaned or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.time import month_label
from fareline.sources.schema import TRIP_COLUMNS, TRIP_SCHEMA, ZONE_SCHEMA
from fareline.sources.tables import read_trips, read_zones

PICKUP = "tpep_pickup_datetime"

LANDED_TRIP_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("pickup_month", T.StringType())])


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Trips plus ``pickup_month``, the pickup time as ``yyyy-MM`` (null stays null)."""
    return trips.select(*TRIP_COLUMNS, month_label(PICKUP).alias("pickup_month"))


def land_trips(trips: DataFrame, target: str) -> None:
    """Write trips to ``target`` split by pickup month, replacing earlier output.

    The whole folder is replaced, also where the session overwrites partitions
    one by one, so a rerun leaves exactly one copy of every row.
    """
    (
        with_pickup_month(trips)
        .sortWithinPartitions("pickup_month", PICKUP)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("pickup_month")
        .parquet(target)
    )


def read_landed_trips(spark: SparkSession, target: str) -> DataFrame:
    """The landed trips table with its declared schema (``pickup_month`` as text)."""
    return spark.read.schema(LANDED_TRIP_SCHEMA).parquet(target)


def land_zones(zones: DataFrame, target: str) -> None:
    """Write the zone lookup unchanged, names byte for byte."""
    zones.select(*[f.name for f in ZONE_SCHEMA.fields]).coalesce(1).write.mode("overwrite").parquet(target)


def stage_inputs(spark: SparkSession, trips_path: str, zones_path: str, target: str) -> DataFrame:
    """Land trips under ``target/trips.parquet`` and zones under
    ``target/zones.parquet``, so ``target`` is itself a tables folder every job
    can read (with month pruning); return the landed trips as read back."""
    land_trips(read_trips(spark, trips_path), f"{target}/trips.parquet")
    land_zones(read_zones(spark, zones_path), f"{target}/zones.parquet")
    return read_landed_trips(spark, f"{target}/trips.parquet")
