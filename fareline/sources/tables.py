"""Readers for the trip tables, always by declared schema.

Trips land as Parquet; the zone lookup may come as Parquet or as CSV with a
header (as the public zone lookup file is published). Columns are picked by
name, so extra columns in a file are ignored and a changed column order does
not matter.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.sources.schema import (
    APP_RIDE_SCHEMA,
    PAYMENT_TYPE_SCHEMA,
    RATE_CODE_SCHEMA,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)

#: Files whose layout is read at the same time.
FILES_AT_ONCE = 32

#: Columns that reports join or filter on; a table without them is not the one expected.
KEYS = {"LocationID", "payment_type", "RatecodeID", "tpep_pickup_datetime", "PULocationID", "DOLocationID"}


def _read_by_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet or headed CSV and return exactly ``schema``'s columns, cast by name."""
    if path.lower().endswith(".csv"):
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        raw = spark.read.parquet(path)
    return _as_declared(raw, path, schema)


def _key_columns(names: list[str], path: str, schema: T.StructType) -> None:
    present = {c.lower() for c in names}
    missing = [f.name for f in schema.fields if f.name in KEYS and f.name.lower() not in present]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")


def _as_declared(raw: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """``raw`` with exactly ``schema``'s columns; a ValueError names the key columns it lacks."""
    _key_columns(raw.columns, path, schema)
    present = {c.lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif raw.schema[name].dataType == field.dataType:
            cols.append(F.col(name).alias(field.name))
        else:
            cols.append(F.col(name).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Scan trip records (a Parquet file or folder) with the declared 19-column schema.

    Files keep their own number types and are cast column by column, as monthly
    files disagree on them. Range filters on the pickup time still reach the scan.
    Spark reads and compares the types of all files on its executors; only if they
    disagree are the files sorted by layout first.
    """
    try:
        return _as_declared(spark.read.option("mergeSchema", True).parquet(path), path, TRIP_SCHEMA)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    return read_trip_files(spark, path)


def _parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the Parquet files below ``folder``, in order of name."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
    files = []
    while found.hasNext():
        files.append(found.next().getPath().toString())
    return sorted(f for f in files if f.endswith(".parquet"))


def read_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip of the monthly Parquet files below ``folder``, with the declared schema.

    Months disagree on number types and column order. Files that store the same
    columns with the same types are read in one scan, and each scan is cast to
    the declared types, so the plan grows with the number of layouts and not of
    files. A file without one of the key columns raises a ValueError.
    """
    layouts: dict[tuple, list[str]] = {}
    files = _parquet_files(spark, folder)
    with ThreadPoolExecutor(FILES_AT_ONCE) as readers:
        schemas = list(readers.map(lambda file: spark.read.parquet(file).schema, files))
    for file, stored in zip(files, schemas, strict=True):
        _key_columns(stored.names, file, TRIP_SCHEMA)
        layouts.setdefault(tuple(sorted((f.name, f.dataType.simpleString()) for f in stored)), []).append(file)
    if not layouts:
        raise ValueError(f"{folder} holds no Parquet files")
    scans = [_as_declared(spark.read.parquet(*files), files[0], TRIP_SCHEMA) for files in layouts.values()]
    return reduce(DataFrame.unionByName, scans)


def read_zones(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The zone lookup, columns taken by name: by default LocationID, Borough,
    Zone and service_zone; ``schema`` names other columns and types.

    Names are copied byte for byte: ``NA`` stays text and blanks are kept.
    """
    return _read_by_schema(spark, path, schema or ZONE_SCHEMA)


def read_payment_types(spark: SparkSession, path: str) -> DataFrame:
    """Payment code labels."""
    return _read_by_schema(spark, path, PAYMENT_TYPE_SCHEMA)


def read_rate_codes(spark: SparkSession, path: str) -> DataFrame:
    """Fare rule labels."""
    return _read_by_schema(spark, path, RATE_CODE_SCHEMA)


class Tables:
    """Lazy access to the tables of one folder holding ``<name>.parquet`` files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def zones_path(self) -> str:
        """The zone lookup as Parquet, or else as the published headed CSV."""
        parquet = self.path("zones")
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(parquet)
        found = hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(hadoop)
        return parquet if found else os.path.join(self.folder, "zones.csv")

    @property
    def trips(self) -> DataFrame:
        return read_trips(self.spark, self.path("trips"))

    @property
    def app_rides(self) -> DataFrame:
        return _read_by_schema(self.spark, self.path("app_rides"), APP_RIDE_SCHEMA)

    @property
    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.zones_path())

    @property
    def payment_types(self) -> DataFrame:
        return read_payment_types(self.spark, self.path("payment_types"))

    @property
    def rate_codes(self) -> DataFrame:
        return read_rate_codes(self.spark, self.path("rate_codes"))
