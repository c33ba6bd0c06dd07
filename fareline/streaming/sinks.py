"""Result tables maintained by micro-batches.

Streaming aggregates run in update mode: each micro-batch emits the current
value of every key it changed. ``KeyedTable.write_batch`` writes those rows to
a folder named by the batch id. Reading the table keeps, per key, the row of
the latest batch. A batch replayed after a failure reads the same files from
the same restored state and replaces its own folder. Each batch writes only the
keys it touched, so the cost of a batch follows the new data, not the size of
the table.

Every ``snapshot_every`` batches the sink also writes the whole current table
as a snapshot under ``_snapshots/snapshot_id=<batch>``, built from earlier
snapshots and the batches since. A read takes the newest finished snapshot and
only the batch folders after it (the batch id is a partition column, so older
folders are pruned), so reads stay bounded by the table size plus the recent
batches. A snapshot counts as finished once Spark has left its ``_SUCCESS``
file: one cut short by a stop is passed over, and the replayed batch replaces it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.time import epoch_micros, hour_start, month_label
from fareline.sources.schema import TRIP_COLUMNS, TRIP_SCHEMA
from fareline.sources.sinks import write_table
from fareline.sources.staging import with_pickup_month

log = logging.getLogger(__name__)

PICKUP = "tpep_pickup_datetime"

BATCH_COLUMN = "batch_id"
SNAPSHOT_COLUMN = "snapshot_id"
SNAPSHOT_EVERY = 20


class KeyedTable:
    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType, snapshot_every: int = SNAPSHOT_EVERY):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.snapshot_every = snapshot_every

    @property
    def snapshots(self) -> str:
        return f"{self.path}/_snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: land this batch's changed rows under its batch id,
        and every ``snapshot_every`` batches a snapshot of the whole table."""
        cols = [f.name for f in self.schema.fields]
        write_own_batch(batch.select(*cols), self.path, batch_id)
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            spark = batch.sparkSession
            current = self._current(spark, batch_id, self._latest_snapshot(spark, batch_id - 1))
            write_table(current, f"{self.snapshots}/{SNAPSHOT_COLUMN}={batch_id}")

    def _latest_snapshot(self, spark: SparkSession, upto: int | None) -> int | None:
        """Id of the newest finished snapshot, found by folder names alone."""
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{self.snapshots}/{SNAPSHOT_COLUMN}=*/_SUCCESS")
        files = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
        ids = [int(f.getPath().getParent().getName().split("=")[1]) for f in files]
        return max((i for i in ids if upto is None or i <= upto), default=None)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current table (or as of batch ``upto``): the latest row of every key."""
        return self._current(spark, upto, self._latest_snapshot(spark, upto))

    def _current(self, spark: SparkSession, upto: int | None, snapshot: int | None) -> DataFrame:
        """The table as of batch ``upto``, from ``snapshot`` and the batches after it."""
        stored = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        try:
            rows = spark.read.schema(stored).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return spark.createDataFrame([], self.schema)
        if upto is not None:
            rows = rows.where(F.col(BATCH_COLUMN) <= upto)
        if snapshot is not None:
            base_schema = T.StructType(self.schema.fields + [T.StructField(SNAPSHOT_COLUMN, T.LongType())])
            base = (
                spark.read.schema(base_schema)
                .parquet(self.snapshots)
                .where(F.col(SNAPSHOT_COLUMN) == snapshot)
                .select(*[f.name for f in self.schema.fields], F.col(SNAPSHOT_COLUMN).alias(BATCH_COLUMN))
            )
            rows = base.unionByName(rows.where(F.col(BATCH_COLUMN) > snapshot))
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__latest")
        )
        return latest.select(*self.keys, *[F.col(f"__latest.{v}").alias(v) for v in values]).select(
            *[f.name for f in self.schema.fields]
        )


def batch_rows(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of a table split by batch id, or only those of batches earlier than ``before``."""
    stored = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        rows = spark.read.schema(stored).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return (rows if before is None else rows.where(F.col(BATCH_COLUMN) < before)).drop(BATCH_COLUMN)


def write_own_batch(rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write a batch's folder; a replayed batch replaces what its first attempt left there."""
    write_table(rows, f"{path}/{BATCH_COLUMN}={batch_id}", list(partition_by))


class DistinctTable:
    """A table that takes each distinct trip record once, over all batches.

    The table is its own memory: a batch is reduced to its distinct records, with
    repeats combined before the shuffle, and joined against the records that
    earlier batches stored for the same pickup months. Records are equal when
    all columns are, null equal to null and -0.0 equal to 0.0.
    """

    SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("pickup_month", T.StringType())])

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        records = with_pickup_month(batch.distinct())
        months = [r[0] for r in batch.select(month_label(PICKUP)).distinct().collect()]
        month = F.col("pickup_month")
        seen = batch_rows(batch.sparkSession, self.path, self.SCHEMA, before=batch_id).where(
            month.isin([m for m in months if m is not None]) | (month.isNull() if None in months else F.lit(False))
        ).select(*[F.col(c).alias(f"seen_{c}") for c in TRIP_COLUMNS])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in TRIP_COLUMNS])
        write_own_batch(records.join(seen, same, "left_anti"), self.path, batch_id, ["pickup_month"])

    def read(self, spark: SparkSession) -> DataFrame:
        return batch_rows(spark, self.path, self.SCHEMA).select(*TRIP_COLUMNS)


class HourlyCountsWithLimit:
    """Hourly pickup counts that close: a row is late when the limit has passed its hour.

    The limit trails the pickups of earlier batches by ``lateness_hours``. It
    follows a high percentile of each batch, not its latest pickup, so a few
    rows dated in the future do not close the hours of all others, and it never
    moves back. Three tables lie below ``path``, each split by batch id:
    ``counts``, ``late`` (the late rows, whole) and ``limits``. Every row is
    counted or stored as late, and a replayed batch reads only earlier limits,
    so it decides as before.
    """

    COUNTS = T.StructType([T.StructField("Hour_Start", T.TimestampNTZType()), T.StructField("Trips", T.LongType())])
    LIMITS = T.StructType([T.StructField("reached", T.LongType())])

    def __init__(self, path: str, lateness_hours: float, percentile: float = 0.99):
        self.path = path.rstrip("/")
        self.lateness = int(lateness_hours * 3_600_000_000)
        self.percentile = percentile

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reached = batch_rows(spark, f"{self.path}/limits", self.LIMITS, before=batch_id).agg(F.max("reached")).first()[0]
        late = F.col(PICKUP).isNull()
        if reached is not None:
            hour_end = epoch_micros(hour_start(PICKUP)) + F.lit(3_600_000_000)
            late = late | (hour_end <= F.lit(reached - self.lateness))
        counts = batch.where(~late).groupBy(hour_start(PICKUP).alias("Hour_Start")).agg(F.count("*").alias("Trips"))
        write_own_batch(counts, f"{self.path}/counts", batch_id)
        write_own_batch(batch.where(late), f"{self.path}/late", batch_id)
        limit = batch.agg(F.percentile_approx(epoch_micros(PICKUP), self.percentile).alias("reached"))
        write_own_batch(limit, f"{self.path}/limits", batch_id)
        dropped = spark.read.schema(TRIP_SCHEMA).parquet(f"{self.path}/late/{BATCH_COLUMN}={batch_id}").count()
        if dropped:
            log.warning("batch %s dropped %d late rows", batch_id, dropped)

    def read(self, spark: SparkSession) -> DataFrame:
        """Pickups per hour, hours still open included."""
        counts = batch_rows(spark, f"{self.path}/counts", self.COUNTS)
        return counts.groupBy("Hour_Start").agg(F.sum("Trips").alias("Trips"))

    def read_late(self, spark: SparkSession) -> DataFrame:
        """The rows that came too late for their hour or have no pickup time."""
        return batch_rows(spark, f"{self.path}/late", TRIP_SCHEMA)
