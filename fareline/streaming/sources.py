"""The trip file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.sources.schema import TRIP_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilled and snapshotted to
    the checkpoint) unless the session already names a provider; large state,
    such as every record seen by the deduplicator, then does not live on the
    JVM heap."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def trip_stream(
    spark: SparkSession,
    landing_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trips read as a stream of files landing in ``landing_dir`` (files whose name
    matches ``pattern``), with the declared 19-column schema."""
    reader = spark.readStream.schema(TRIP_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)
