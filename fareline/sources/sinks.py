"""Writers for finished reports and intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fareline.session import checkpoint_root


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with the report as headed CSV parts; return the rows written.

    The report is computed into the checkpoint folder first, so a run that fails
    on the way leaves the earlier output in place, and using the returned rows
    does not compute them again. A sorted report keeps its order across the
    part files because the sort range-partitions it.
    Blanks around text are kept (Spark's CSV writer trims them by default),
    so names such as a zone ending in a space are written byte for byte.
    """
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint()
    (
        rows.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return rows


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with ``df`` as a Parquet table, optionally split into folders."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def add_part(df: DataFrame, path: str) -> None:
    """Add ``df`` to the table at ``path`` as a part of its own, seen once it is complete."""
    df.write.parquet(f"{path}/part-{uuid.uuid4().hex}")


def read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All complete parts of a table; no rows if there are none yet.

    Spark leaves a ``_SUCCESS`` file in a folder it has finished.
    """
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/part-*/_SUCCESS")
    files = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    parts = [f.getPath().getParent().toString() for f in files]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
