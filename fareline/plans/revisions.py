"""Monthly revenue of app rides, republished after every weekly file with all versions kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.time import month_label
from fareline.sources.sinks import add_part, read_parts

PICKUP = "tpep_pickup_datetime"

VERSION_SCHEMA = T.StructType([
    T.StructField("Pickup_Month", T.StringType()),
    T.StructField("Version", T.IntegerType()),
    T.StructField("Landed_At", T.TimestampNTZType()),
    T.StructField("Rides", T.LongType()),
    T.StructField("Total_Amount", T.DoubleType()),
])


def new_versions(rides: DataFrame, published: DataFrame) -> DataFrame:
    """The versions that the files of ``rides`` add to the ``published`` ones.

    Rides with one ``landed_at`` are one file. Each file adds a version to every
    month it has pickups in; it covers all rides of the month up to this file.
    Files are summed once and added to the month's last published totals, so
    earlier files are not read again.
    """
    files = rides.groupBy(month_label(PICKUP).alias("Pickup_Month"), F.col("landed_at").alias("Landed_At")).agg(
        F.count("*").alias("rides"), F.sum("total_amount").alias("amount")
    )
    last = published.groupBy("Pickup_Month").agg(
        F.max("Version").alias("version"), F.max("Rides").alias("before"), F.max_by("Total_Amount", "Version").alias("amount_before")
    )
    landed = Window.partitionBy("Pickup_Month").orderBy("Landed_At")
    return files.join(last, "Pickup_Month", "left").select(
        "Pickup_Month",
        (F.coalesce("version", F.lit(0)) + F.row_number().over(landed)).cast("int").alias("Version"),
        "Landed_At",
        (F.coalesce("before", F.lit(0)) + F.sum("rides").over(landed)).alias("Rides"),
        (F.coalesce("amount_before", F.lit(0.0)) + F.sum("amount").over(landed)).alias("Total_Amount"),
    )


def publish_revisions(spark: SparkSession, rides: DataFrame, output: str) -> DataFrame:
    """Add the versions of all files that landed after the last published one to the
    table at ``output``; return every version.

    A run's versions appear together once all are written. A run that stopped
    leaves nothing that counts, and the next one starts from the same file.
    """
    published = read_parts(spark, output, VERSION_SCHEMA)
    last = published.agg(F.max("Landed_At").cast("string")).first()[0]
    landed = rides if last is None else rides.where(F.col("landed_at") > F.lit(last).cast("timestamp_ntz"))
    if not landed.isEmpty():
        add_part(new_versions(landed, published), output)
    return read_parts(spark, output, VERSION_SCHEMA)


MONTHLY_REVENUE_REVISIONS_SQL = """
SELECT month AS Pickup_Month, CAST(row_number() OVER w AS INT) AS Version, landed_at AS Landed_At,
  CAST(sum(n) OVER w AS BIGINT) AS Rides, sum(amount) OVER w AS Total_Amount
FROM (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, landed_at, count(*) AS n, sum(total_amount) AS amount
  FROM app_rides GROUP BY ALL
)
WINDOW w AS (PARTITION BY month ORDER BY landed_at)
"""
