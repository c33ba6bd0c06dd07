"""The nightly job from raw trips to the clean table that every report can share.

One run writes one Parquet table split by ``outcome`` and ``pickup_month``:

* ``outcome=published``: the trips every report may use, with both zone names;
* ``outcome=<reason>``: the quarantine, one folder per reason for rejection.

Exact repeats are removed on the way. The rows read, written and read back are
counted independently, and the job fails when they do not add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.time import TimeLike, in_period, month_label
from fareline.operators.lookups import lookup_both_roles
from fareline.plans import defaults as D
from fareline.plans.summaries import YEAR_SQL
from fareline.session import checkpoint_root
from fareline.sources.schema import NAMED_TRIP_SCHEMA, TRIP_COLUMNS
from fareline.sources.sinks import write_table

PICKUP = "tpep_pickup_datetime"
PUBLISHED = "published"
REASONS = {
    "out_of_period": "Out_Of_Period",
    "dropoff_before_pickup": "Dropoff_Before_Pickup",
    "unknown_zone": "Unknown_Zone",
}
CHECKED_SCHEMA = T.StructType(
    NAMED_TRIP_SCHEMA.fields + [T.StructField("outcome", T.StringType()), T.StructField("pickup_month", T.StringType())]
)


def checked_trips(trips: DataFrame, zones: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """Each distinct record once, with its number of ``copies``, its zone names and its
    ``outcome``: ``published`` or the first reason to reject it."""
    distinct = trips.groupBy(*TRIP_COLUMNS).agg(F.count("*").alias("copies"))
    place = zones.where(F.col("LocationID").isNotNull()).select(
        "LocationID", F.struct(F.col("Zone").alias("name")).alias("place")
    )
    named = lookup_both_roles(
        distinct, place, "LocationID",
        [("PULocationID", "place", "pickup_place"), ("DOLocationID", "place", "dropoff_place")], how="left",
    )
    outcome = (
        F.when(~F.coalesce(in_period(PICKUP, start, end), F.lit(False)), "out_of_period")
        .when(F.col("tpep_dropoff_datetime") < F.col(PICKUP), "dropoff_before_pickup")
        .when(F.col("pickup_place").isNull() | F.col("dropoff_place").isNull(), "unknown_zone")
        .otherwise(PUBLISHED)
    )
    return named.select(
        *TRIP_COLUMNS, F.col("pickup_place.name").alias("Start"), F.col("dropoff_place.name").alias("Destination"),
        outcome.alias("outcome"), month_label(PICKUP).alias("pickup_month"), "copies",
    )


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """The clean trips of the last run: 19 trip columns, Start and Destination."""
    rows = spark.read.schema(CHECKED_SCHEMA).parquet(output).where(F.col("outcome") == PUBLISHED)
    return rows.drop("outcome", "pickup_month")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The rejected trips of the last run, each with its ``reason``."""
    rows = spark.read.schema(CHECKED_SCHEMA).parquet(output).where(F.col("outcome") != PUBLISHED)
    return rows.select(*TRIP_COLUMNS, F.col("outcome").alias("reason"))


def publish_clean_trips(
    trips: DataFrame, zones: DataFrame, output: str, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Replace the tables at ``output`` and return, per calendar month of pickup, the
    rows landed, repeats removed, rows rejected by reason and rows published.

    Landed rows are counted from the trips' pickup column alone, the others from
    the written tables. A RuntimeError tells when the rows that the write took in
    differ from the rows landed, or the rows written from those read back.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    seen = Observation("published trips")
    checked = checked_trips(trips, zones, start, end).observe(
        seen, F.sum("copies").alias("read"), F.count("*").alias("written")
    )
    write_table(checked.drop("copies"), output, partition_by=["outcome", "pickup_month"])

    landed = trips.groupBy(month_label(PICKUP).alias("Pickup_Month")).agg(F.count("*").alias("Landed"))
    count_of = lambda outcome: F.count_if(F.col("outcome") == outcome)
    kept = (
        spark.read.schema(CHECKED_SCHEMA).parquet(output)
        .groupBy(F.col("pickup_month").alias("month"))
        .agg(
            F.count("*").alias("kept"),
            *[count_of(reason).alias(name) for reason, name in REASONS.items()],
            count_of(PUBLISHED).alias("Published"),
        )
    )
    months = (
        landed.join(kept, F.col("Pickup_Month").eqNullSafe(F.col("month")), "full")
        .select("Pickup_Month", "Landed", (F.col("Landed") - F.col("kept")).alias("Repeats"), *REASONS.values(),
                "Published", "kept")
        .checkpoint()
    )
    totals = months.agg(
        F.coalesce(F.sum("Landed"), F.lit(0)).alias("landed"),
        F.coalesce(F.sum("kept"), F.lit(0)).alias("kept"),
        F.count_if(F.coalesce(F.col("Repeats") < 0, F.lit(True))).alias("wrong"),
    ).first()
    read, written = seen.get["read"] or 0, seen.get["written"]
    if totals.wrong or totals.landed != read or totals.kept != written:
        raise RuntimeError(
            f"{totals.landed} rows landed but {read} were read; {written} were written but {totals.kept} read back"
        )
    return months.drop("kept")


PUBLISH_CLEAN_TRIPS_SQL = f"""
WITH records AS (
  SELECT t.tpep_pickup_datetime, t.n,
    CASE WHEN NOT coalesce({YEAR_SQL}, false) THEN 'period'
         WHEN t.tpep_dropoff_datetime < t.tpep_pickup_datetime THEN 'dropoff'
         WHEN t.PULocationID IS NULL OR t.PULocationID NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL)
           OR t.DOLocationID IS NULL OR t.DOLocationID NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL)
         THEN 'zone' ELSE 'published' END AS outcome
  FROM (SELECT *, count(*) AS n FROM trips GROUP BY ALL) t
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS Pickup_Month, CAST(sum(n) AS BIGINT) AS Landed,
  CAST(sum(n - 1) AS BIGINT) AS Repeats,
  count(*) FILTER (outcome = 'period') AS Out_Of_Period,
  count(*) FILTER (outcome = 'dropoff') AS Dropoff_Before_Pickup,
  count(*) FILTER (outcome = 'zone') AS Unknown_Zone,
  count(*) FILTER (outcome = 'published') AS Published
FROM records GROUP BY 1
"""
