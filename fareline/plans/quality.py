"""Data-quality reports: repeated records, amount consistency, outliers, stray
periods, empty fields and colliding zone names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.money import cents
from fareline.functions.time import TimeLike, in_period
from fareline.operators.quantiles import exact_percentiles
from fareline.plans import defaults as D
from fareline.operators.periods import in_range
from fareline.plans.summaries import YEAR_SQL
from fareline.sources.schema import FARE_PART_COLUMNS, TRIP_COLUMNS

PICKUP = "tpep_pickup_datetime"


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct record over all 19 columns, nulls equal to nulls.

    A distinct is a hash aggregate: every task drops its own copies before
    the shuffle, so a record repeated in a third of all rows arrives at its
    reducer as at most one row per task.
    """
    return trips.select(*TRIP_COLUMNS).distinct()


DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM trips"


def duplicate_trip_groups(trips: DataFrame) -> DataFrame:
    """Records occurring more than once, with their number of copies."""
    return (
        trips.groupBy(*TRIP_COLUMNS)
        .agg(F.count("*").alias("Copies"))
        .where(F.col("Copies") > 1)
    )


DUPLICATE_TRIP_GROUPS_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)}, count(*) AS Copies
FROM trips GROUP BY ALL HAVING count(*) > 1
"""


def trip_amount_consistency(trips: DataFrame) -> DataFrame:
    """Trips whose charged total, in whole cents, differs from the sum of its fare
    parts (nulls as 0), or whose total is null."""
    expected = sum((F.coalesce(cents(c), F.lit(0).cast("long")) for c in FARE_PART_COLUMNS), F.lit(0).cast("long"))
    total = cents("total_amount")
    return (
        trips.select(*TRIP_COLUMNS, expected.alias("Expected_Cents"))
        .withColumn("Difference_Cents", total - F.col("Expected_Cents"))
        .where(F.col("total_amount").isNull() | (F.col("Difference_Cents") != 0))
    )


TRIP_AMOUNT_CONSISTENCY_SQL = f"""
WITH c AS (
  SELECT *, {" + ".join(f"coalesce(CAST(round({c} * 100) AS BIGINT), 0)" for c in FARE_PART_COLUMNS)}
         AS Expected_Cents
  FROM trips
)
SELECT *, CAST(round(total_amount * 100) AS BIGINT) - Expected_Cents AS Difference_Cents
FROM c
WHERE total_amount IS NULL OR CAST(round(total_amount * 100) AS BIGINT) <> Expected_Cents
"""


def fare_per_mile_outliers(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, fence: float = 3.0
) -> DataFrame:
    """Trips whose fare per mile lies beyond ``fence`` interquartile ranges outside
    the quartiles, over trips with a positive distance and fare.

    The quartiles are exact (linear interpolation), found by distributed
    narrowing so no task ever holds all the ratios; the outlier filter then
    runs in parallel over all candidates with the fences as literals.
    """
    candidates = (
        in_range(trips, start, end)
        .where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
        .select(*TRIP_COLUMNS, (F.col("fare_amount") / F.col("trip_distance")).alias("Fare_Per_Mile"))
    )
    q1, q3 = exact_percentiles(candidates, "Fare_Per_Mile", [0.25, 0.75])
    if q1 is None:
        return candidates.limit(0)
    spread = (q3 - q1) * fence
    fpm = F.col("Fare_Per_Mile")
    return candidates.where((fpm < F.lit(q1 - spread)) | (fpm > F.lit(q3 + spread)))


FARE_PER_MILE_OUTLIERS_SQL = f"""
WITH c AS (
  SELECT *, fare_amount / trip_distance AS Fare_Per_Mile
  FROM trips WHERE {YEAR_SQL} AND trip_distance > 0 AND fare_amount > 0
), q AS (
  SELECT quantile_cont(Fare_Per_Mile, 0.25) AS q1, quantile_cont(Fare_Per_Mile, 0.75) AS q3 FROM c
)
SELECT c.* FROM c, q
WHERE c.Fare_Per_Mile < q.q1 - 3 * (q.q3 - q.q1) OR c.Fare_Per_Mile > q.q3 + 3 * (q.q3 - q.q1)
"""


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """Zone name without surrounding white space, lower case, Unicode composed form."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip().lower()))


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Normalized zone names that stand for more than one location ID, with the IDs
    ascending and the distinct original spellings in code point order."""
    named = zones.where(F.col("Zone").isNotNull()).select(
        "LocationID", "Zone", normalized_name("Zone").alias("Normalized_Name")
    )
    return (
        named.groupBy("Normalized_Name")
        .agg(
            F.array_sort(F.collect_set("LocationID")).alias("LocationIDs"),
            F.array_sort(F.collect_set("Zone")).alias("Names"),
        )
        .where(F.size("LocationIDs") > 1)
    )


ZONE_NAME_COLLISIONS_SQL = """
WITH n AS (
  SELECT LocationID, Zone, nfc_normalize(lower(trim(Zone))) AS Normalized_Name
  FROM zones WHERE Zone IS NOT NULL
)
SELECT Normalized_Name, list_sort(list(DISTINCT LocationID)) AS LocationIDs,
       list_sort(list(DISTINCT Zone)) AS Names
FROM n GROUP BY 1 HAVING count(DISTINCT LocationID) > 1
"""


def stray_period_trips(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Trips picked up outside ``[start, end)``, per calendar month, with the first
    and last pickup."""
    outside = trips.where(F.col(PICKUP).isNotNull() & ~in_period(PICKUP, start, end))
    return (
        outside.groupBy(F.year(PICKUP).alias("Year"), F.month(PICKUP).alias("Month"))
        .agg(F.count("*").alias("Trips"), F.min(PICKUP).alias("First_Pickup"), F.max(PICKUP).alias("Last_Pickup"))
        .orderBy("Year", "Month")
    )


STRAY_PERIOD_TRIPS_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS Year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS Month, count(*) AS Trips,
       min(tpep_pickup_datetime) AS First_Pickup, max(tpep_pickup_datetime) AS Last_Pickup
FROM trips
WHERE tpep_pickup_datetime < TIMESTAMP '2022-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2023-01-01'
GROUP BY 1, 2 ORDER BY 1, 2
"""


def null_field_profile(trips: DataFrame) -> DataFrame:
    """For each of the 19 trip columns, the rows leaving it null (a NaN is a value)
    and the total row count; one aggregate pass, then an unpivot of one row."""
    counts = trips.agg(
        F.count("*").alias("Rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in TRIP_COLUMNS]
    )
    long = counts.unpivot("Rows", TRIP_COLUMNS, "Column_Name", "Null_Rows")
    return long.select("Column_Name", "Null_Rows", "Rows")


NULL_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS Column_Name, count(*) - count({c}) AS Null_Rows, count(*) AS Rows FROM trips"
    for c in TRIP_COLUMNS
)
