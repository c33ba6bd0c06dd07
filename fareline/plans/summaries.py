"""Grouped summaries of trips: volumes, money, speed, tips and fare rules.

Every summary filters the pickup range on the raw column (pushed to the
Parquet scan), aggregates with Spark's partial/final hash aggregation so hot
keys are combined before the shuffle, and joins lookups only after the
aggregate, when the rows left are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.bands import distance_band
from fareline.functions.money import percentage
from fareline.functions.time import (
    TimeLike,
    hour_label,
    hour_start,
    minutes_between,
    period_start,
)
from fareline.operators.lookups import lookup
from fareline.operators.periods import in_range
from fareline.operators.quantiles import grouped_count_mean_median
from fareline.operators.ranking import ranks_to_columns, top_k_per_group
from fareline.plans import defaults as D
from fareline.sources.schema import TRIP_COLUMNS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Pickup range of the study year, as used by the DuckDB statements below.
YEAR_SQL = (
    "tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'"
)


def _year_month():
    return [F.year(PICKUP).alias("Year"), F.month(PICKUP).alias("Month")]


def zone_pair_flows(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """The origin-destination matrix: trips, fare sum and mean distance per
    (pickup ID, drop-off ID) pair, IDs as recorded; null IDs left out."""
    return (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy("PULocationID", "DOLocationID")
        .agg(
            F.count("*").alias("Trips"),
            F.sum("fare_amount").alias("Total_Fare"),
            F.avg("trip_distance").alias("Mean_Distance"),
        )
    )


ZONE_PAIR_FLOWS_SQL = f"""
SELECT PULocationID, DOLocationID, count(*) AS Trips, sum(fare_amount) AS Total_Fare,
       avg(trip_distance) AS Mean_Distance
FROM trips
WHERE {YEAR_SQL} AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID
"""


def _with_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips plus the pickup zone's Borough; null for a null or unknown pickup ID."""
    return lookup(trips, zones, "PULocationID", "LocationID", {"Borough": "Borough"}, how="left")


def monthly_revenue_by_borough(
    trips: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Trips and money totals per calendar month and pickup borough. Unknown
    pickup IDs and zones without a borough fall in the null borough."""
    rows = in_range(trips, start, end)
    per_zone = rows.groupBy(*_year_month(), "PULocationID").agg(
        F.count("*").alias("Trips"),
        F.sum("fare_amount").alias("Fare_Amount"),
        F.sum("tip_amount").alias("Tip_Amount"),
        F.sum("tolls_amount").alias("Tolls_Amount"),
        F.sum("total_amount").alias("Total_Amount"),
    )
    named = _with_pickup_borough(per_zone, zones)
    return named.groupBy("Year", "Month", "Borough").agg(
        F.sum("Trips").alias("Trips"),
        F.sum("Fare_Amount").alias("Fare_Amount"),
        F.sum("Tip_Amount").alias("Tip_Amount"),
        F.sum("Tolls_Amount").alias("Tolls_Amount"),
        F.sum("Total_Amount").alias("Total_Amount"),
    )


MONTHLY_REVENUE_BY_BOROUGH_SQL = f"""
SELECT CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS Year,
       CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS Month,
       z.Borough, count(*) AS Trips, sum(t.fare_amount) AS Fare_Amount,
       sum(t.tip_amount) AS Tip_Amount, sum(t.tolls_amount) AS Tolls_Amount,
       sum(t.total_amount) AS Total_Amount
FROM trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID
WHERE {YEAR_SQL.replace("tpep", "t.tpep")}
GROUP BY 1, 2, 3
"""


def revenue_rollup_by_borough_zone(
    trips: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Trips and amount charged per (Borough, pickup zone), with borough subtotals
    and a grand total in one result; ``Level`` tells the three apart, since a
    null Borough or ID can also be a real group."""
    per_zone = (
        in_range(trips, start, end)
        .groupBy("PULocationID")
        .agg(F.count("*").alias("Trips"), F.sum("total_amount").alias("Total_Amount"))
    )
    named = _with_pickup_borough(per_zone, zones)
    rolled = named.rollup("Borough", "PULocationID").agg(
        F.sum("Trips").alias("Trips"),
        F.sum("Total_Amount").alias("Total_Amount"),
        F.grouping_id().alias("__level"),
    )
    level = F.when(F.col("__level") == 0, "zone").when(F.col("__level") == 1, "borough").otherwise("all")
    return rolled.select(level.alias("Level"), "Borough", "PULocationID", "Trips", "Total_Amount")


REVENUE_ROLLUP_BY_BOROUGH_ZONE_SQL = f"""
SELECT CASE GROUPING(z.Borough, t.PULocationID) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END
         AS Level,
       z.Borough, t.PULocationID, count(*) AS Trips, sum(t.total_amount) AS Total_Amount
FROM trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID
WHERE {YEAR_SQL.replace("tpep", "t.tpep")}
GROUP BY ROLLUP (z.Borough, t.PULocationID)
"""


def daily_trip_counts(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Per pickup date: trips, passengers, amount charged and distinct pickup zones."""
    return (
        in_range(trips, start, end)
        .groupBy(F.to_date(PICKUP).alias("Pickup_Date"))
        .agg(
            F.count("*").alias("Trips"),
            F.sum("passenger_count").alias("Passengers"),
            F.sum("total_amount").alias("Total_Amount"),
            F.countDistinct("PULocationID").alias("Pickup_Zones"),
        )
        .orderBy("Pickup_Date")
    )


DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS Pickup_Date, count(*) AS Trips,
       sum(passenger_count) AS Passengers, sum(total_amount) AS Total_Amount,
       count(DISTINCT PULocationID) AS Pickup_Zones
FROM trips WHERE {YEAR_SQL}
GROUP BY 1 ORDER BY 1
"""


def average_speed_by_hour(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Per pickup hour: distance over meter time (a ratio of sums, in mph), over
    trips with a positive distance and a drop-off after the pickup."""
    rows = in_range(trips, start, end).where((F.col("trip_distance") > 0) & (F.col(DROPOFF) > F.col(PICKUP)))
    hours = minutes_between(PICKUP, DROPOFF) / F.lit(60.0)
    return (
        rows.groupBy(F.hour(PICKUP).alias("Hour"))
        .agg(F.count("*").alias("Trips"), (F.sum("trip_distance") / F.sum(hours)).alias("Mean_Speed_Mph"))
        .orderBy("Hour")
    )


AVERAGE_SPEED_BY_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS Hour, count(*) AS Trips,
       sum(trip_distance) / sum((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0)
         AS Mean_Speed_Mph
FROM trips
WHERE {YEAR_SQL} AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY 1 ORDER BY 1
"""


def tip_rate_by_payment_type(
    trips: DataFrame, payment_types: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Per payment code: trips, tipped trips and the mean tip percentage of the
    trips with a non-zero fare; labelled from the payment lookup."""
    agg = (
        in_range(trips, start, end)
        .groupBy("payment_type")
        .agg(
            F.count("*").alias("Trips"),
            F.count_if(F.col("tip_amount") > 0).alias("Tipped_Trips"),
            F.avg(percentage("tip_amount", "fare_amount")).alias("Mean_Tip_Percentage"),
        )
    )
    named = lookup(agg, payment_types, "payment_type", "payment_type", {"payment_name": "payment_name"}, "left")
    return named.select("payment_type", "payment_name", "Trips", "Tipped_Trips", "Mean_Tip_Percentage")


TIP_RATE_BY_PAYMENT_TYPE_SQL = f"""
SELECT t.payment_type, p.payment_name, count(*) AS Trips,
       CAST(count_if(t.tip_amount > 0) AS BIGINT) AS Tipped_Trips,
       avg(t.tip_amount / NULLIF(t.fare_amount, 0) * 100) AS Mean_Tip_Percentage
FROM trips t LEFT JOIN payment_types p ON t.payment_type = p.payment_type
WHERE {YEAR_SQL.replace("tpep", "t.tpep")}
GROUP BY 1, 2
"""


def fare_by_rate_code(
    trips: DataFrame, rate_codes: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Per fare rule as recorded (null its own group): trips, mean fare and mean
    distance, labelled where the code matches the lookup numerically."""
    agg = (
        in_range(trips, start, end)
        .groupBy("RatecodeID")
        .agg(
            F.count("*").alias("Trips"),
            F.avg("fare_amount").alias("Mean_Fare"),
            F.avg("trip_distance").alias("Mean_Distance"),
        )
    )
    codes = rate_codes.select(F.col("RatecodeID").cast("double").alias("RatecodeID"), "rate_name")
    named = lookup(agg, codes, "RatecodeID", "RatecodeID", {"rate_name": "rate_name"}, "left")
    return named.select("RatecodeID", "rate_name", "Trips", "Mean_Fare", "Mean_Distance")


FARE_BY_RATE_CODE_SQL = f"""
SELECT t.RatecodeID, r.rate_name, count(*) AS Trips, avg(t.fare_amount) AS Mean_Fare,
       avg(t.trip_distance) AS Mean_Distance
FROM trips t LEFT JOIN rate_codes r ON t.RatecodeID = CAST(r.RatecodeID AS DOUBLE)
WHERE {YEAR_SQL.replace("tpep", "t.tpep")}
GROUP BY 1, 2
"""


def airport_trip_summary(
    trips: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Monthly volume and mean cost of airport trips, by direction: ``pickup``,
    ``dropoff`` or ``both``. An airport is a zone whose service_zone is exactly
    ``Airports``; unknown IDs are not airports."""
    airports = zones.where(F.col("service_zone") == "Airports").select("LocationID", F.lit(True).alias("a"))
    rows = in_range(trips, start, end)
    rows = lookup(rows, airports, "PULocationID", "LocationID", {"a": "__pu_air"}, "left")
    rows = lookup(rows, airports, "DOLocationID", "LocationID", {"a": "__do_air"}, "left")
    pu, do = F.col("__pu_air").isNotNull(), F.col("__do_air").isNotNull()
    direction = F.when(pu & do, "both").when(pu, "pickup").when(do, "dropoff")
    return (
        rows.withColumn("Direction", direction)
        .where(F.col("Direction").isNotNull())
        .groupBy(*_year_month(), "Direction")
        .agg(
            F.count("*").alias("Trips"),
            F.avg("total_amount").alias("Mean_Total_Amount"),
            F.avg("tolls_amount").alias("Mean_Tolls"),
            F.avg("trip_distance").alias("Mean_Distance"),
        )
    )


AIRPORT_TRIP_SUMMARY_SQL = f"""
WITH a AS (SELECT LocationID FROM zones WHERE service_zone = 'Airports'),
d AS (
  SELECT t.*,
    CASE WHEN pa.LocationID IS NOT NULL AND da.LocationID IS NOT NULL THEN 'both'
         WHEN pa.LocationID IS NOT NULL THEN 'pickup'
         WHEN da.LocationID IS NOT NULL THEN 'dropoff' END AS Direction
  FROM trips t
  LEFT JOIN a pa ON t.PULocationID = pa.LocationID
  LEFT JOIN a da ON t.DOLocationID = da.LocationID
  WHERE {YEAR_SQL.replace("tpep", "t.tpep")}
)
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS Year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS Month, Direction,
       count(*) AS Trips, avg(total_amount) AS Mean_Total_Amount, avg(tolls_amount) AS Mean_Tolls,
       avg(trip_distance) AS Mean_Distance
FROM d WHERE Direction IS NOT NULL
GROUP BY 1, 2, 3
"""


def trip_duration_by_zone(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Mean and exact median ride minutes per pickup zone, leaving out trips whose
    drop-off precedes the pickup.

    Durations are counted per zone and distinct value first, so a busy zone's
    repeated durations are combined before the shuffle; the median then comes
    from a sorted running count over the zone's distinct durations.
    """
    rows = (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull() & (F.col(DROPOFF) >= F.col(PICKUP)))
        .select("PULocationID", minutes_between(PICKUP, DROPOFF).alias("minutes"))
    )
    stats = grouped_count_mean_median(rows, ["PULocationID"], "minutes")
    return stats.select(
        "PULocationID",
        F.col("count").alias("Trips"),
        F.col("mean").alias("Mean_Minutes"),
        F.col("median").alias("Median_Minutes"),
    )


TRIP_DURATION_BY_ZONE_SQL = f"""
SELECT PULocationID, count(*) AS Trips,
       avg((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0) AS Mean_Minutes,
       quantile_cont((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0, 0.5)
         AS Median_Minutes
FROM trips
WHERE {YEAR_SQL} AND PULocationID IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime
GROUP BY 1
"""


def vendor_monthly_summary(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Per vendor and month: records, held-and-forwarded records, records missing a
    passenger count, and amount charged."""
    return (
        in_range(trips, start, end)
        .groupBy("VendorID", *_year_month())
        .agg(
            F.count("*").alias("Trips"),
            F.count_if(F.col("store_and_fwd_flag") == "Y").alias("Stored_Forwarded"),
            F.count_if(F.col("passenger_count").isNull()).alias("Missing_Passengers"),
            F.sum("total_amount").alias("Total_Amount"),
        )
    )


VENDOR_MONTHLY_SUMMARY_SQL = f"""
SELECT VendorID, CAST(year(tpep_pickup_datetime) AS INTEGER) AS Year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS Month, count(*) AS Trips,
       CAST(count_if(store_and_fwd_flag = 'Y') AS BIGINT) AS Stored_Forwarded,
       CAST(count_if(passenger_count IS NULL) AS BIGINT) AS Missing_Passengers,
       sum(total_amount) AS Total_Amount
FROM trips WHERE {YEAR_SQL}
GROUP BY 1, 2, 3
"""


def weekday_hour_passenger_grid(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Mean passengers per trip and trip count for every (weekday, hour) cell with
    trips; weekday 1 = Sunday ... 7 = Saturday."""
    return (
        in_range(trips, start, end)
        .groupBy(F.dayofweek(PICKUP).alias("Day_Of_Week"), F.hour(PICKUP).alias("Hour"))
        .agg(F.avg("passenger_count").alias("Mean_Passengers"), F.count("*").alias("Trips"))
        .orderBy("Day_Of_Week", "Hour")
    )


WEEKDAY_HOUR_PASSENGER_GRID_SQL = f"""
SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS Day_Of_Week,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS Hour,
       avg(passenger_count) AS Mean_Passengers, count(*) AS Trips
FROM trips WHERE {YEAR_SQL}
GROUP BY 1, 2 ORDER BY 1, 2
"""


def daily_tip_percentage(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Per pickup date: mean tip percentage (a mean of per-trip ratios, zero or
    null fares skipped) and trip count."""
    return (
        in_range(trips, start, end)
        .groupBy(F.to_date(PICKUP).alias("Pickup_Date"))
        .agg(
            F.avg(percentage("tip_amount", "fare_amount")).alias("Mean_Tip_Percentage"),
            F.count("*").alias("Trips"),
        )
        .orderBy("Pickup_Date")
    )


DAILY_TIP_PERCENTAGE_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS Pickup_Date,
       avg(tip_amount / NULLIF(fare_amount, 0) * 100) AS Mean_Tip_Percentage, count(*) AS Trips
FROM trips WHERE {YEAR_SQL}
GROUP BY 1 ORDER BY 1
"""


def tumbling_window_means(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, days: int = 7
) -> DataFrame:
    """Trips, mean distance and mean total per ``days``-day period from ``start``."""
    return (
        in_range(trips, start, end)
        .groupBy(period_start(PICKUP, start, days).alias("Interval_Start"))
        .agg(
            F.count("*").alias("Trips"),
            F.avg("trip_distance").alias("Average_Trip_Distance"),
            F.avg("total_amount").alias("Average_Total_Amount"),
        )
        .orderBy("Interval_Start")
    )


TUMBLING_WINDOW_MEANS_SQL = f"""
SELECT TIMESTAMP '2022-01-01' + to_seconds(CAST(floor(
         (epoch(tpep_pickup_datetime) - epoch(TIMESTAMP '2022-01-01')) / 604800) * 604800 AS BIGINT))
         AS Interval_Start,
       count(*) AS Trips, avg(trip_distance) AS Average_Trip_Distance,
       avg(total_amount) AS Average_Total_Amount
FROM trips WHERE {YEAR_SQL}
GROUP BY 1 ORDER BY 1
"""


def passenger_count_distribution(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Trips per recorded passenger count (null its own row) and the share of all
    trips in range. The share divides by a total over the aggregated rows, one
    per distinct count."""
    counts = in_range(trips, start, end).groupBy("passenger_count").agg(F.count("*").alias("Trips"))
    total = F.sum("Trips").over(Window.partitionBy())
    return counts.select("passenger_count", "Trips", (F.col("Trips") / total).alias("Share")).orderBy(
        "passenger_count"
    )


PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
SELECT passenger_count, count(*) AS Trips, count(*) / sum(count(*)) OVER () AS Share
FROM trips WHERE {YEAR_SQL}
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def trip_distance_histogram(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Trips and mean total per distance band, including negative, zero and null."""
    return (
        in_range(trips, start, end)
        .groupBy(distance_band("trip_distance").alias("Band"))
        .agg(F.count("*").alias("Trips"), F.avg("total_amount").alias("Mean_Total_Amount"))
    )


TRIP_DISTANCE_HISTOGRAM_SQL = f"""
SELECT CASE WHEN trip_distance < 0 THEN 'negative' WHEN trip_distance = 0 THEN '0'
            WHEN trip_distance <= 1 THEN '0-1' WHEN trip_distance <= 2 THEN '1-2'
            WHEN trip_distance <= 5 THEN '2-5' WHEN trip_distance <= 10 THEN '5-10'
            WHEN trip_distance <= 20 THEN '10-20' WHEN trip_distance <= 50 THEN '20-50'
            WHEN trip_distance <= 100 THEN '50-100' WHEN trip_distance > 100 THEN '100+' END AS Band,
       count(*) AS Trips, avg(total_amount) AS Mean_Total_Amount
FROM trips WHERE {YEAR_SQL}
GROUP BY 1
"""


def refund_summary_by_month(
    trips: DataFrame, payment_types: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Per month and payment code: count and sum of rows with a negative total."""
    agg = (
        in_range(trips, start, end)
        .where(F.col("total_amount") < 0)
        .groupBy(*_year_month(), "payment_type")
        .agg(F.count("*").alias("Refunds"), F.sum("total_amount").alias("Refunded_Amount"))
    )
    named = lookup(agg, payment_types, "payment_type", "payment_type", {"payment_name": "payment_name"}, "left")
    return named.select("Year", "Month", "payment_type", "payment_name", "Refunds", "Refunded_Amount")


REFUND_SUMMARY_BY_MONTH_SQL = f"""
SELECT CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS Year,
       CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS Month,
       t.payment_type, p.payment_name, count(*) AS Refunds, sum(t.total_amount) AS Refunded_Amount
FROM trips t LEFT JOIN payment_types p ON t.payment_type = p.payment_type
WHERE {YEAR_SQL.replace("tpep", "t.tpep")} AND t.total_amount < 0
GROUP BY 1, 2, 3, 4
"""


def period_averages_by_borough(
    trips: DataFrame,
    zones: DataFrame,
    start: TimeLike = D.YEAR_START,
    end: TimeLike = D.YEAR_END,
    days: int = D.PERIOD_DAYS,
) -> DataFrame:
    """The zone-name period averages split by pickup borough, with trip counts."""
    rows = in_range(trips, start, end)
    rows = lookup(rows, zones, "PULocationID", "LocationID", {"Zone": "Start", "Borough": "Borough"})
    rows = lookup(rows, zones, "DOLocationID", "LocationID", {"Zone": "Destination"})
    return (
        rows.where(F.col("Start") != F.col("Destination"))
        .groupBy("Borough", period_start(PICKUP, start, days).alias("Interval_Start"))
        .agg(
            F.count("*").alias("Trips"),
            F.avg("trip_distance").alias("Average_Trip_Distance"),
            F.avg("total_amount").alias("Average_Total_Amount"),
        )
        .orderBy("Interval_Start", "Borough")
    )


PERIOD_AVERAGES_BY_BOROUGH_SQL = f"""
SELECT pz.Borough,
       TIMESTAMP '2022-01-01' + to_seconds(CAST(floor(
         (epoch(t.tpep_pickup_datetime) - epoch(TIMESTAMP '2022-01-01')) / 1296000) * 1296000 AS BIGINT))
         AS Interval_Start,
       count(*) AS Trips, avg(t.trip_distance) AS Average_Trip_Distance,
       avg(t.total_amount) AS Average_Total_Amount
FROM trips t
JOIN zones pz ON t.PULocationID = pz.LocationID
JOIN zones dz ON t.DOLocationID = dz.LocationID
WHERE {YEAR_SQL.replace("tpep", "t.tpep")} AND pz.Zone <> dz.Zone
GROUP BY 1, 2
"""


def busiest_pickup_zones_by_month(
    trips: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, k: int = 10
) -> DataFrame:
    """Per calendar month, the ``k`` pickup zones with the most trips (ties to the
    lower ID), named from the lookup (null when unknown)."""
    counts = (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull())
        .groupBy(*_year_month(), "PULocationID")
        .agg(F.count("*").alias("Trips"))
    )
    ranked = top_k_per_group(counts, ["Year", "Month"], [F.desc("Trips"), F.asc("PULocationID")], k)
    named = lookup(ranked, zones, "PULocationID", "LocationID", {"Zone": "Zone"}, "left")
    return named.select("Year", "Month", "Rank", "PULocationID", "Zone", "Trips").orderBy("Year", "Month", "Rank")


BUSIEST_PICKUP_ZONES_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS Year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS Month, PULocationID, count(*) AS Trips
  FROM trips WHERE {YEAR_SQL} AND PULocationID IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Year, Month ORDER BY Trips DESC, PULocationID) AS INTEGER)
    AS Rank FROM c
)
SELECT r.Year, r.Month, r.Rank, r.PULocationID, z.Zone, r.Trips
FROM r LEFT JOIN zones z ON r.PULocationID = z.LocationID
WHERE r.Rank <= 10
ORDER BY 1, 2, 3
"""


def top_destinations_per_zone(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, k: int = 5
) -> DataFrame:
    """Per pickup ID, its ``k`` most frequent drop-off IDs (ties to the lower ID)."""
    counts = (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy("PULocationID", "DOLocationID")
        .agg(F.count("*").alias("Trips"))
    )
    ranked = top_k_per_group(counts, ["PULocationID"], [F.desc("Trips"), F.asc("DOLocationID")], k)
    return ranked.select("PULocationID", "Rank", "DOLocationID", "Trips")


TOP_DESTINATIONS_PER_ZONE_SQL = f"""
WITH c AS (
  SELECT PULocationID, DOLocationID, count(*) AS Trips
  FROM trips WHERE {YEAR_SQL} AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY PULocationID ORDER BY Trips DESC, DOLocationID) AS INTEGER)
    AS Rank FROM c
)
SELECT PULocationID, Rank, DOLocationID, Trips FROM r WHERE Rank <= 5
"""


def zone_peak_hours(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, k: int = 3
) -> DataFrame:
    """Per pickup zone, the ``k`` hours of the day with the most pickups (ties to
    the lower hour), as hour-range labels."""
    counts = (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", F.hour(PICKUP).alias("Hour"))
        .agg(F.count("*").alias("Trips"))
    )
    ranked = top_k_per_group(counts, ["PULocationID"], [F.desc("Trips"), F.asc("Hour")], k)
    names = ["Highest_Peak", "Second_Highest_Peak", "Third_Highest_Peak"][:k] + [
        f"Peak_{i}" for i in range(4, k + 1)
    ]
    return ranks_to_columns(ranked, ["PULocationID"], "Rank", hour_label("Hour"), names)


ZONE_PEAK_HOURS_SQL = f"""
WITH c AS (
  SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS h, count(*) AS Trips
  FROM trips WHERE {YEAR_SQL} AND PULocationID IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT PULocationID, CAST(h AS VARCHAR) || '-' || CAST((h + 1) % 24 AS VARCHAR) AS label,
         row_number() OVER (PARTITION BY PULocationID ORDER BY Trips DESC, h) AS rn
  FROM c
)
SELECT PULocationID,
       max(CASE WHEN rn = 1 THEN label END) AS Highest_Peak,
       max(CASE WHEN rn = 2 THEN label END) AS Second_Highest_Peak,
       max(CASE WHEN rn = 3 THEN label END) AS Third_Highest_Peak
FROM r GROUP BY 1
"""


def hourly_zone_pickups(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Per pickup zone and clock hour: trips, passengers and amount charged."""
    return (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", hour_start(PICKUP).alias("Hour_Start"))
        .agg(
            F.count("*").alias("Trips"),
            F.sum("passenger_count").alias("Passengers"),
            F.sum("total_amount").alias("Total_Amount"),
        )
    )


HOURLY_ZONE_PICKUPS_SQL = f"""
SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS Hour_Start, count(*) AS Trips,
       sum(passenger_count) AS Passengers, sum(total_amount) AS Total_Amount
FROM trips WHERE {YEAR_SQL} AND PULocationID IS NOT NULL
GROUP BY 1, 2
"""


def zone_share_of_borough(
    trips: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Each known pickup zone's trips as a share of its borough's trips (a null
    Borough is one group). Counts are taken per zone first; the borough totals
    are a window over those few rows."""
    counts = in_range(trips, start, end).groupBy("PULocationID").agg(F.count("*").alias("Trips"))
    named = lookup(counts, zones, "PULocationID", "LocationID", {"Borough": "Borough"})
    borough_trips = F.sum("Trips").over(Window.partitionBy("Borough"))
    return named.select(
        "PULocationID",
        "Borough",
        "Trips",
        borough_trips.alias("Borough_Trips"),
        (F.col("Trips") / borough_trips).alias("Share"),
    )


ZONE_SHARE_OF_BOROUGH_SQL = f"""
WITH c AS (
  SELECT t.PULocationID, z.Borough, count(*) AS Trips
  FROM trips t JOIN zones z ON t.PULocationID = z.LocationID
  WHERE {YEAR_SQL.replace("tpep", "t.tpep")}
  GROUP BY 1, 2
)
SELECT PULocationID, Borough, Trips, sum(Trips) OVER (PARTITION BY Borough) AS Borough_Trips,
       Trips / sum(Trips) OVER (PARTITION BY Borough) AS Share
FROM c
"""

WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def weekday_hour_trip_pivot(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """A 24-row table: pickups per hour (rows) and weekday (columns Sun ... Sat),
    0 where none."""
    counts = (
        in_range(trips, start, end)
        .groupBy(F.hour(PICKUP).alias("Hour"))
        .agg(*[F.count_if(F.dayofweek(PICKUP) == i + 1).alias(n) for i, n in enumerate(WEEKDAY_NAMES)])
    )
    hours = trips.sparkSession.range(24).select(F.col("id").cast("int").alias("Hour"))
    return (
        hours.join(counts, "Hour", "left")
        .select("Hour", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in WEEKDAY_NAMES])
        .orderBy("Hour")
    )


WEEKDAY_HOUR_TRIP_PIVOT_SQL = f"""
WITH h AS (SELECT CAST(range AS INTEGER) AS Hour FROM range(24)),
c AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS Hour,
         dayofweek(tpep_pickup_datetime) AS d
  FROM trips WHERE {YEAR_SQL}
)
SELECT h.Hour,
  CAST(count(c.d) FILTER (WHERE c.d = 0) AS BIGINT) AS Sun,
  CAST(count(c.d) FILTER (WHERE c.d = 1) AS BIGINT) AS Mon,
  CAST(count(c.d) FILTER (WHERE c.d = 2) AS BIGINT) AS Tue,
  CAST(count(c.d) FILTER (WHERE c.d = 3) AS BIGINT) AS Wed,
  CAST(count(c.d) FILTER (WHERE c.d = 4) AS BIGINT) AS Thu,
  CAST(count(c.d) FILTER (WHERE c.d = 5) AS BIGINT) AS Fri,
  CAST(count(c.d) FILTER (WHERE c.d = 6) AS BIGINT) AS Sat
FROM h LEFT JOIN c ON h.Hour = c.Hour
GROUP BY h.Hour ORDER BY h.Hour
"""


def longest_trips_top_k(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, k: int = 10
) -> DataFrame:
    """The ``k`` trips with the longest recorded distance, ranked 1..k; ties go to
    the earlier pickup, then the other columns ascending with nulls last.

    ``orderBy(...).limit(k)`` plans a take-ordered: every task keeps its own k
    best rows and only those reach the final merge.
    """
    cols = TRIP_COLUMNS
    order = [F.desc("trip_distance"), F.asc_nulls_last(PICKUP)] + [
        F.asc_nulls_last(c) for c in cols if c not in ("trip_distance", PICKUP)
    ]
    best = in_range(trips, start, end).where(F.col("trip_distance").isNotNull()).orderBy(*order).limit(k)
    ranked = best.withColumn("Rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("Rank", *cols).orderBy("Rank")


LONGEST_TRIPS_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trip_distance DESC, tpep_pickup_datetime ASC NULLS LAST,
         VendorID ASC NULLS LAST, tpep_dropoff_datetime ASC NULLS LAST, passenger_count ASC NULLS LAST,
         RatecodeID ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, PULocationID ASC NULLS LAST,
         DOLocationID ASC NULLS LAST, payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST,
         extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST,
         tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST,
         congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST) AS INTEGER) AS Rank,
       *
FROM trips WHERE {YEAR_SQL} AND trip_distance IS NOT NULL
ORDER BY Rank
LIMIT 10
"""


def borough_pair_flows(
    trips: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """The coarse origin-destination matrix: trips, fare sum and mean distance per
    (pickup borough, drop-off borough). IDs that are null or missing from the
    lookup, and zones without a borough, fall in the null borough on their
    side. Pairs of IDs are aggregated first, so the borough lookups join a few
    thousand rows, not the trips."""
    pairs = (
        in_range(trips, start, end)
        .groupBy("PULocationID", "DOLocationID")
        .agg(
            F.count("*").alias("Trips"),
            F.sum("fare_amount").alias("Total_Fare"),
            F.sum("trip_distance").alias("__distance"),
            F.count("trip_distance").alias("__distances"),
        )
    )
    named = lookup(pairs, zones, "PULocationID", "LocationID", {"Borough": "Pickup_Borough"}, "left")
    named = lookup(named, zones, "DOLocationID", "LocationID", {"Borough": "Dropoff_Borough"}, "left")
    return named.groupBy("Pickup_Borough", "Dropoff_Borough").agg(
        F.sum("Trips").alias("Trips"),
        F.sum("Total_Fare").alias("Total_Fare"),
        (F.sum("__distance") / F.sum("__distances")).alias("Mean_Distance"),
    )


BOROUGH_PAIR_FLOWS_SQL = f"""
SELECT pz.Borough AS Pickup_Borough, dz.Borough AS Dropoff_Borough, count(*) AS Trips,
       sum(t.fare_amount) AS Total_Fare, avg(t.trip_distance) AS Mean_Distance
FROM trips t
LEFT JOIN zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN zones dz ON t.DOLocationID = dz.LocationID
WHERE {YEAR_SQL.replace("tpep", "t.tpep")}
GROUP BY 1, 2
"""
