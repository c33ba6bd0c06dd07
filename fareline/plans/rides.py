"""App rides next to metered trips: one table of both, fares on the same way, and
usual travel times between all zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.time import TimeLike, hour_start, month_label, seconds_between
from fareline.operators.lookups import sized_broadcast
from fareline.operators.periods import in_range
from fareline.operators.quantiles import grouped_count_mean_median
from fareline.plans import defaults as D
from fareline.session import checkpoint_root
from fareline.sources.schema import APP_RIDE_SCHEMA, TRIP_COLUMNS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
WAY = ["PULocationID", "DOLocationID"]

#: Trips and rides between two zones that one task sorts together at most.
BUSY_WAY_ROWS = 100_000

#: Columns that trips and app rides share.
RIDE_COLUMNS = [c for c in TRIP_COLUMNS if c in APP_RIDE_SCHEMA.names]


def merge_ride_feeds(
    trips: DataFrame, rides: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """One row per metered trip or app ride: ``Feed``, ``ride_id`` (null for metered
    trips) and the columns both feeds have. Trips that repeat another in all
    columns of the trips table are left out."""
    metered = in_range(trips, start, end).select(*TRIP_COLUMNS).distinct()
    return metered.select(
        F.lit("metered").alias("Feed"), F.lit(None).cast("long").alias("ride_id"), *RIDE_COLUMNS
    ).unionByName(in_range(rides, start, end).select(F.lit("app").alias("Feed"), "ride_id", *RIDE_COLUMNS))


def app_share_by_zone(merged: DataFrame) -> DataFrame:
    """Per month and pickup zone of ``merge_ride_feeds``: rides of each feed and the app's share."""
    counts = merged.groupBy(month_label(PICKUP).alias("Pickup_Month"), "PULocationID").agg(
        F.count_if(F.col("Feed") == "metered").alias("Metered_Trips"),
        F.count_if(F.col("Feed") == "app").alias("App_Rides"),
    )
    return counts.withColumn("App_Share", F.col("App_Rides") / (F.col("App_Rides") + F.col("Metered_Trips")))


APP_SHARE_BY_ZONE_SQL = """
WITH merged AS (
  SELECT 'metered' AS feed, tpep_pickup_datetime AS p, PULocationID FROM (SELECT DISTINCT * FROM trips)
  UNION ALL SELECT 'app', tpep_pickup_datetime, PULocationID FROM app_rides
)
SELECT strftime(p, '%Y-%m') AS Pickup_Month, PULocationID,
  count(*) FILTER (feed = 'metered') AS Metered_Trips, count(*) FILTER (feed = 'app') AS App_Rides,
  count(*) FILTER (feed = 'app') / count(*) AS App_Share
FROM merged
WHERE p >= TIMESTAMP '2022-01-01' AND p < TIMESTAMP '2023-01-01'
GROUP BY 1, 2
"""


def app_ride_price_check(
    rides: DataFrame, trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """For every app ride the latest metered trip with a fare above 0 between the same
    zones whose pickup is not after the ride's own; of several at that time the
    cheapest. All its columns are null where there is none.

    A way is searched in one task. Only a way with more than ``BUSY_WAY_ROWS`` rows is
    cut into clock hours, which are spread over many tasks: there a ride with no trip
    before it in its hour takes the last trip of the hours before.
    """
    known = " AND ".join(f"{zone} IS NOT NULL" for zone in WAY)
    metered = in_range(trips, start, end).where(f"fare_amount > 0 AND {known}")
    booked = in_range(rides, start, end).where(f"ride_id IS NOT NULL AND {known}")
    ways = metered.select(*WAY).unionByName(booked.select(*WAY)).groupBy(*WAY).agg(F.count("*").alias("rows"))
    # At most one row for every BUSY_WAY_ROWS rows of input, so it stays small enough to broadcast.
    busy = F.broadcast(ways.where(F.col("rows") > BUSY_WAY_ROWS))
    events = (
        metered.groupBy(*WAY, PICKUP).agg(F.min("fare_amount").alias("fare"))
        .unionByName(booked.select(*WAY, PICKUP, F.col("fare_amount").alias("fare"), "ride_id"), allowMissingColumns=True)
        .join(busy, WAY, "left")
        .select(*WAY, PICKUP, "fare", "ride_id", F.when(F.col("rows").isNotNull(), hour_start(PICKUP)).alias("hour"))
    )
    time = F.when(F.col("ride_id").isNull(), F.col(PICKUP))
    trip = F.when(F.col("time").isNotNull(), F.struct("time", "fare"))
    so_far = Window.partitionBy(*WAY, "hour").orderBy(PICKUP, F.col("ride_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = events.withColumn("time", time).withColumn("trip", F.last(trip, ignorenulls=True).over(so_far)).where("ride_id IS NOT NULL")
    hours = (
        events.where("hour IS NOT NULL").groupBy(*WAY, "hour")
        .agg(F.max(time).alias("time"), F.max_by("fare", time).alias("fare")).withColumn("trip", trip)
    )
    earlier = Window.partitionBy(*WAY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*WAY, "hour", F.last("trip", ignorenulls=True).over(earlier).alias("carried"))
    found = seen.join(carried, [*WAY, "hour"], "left").withColumn("trip", F.coalesce("trip", "carried"))
    return found.select(
        "ride_id",
        F.col("fare").alias("App_Fare"),
        F.col("trip.time").alias("Metered_Pickup"),
        F.col("trip.fare").alias("Metered_Fare"),
        seconds_between(F.col("trip.time"), PICKUP).alias("Seconds_Before"),
    )


APP_RIDE_PRICE_CHECK_SQL = """
WITH fares AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS t, min(fare_amount) AS fare FROM trips
  WHERE fare_amount > 0 AND tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'
  GROUP BY ALL
)
SELECT r.ride_id, r.fare_amount AS App_Fare, f.t AS Metered_Pickup, f.fare AS Metered_Fare,
  CAST(epoch(r.tpep_pickup_datetime) - epoch(f.t) AS BIGINT) AS Seconds_Before
FROM app_rides r ASOF LEFT JOIN fares f
  ON r.PULocationID = f.PULocationID AND r.DOLocationID = f.DOLocationID AND r.tpep_pickup_datetime >= f.t
WHERE r.tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND r.tpep_pickup_datetime < TIMESTAMP '2023-01-01'
"""

#: A chain's cost is one whole number: its half seconds times this, plus its links.
#: Costs add up along a chain, and the smallest one is quickest with the fewest links.
LINKS_PER_HALF_SECOND = 1 << 20


def zone_travel_times(
    rides: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, min_rides: int = 3
) -> DataFrame:
    """Usual seconds from every zone to every other one it can be reached from.

    Zones with ``min_rides`` rides from one to the other are linked, by the exact
    median of their ride times. A chain follows links without waits; ``Links`` is
    the fewest of any chain of the least time and ``Direct_Seconds`` the link's own
    time, null where there is none. Rides that end before they start, or at once,
    do not count.

    Chains grow by one link a step, and only those that became quicker in the
    step before are followed. After the medians the work depends on the number of
    zones alone.
    """
    checkpoint_root(rides.sparkSession)
    timed = in_range(rides, start, end).where((F.col(DROPOFF) > F.col(PICKUP)) & (F.col(WAY[0]) != F.col(WAY[1])))
    usual = grouped_count_mean_median(timed.select(*WAY, seconds_between(PICKUP, DROPOFF).alias("seconds")), WAY, "seconds")
    usual = usual.where(F.col("count") >= min_rides)
    links = usual.select(*WAY, ((F.col("median") * 2).cast("long") * LINKS_PER_HALF_SECOND + 1).alias("cost")).checkpoint()
    onward = sized_broadcast(links.select(F.col(WAY[0]).alias(WAY[1]), F.col(WAY[1]).alias("next"), F.col("cost").alias("more")))
    best = changed = links
    while not changed.isEmpty():
        longer = changed.join(onward, WAY[1]).where(F.col("next") != F.col(WAY[0]))
        longer = longer.groupBy(WAY[0], F.col("next").alias(WAY[1])).agg(F.min(F.col("cost") + F.col("more")).alias("new"))
        best = best.join(longer, WAY, "full").select(
            *WAY, F.least("cost", "new").alias("cost"), F.coalesce(F.col("new") < F.col("cost"), F.col("cost").isNull()).alias("quicker")
        ).checkpoint()
        changed = best.where("quicker").drop("quicker")
        best = best.drop("quicker")
    direct = links.select(*WAY, F.col("cost").alias("direct"))
    seconds = [F.floor(F.col(c) / LINKS_PER_HALF_SECOND) / 2 for c in ("cost", "direct")]
    return best.join(direct, WAY, "left").select(
        *WAY,
        seconds[0].alias("Seconds"),
        (F.col("cost") % LINKS_PER_HALF_SECOND).cast("int").alias("Links"),
        seconds[1].alias("Direct_Seconds"),
    )
