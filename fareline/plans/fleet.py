"""Where cars are and how many trips they serve: arrivals against departures,
trips under way at once, and trips that could have shared a car."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.time import TimeLike, epoch_micros, hour_start, in_period
from fareline.operators.periods import in_range
from fareline.plans import defaults as D
from fareline.plans.quality import dedupe_trips
from fareline.plans.summaries import YEAR_SQL

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _hourly_moves(trips: DataFrame, zone: str, ts: str, start: TimeLike, end: TimeLike, name: str) -> DataFrame:
    """Trips per location ID and clock hour at one end of the ride."""
    return (
        trips.where(in_period(ts, start, end) & F.col(zone).isNotNull())
        .groupBy(F.col(zone).alias("LocationID"), hour_start(ts).alias("Hour_Start"))
        .agg(F.count("*").alias(name))
    )


def hourly_zone_car_balance(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Cars arriving in and leaving each zone per clock hour, with the balance of the
    hour and of the day so far.

    A trip leaves its pickup zone at pickup and arrives in its drop-off zone at
    drop-off; each side counts if its own time is in range and its ID is not
    null. Each side is one scan of two columns, counted before the shuffle; the
    running balance then sorts at most 24 rows per zone and day.
    """
    departures = _hourly_moves(trips, "PULocationID", PICKUP, start, end, "Departures")
    arrivals = _hourly_moves(trips, "DOLocationID", DROPOFF, start, end, "Arrivals")
    hours = (
        arrivals.unionByName(departures, allowMissingColumns=True)
        .groupBy("LocationID", "Hour_Start")
        .agg(
            F.coalesce(F.sum("Arrivals"), F.lit(0)).alias("Arrivals"),
            F.coalesce(F.sum("Departures"), F.lit(0)).alias("Departures"),
        )
        .withColumn("Balance", F.col("Arrivals") - F.col("Departures"))
    )
    day_so_far = (
        Window.partitionBy("LocationID", F.to_date("Hour_Start"))
        .orderBy("Hour_Start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return hours.withColumn("Day_Balance", F.sum("Balance").over(day_so_far))


HOURLY_ZONE_CAR_BALANCE_SQL = f"""
WITH moves AS (
  SELECT PULocationID AS LocationID, date_trunc('hour', tpep_pickup_datetime) AS Hour_Start, 0 AS a, 1 AS d
  FROM trips WHERE PULocationID IS NOT NULL AND {YEAR_SQL}
  UNION ALL
  SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 1, 0
  FROM trips WHERE DOLocationID IS NOT NULL
    AND tpep_dropoff_datetime >= TIMESTAMP '2022-01-01' AND tpep_dropoff_datetime < TIMESTAMP '2023-01-01'
), hours AS (
  SELECT LocationID, Hour_Start, CAST(sum(a) AS BIGINT) AS Arrivals, CAST(sum(d) AS BIGINT) AS Departures
  FROM moves GROUP BY 1, 2
)
SELECT h.LocationID, h.Hour_Start, h.Arrivals, h.Departures, h.Arrivals - h.Departures AS Balance,
  (SELECT CAST(sum(e.Arrivals - e.Departures) AS BIGINT) FROM hours e
   WHERE e.LocationID = h.LocationID AND CAST(e.Hour_Start AS DATE) = CAST(h.Hour_Start AS DATE)
     AND e.Hour_Start <= h.Hour_Start) AS Day_Balance
FROM hours h
"""


def peak_trips_under_way(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """For each day, the most trips under way at one moment and the first such moment.

    A trip is under way from its pickup until just before its drop-off. Starts
    and ends are netted per moment, so a car that ends one trip as the next one
    starts counts once. The number carried into a day is the sum of the earlier
    days' nets, so each day is swept on its own: no task holds more than one
    day's distinct moments (86,400 with whole seconds), and the only global
    window runs over one row per calendar day. Days without a start or an end
    that a long trip spans have their carried number as peak, at midnight.
    """
    rides = in_range(trips, start, end).where(F.col(DROPOFF) > F.col(PICKUP))
    changes = (
        rides.groupBy(F.col(PICKUP).alias("moment")).agg(F.count("*").alias("change"))
        .unionByName(rides.groupBy(F.col(DROPOFF).alias("moment")).agg((-F.count("*")).alias("change")))
        .groupBy("moment").agg(F.sum("change").alias("change"))
        .withColumn("Day", F.to_date("moment"))
    )
    by_day = Window.orderBy("Day")
    days = (
        changes.groupBy("Day").agg(F.sum("change").alias("net"))
        .withColumn("after", F.sum("net").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("carried", F.col("after") - F.col("net"))
        .withColumn("next_day", F.lead("Day").over(by_day))
    )
    midnight = F.col("Day").cast("timestamp_ntz")
    sweep = changes.select("Day", "moment", "change").unionByName(
        days.select("Day", midnight.alias("moment"), F.col("carried").alias("change"))
    )
    moments = sweep.groupBy("Day", "moment").agg(F.sum("change").alias("change"))
    in_day = Window.partitionBy("Day").orderBy("moment")
    running = moments.withColumn(
        "Peak", F.sum("change").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    best = F.row_number().over(Window.partitionBy("Day").orderBy(F.desc("Peak"), "moment"))
    busy = running.withColumn("best", best).where((F.col("best") == 1) & (F.col("Peak") > 0))
    spanned = (
        days.where((F.col("after") > 0) & (F.datediff("next_day", "Day") > 1))
        .select(F.explode(F.sequence(F.date_add("Day", 1), F.date_sub("next_day", 1))).alias("Day"), "after")
        .select("Day", F.col("after").alias("Peak"), midnight.alias("Peak_At"))
    )
    return busy.select("Day", "Peak", F.col("moment").alias("Peak_At")).unionByName(spanned)


PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH rides AS (
  SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM trips
  WHERE {YEAR_SQL} AND tpep_dropoff_datetime > tpep_pickup_datetime
), moments AS (
  SELECT DISTINCT p AS m FROM rides
  UNION
  SELECT unnest(generate_series(date_trunc('day', p) + INTERVAL 1 DAY, d, INTERVAL 1 DAY)) FROM rides
), under_way AS (
  SELECT m, count(*) AS n FROM moments JOIN rides ON p <= m AND m < d GROUP BY m
)
SELECT CAST(m AS DATE) AS Day, n AS Peak, m AS Peak_At FROM under_way
QUALIFY row_number() OVER (PARTITION BY CAST(m AS DATE) ORDER BY n DESC, m) = 1
"""


def shared_ride_potential(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, minutes: float = 5
) -> DataFrame:
    """Per pickup zone, its trips and how many could have shared a car: another trip
    between the same two zones was picked up at most ``minutes`` earlier or later.

    Repeated records are one trip. A route is cut into stretches of time, which are
    spread over many tasks. A trip within the limit of a stretch's edge is looked at
    in the next stretch too, so every trip meets its neighbours in time in one sort;
    it is counted in its own stretch only.
    """
    if minutes < 0:
        raise ValueError("minutes must not be negative")
    limit = int(minutes * 60_000_000)
    width = 24 * max(limit, 60_000_000)  # so about one trip in twelve is looked at twice
    stretch = lambda at: F.expr(f"({at} - pmod({at}, {width})) div {width}")
    rides = dedupe_trips(
        in_range(trips, start, end).where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    ).select("PULocationID", "DOLocationID", epoch_micros(PICKUP).alias("at"))
    looked_at = rides.select("*", F.explode(F.sequence(stretch(f"(at - {limit})"), stretch(f"(at + {limit})"))).alias("stretch"))
    route = Window.partitionBy("PULocationID", "DOLocationID", "stretch").orderBy("at")
    near = (F.col("at") - F.lag("at").over(route) <= limit) | (F.lead("at").over(route) - F.col("at") <= limit)
    return (
        looked_at.withColumn("near", near)
        .where(F.col("stretch") == stretch("at"))
        .groupBy("PULocationID")
        .agg(F.count("*").alias("Trips"), F.count_if("near").alias("Shareable"))
    )


SHARED_RIDE_POTENTIAL_SQL = f"""
WITH rides AS (
  SELECT row_number() OVER () AS id, PULocationID AS pu, DOLocationID AS du, tpep_pickup_datetime AS at
  FROM (SELECT DISTINCT * FROM trips
        WHERE {YEAR_SQL} AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
), partnered AS (
  SELECT DISTINCT a.id FROM rides a JOIN rides b
    ON a.pu = b.pu AND a.du = b.du AND a.id <> b.id
   AND b.at BETWEEN a.at - INTERVAL 5 MINUTE AND a.at + INTERVAL 5 MINUTE
)
SELECT pu AS PULocationID, count(*) AS Trips, count(partnered.id) AS Shareable
FROM rides LEFT JOIN partnered USING (id) GROUP BY 1
"""
