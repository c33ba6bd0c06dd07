"""Time-series reports: running totals, day-over-day and month-over-month
changes, sliding and rolling windows, rankings per week and pickup gaps.

Windows run over aggregated rows (one per zone and day, month or week), never
over raw trips, so a window partition is bounded by the calendar, not by
how many trips a hot zone holds. The one report that must look at
consecutive pickups, ``longest_pickup_gap_per_zone``, collapses repeated
times and splits each zone's timeline into hourly slices first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.time import (
    TimeLike,
    epoch_micros,
    from_epoch_micros,
    hour_start,
    seconds_between,
    ts_literal,
    week_start,
)
from fareline.plans import defaults as D
from fareline.operators.periods import in_range
from fareline.plans.summaries import YEAR_SQL

PICKUP = "tpep_pickup_datetime"


def _daily(trips: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    return in_range(trips, start, end).groupBy(F.to_date(PICKUP).alias("Pickup_Date"))


def running_daily_revenue(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Per pickup date: trips, amount charged, and its running total from the first
    of the month."""
    days = _daily(trips, start, end).agg(F.count("*").alias("Trips"), F.sum("total_amount").alias("Day_Amount"))
    month = Window.partitionBy(F.trunc("Pickup_Date", "month")).orderBy("Pickup_Date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.select(
        "Pickup_Date", "Trips", "Day_Amount", F.sum("Day_Amount").over(month).alias("Month_To_Date")
    ).orderBy("Pickup_Date")


RUNNING_DAILY_REVENUE_SQL = f"""
WITH d AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS Pickup_Date, count(*) AS Trips, sum(total_amount) AS Day_Amount
  FROM trips WHERE {YEAR_SQL} GROUP BY 1
)
SELECT Pickup_Date, Trips, Day_Amount,
       sum(Day_Amount) OVER (PARTITION BY date_trunc('month', Pickup_Date) ORDER BY Pickup_Date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Month_To_Date
FROM d ORDER BY Pickup_Date
"""


def day_over_day_trip_change(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Per pickup date: trips, the previous calendar date's trips (0 if none, null
    before the range) and the change. The previous day comes from a join on
    the date, so a gap in the calendar reads as 0, not as the last day seen."""
    days = _daily(trips, start, end).agg(F.count("*").alias("Trips"))
    prev = days.select(F.date_add("Pickup_Date", 1).alias("__next"), F.col("Trips").alias("__prev"))
    first_day = F.to_date(ts_literal(start))
    previous = F.when(
        F.date_sub("Pickup_Date", 1) >= first_day, F.coalesce(F.col("__prev"), F.lit(0).cast("long"))
    )
    return (
        days.join(prev, F.col("Pickup_Date") == F.col("__next"), "left")
        .select("Pickup_Date", "Trips", previous.alias("Previous_Trips"))
        .withColumn("Change", F.col("Trips") - F.col("Previous_Trips"))
        .orderBy("Pickup_Date")
    )


DAY_OVER_DAY_TRIP_CHANGE_SQL = f"""
WITH d AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS Pickup_Date, count(*) AS Trips
  FROM trips WHERE {YEAR_SQL} GROUP BY 1
)
SELECT d.Pickup_Date, d.Trips,
       CASE WHEN d.Pickup_Date - 1 >= DATE '2022-01-01' THEN coalesce(p.Trips, 0) END AS Previous_Trips,
       d.Trips - CASE WHEN d.Pickup_Date - 1 >= DATE '2022-01-01' THEN coalesce(p.Trips, 0) END AS Change
FROM d LEFT JOIN d p ON p.Pickup_Date = d.Pickup_Date - 1
ORDER BY 1
"""


def month_over_month_zone_growth(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Per pickup zone and month: trips, the zone's trips in the preceding calendar
    month (0 if none, null if that month starts before ``start``), and growth."""
    months = (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", F.trunc(F.to_date(PICKUP), "month").alias("__m"))
        .agg(F.count("*").alias("Trips"))
    )
    prev = months.select(
        F.col("PULocationID").alias("__pu"), F.add_months("__m", 1).alias("__next"), F.col("Trips").alias("__prev")
    )
    prev_start = F.add_months("__m", -1).cast("timestamp_ntz")
    previous = F.when(prev_start >= ts_literal(start), F.coalesce(F.col("__prev"), F.lit(0).cast("long")))
    joined = months.join(
        prev, (F.col("PULocationID") == F.col("__pu")) & (F.col("__m") == F.col("__next")), "left"
    ).select("PULocationID", F.year("__m").alias("Year"), F.month("__m").alias("Month"), "Trips",
             previous.alias("Previous_Trips"))
    growth = F.when(F.col("Previous_Trips") != 0, F.col("Trips") / F.col("Previous_Trips") - 1)
    return joined.withColumn("Growth", growth)


MONTH_OVER_MONTH_ZONE_GROWTH_SQL = f"""
WITH m AS (
  SELECT PULocationID, date_trunc('month', tpep_pickup_datetime) AS ms, count(*) AS Trips
  FROM trips WHERE {YEAR_SQL} AND PULocationID IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT m.PULocationID, m.ms, m.Trips,
         CASE WHEN m.ms - INTERVAL 1 MONTH >= TIMESTAMP '2022-01-01' THEN coalesce(p.Trips, 0) END AS Previous_Trips
  FROM m LEFT JOIN m p ON p.PULocationID = m.PULocationID AND p.ms = m.ms - INTERVAL 1 MONTH
)
SELECT PULocationID, CAST(year(ms) AS INTEGER) AS Year, CAST(month(ms) AS INTEGER) AS Month, Trips,
       Previous_Trips, CASE WHEN Previous_Trips <> 0 THEN Trips / Previous_Trips - 1 END AS Growth
FROM j
"""


def sliding_window_trip_counts(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Pickups in hour-long windows starting on every quarter hour; each pickup
    counts in four windows. Pickups are counted per quarter hour first, so only
    those counts are repeated, not the trips."""
    quarter = F.floor(epoch_micros(PICKUP) / F.lit(900_000_000))
    quarters = in_range(trips, start, end).groupBy(quarter.alias("quarter")).agg(F.count("*").alias("n"))
    first = F.explode(F.sequence(F.col("quarter") - 3, F.col("quarter"))).alias("first")
    return (
        quarters.select(first, "n")
        .groupBy("first")
        .agg(F.sum("n").alias("Trips"))
        .select(
            from_epoch_micros(F.col("first") * F.lit(900_000_000)).alias("Window_Start"),
            from_epoch_micros((F.col("first") + 4) * F.lit(900_000_000)).alias("Window_End"),
            "Trips",
        )
        .orderBy("Window_Start")
    )


SLIDING_WINDOW_TRIP_COUNTS_SQL = f"""
WITH q AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS b FROM trips WHERE {YEAR_SQL}
), s AS (
  SELECT b - INTERVAL (15 * k) MINUTE AS Window_Start FROM q, range(4) r(k)
)
SELECT Window_Start, Window_Start + INTERVAL 60 MINUTE AS Window_End, count(*) AS Trips
FROM s GROUP BY 1 ORDER BY 1
"""


def weekly_zone_rankings(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Per week (starting Monday) and pickup zone: trips and the dense rank by
    trips within the week."""
    counts = (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull())
        .groupBy(week_start(PICKUP).alias("Week_Start"), "PULocationID")
        .agg(F.count("*").alias("Trips"))
    )
    rank = F.dense_rank().over(Window.partitionBy("Week_Start").orderBy(F.desc("Trips")))
    return counts.withColumn("Rank", rank)


WEEKLY_ZONE_RANKINGS_SQL = f"""
WITH c AS (
  SELECT CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS Week_Start, PULocationID, count(*) AS Trips
  FROM trips WHERE {YEAR_SQL} AND PULocationID IS NOT NULL GROUP BY 1, 2
)
SELECT Week_Start, PULocationID, Trips,
       CAST(dense_rank() OVER (PARTITION BY Week_Start ORDER BY Trips DESC) AS INTEGER) AS Rank
FROM c
"""


def rolling_7day_average_trips(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Per pickup zone and date with trips: the day's trips and the mean daily trips
    over that date and the six calendar dates before it (missing days add 0)."""
    daily = (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", F.to_date(PICKUP).alias("Pickup_Date"))
        .agg(F.count("*").alias("Trips"))
    )
    day_number = F.unix_date("Pickup_Date")
    week = Window.partitionBy("PULocationID").orderBy(day_number).rangeBetween(-6, 0)
    return daily.withColumn("Rolling_Mean", F.sum("Trips").over(week) / F.lit(7.0))


ROLLING_7DAY_AVERAGE_TRIPS_SQL = f"""
WITH d AS (
  SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS Pickup_Date, count(*) AS Trips
  FROM trips WHERE {YEAR_SQL} AND PULocationID IS NOT NULL GROUP BY 1, 2
)
SELECT PULocationID, Pickup_Date, Trips,
       sum(Trips) OVER (PARTITION BY PULocationID ORDER BY Pickup_Date
                        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS Rolling_Mean
FROM d
"""


def longest_pickup_gap_per_zone(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Per pickup zone with at least two pickups: the longest time between two
    consecutive pickups and the pickup that opens it (earliest on ties).

    Repeated pickup times are first collapsed into one row with a count (a
    partial aggregate, so copies never gather in one task); a time seen twice
    is a gap of 0. Two levels then keep every window small: gaps inside each
    (zone, clock hour) slice come from ``lag`` over the slice's distinct
    times; gaps that cross slices come from each slice's first and last
    pickup, windowed per zone over at most one row per hour.
    """
    times = (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", F.col(PICKUP).alias("ts"))
        .agg(F.count("*").alias("n"))
        .withColumn("slice", hour_start("ts"))
    )
    inner = Window.partitionBy("PULocationID", "slice").orderBy("ts")
    prev = F.lag("ts").over(inner)
    gaps = times.select(
        "PULocationID",
        "slice",
        "ts",
        F.when(
            prev.isNotNull(),
            F.struct((-seconds_between(prev, F.col("ts"))).alias("neg_gap"), prev.alias("gap_start")),
        ).alias("step"),
        F.when(
            F.col("n") > 1, F.struct(F.lit(0).cast("long").alias("neg_gap"), F.col("ts").alias("gap_start"))
        ).alias("repeat"),
    )
    slices = gaps.groupBy("PULocationID", "slice").agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.least(F.min("step"), F.min("repeat")).alias("inner_best"),
    )
    across = Window.partitionBy("PULocationID").orderBy("slice")
    prev_last = F.lag("last").over(across)
    candidates = slices.select(
        "PULocationID",
        "inner_best",
        F.when(
            prev_last.isNotNull(),
            F.struct(
                (-seconds_between(prev_last, F.col("first"))).alias("neg_gap"),
                prev_last.alias("gap_start"),
            ),
        ).alias("cross_best"),
    )
    best = candidates.groupBy("PULocationID").agg(
        F.least(F.min("inner_best"), F.min("cross_best")).alias("best")
    )
    return best.where(F.col("best").isNotNull()).select(
        "PULocationID",
        (-F.col("best.neg_gap")).alias("Gap_Seconds"),
        F.col("best.gap_start").alias("Gap_Start"),
    )


LONGEST_PICKUP_GAP_PER_ZONE_SQL = f"""
WITH g AS (
  SELECT PULocationID,
         lag(tpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime) AS prev,
         tpep_pickup_datetime AS ts
  FROM trips WHERE {YEAR_SQL} AND PULocationID IS NOT NULL
), r AS (
  SELECT PULocationID, CAST(epoch(ts) - epoch(prev) AS BIGINT) AS Gap_Seconds, prev AS Gap_Start,
         row_number() OVER (PARTITION BY PULocationID ORDER BY epoch(ts) - epoch(prev) DESC, prev) AS rn
  FROM g WHERE prev IS NOT NULL
)
SELECT PULocationID, Gap_Seconds, Gap_Start FROM r WHERE rn = 1
"""
