"""The six trip reports.

* ``max_tip_trips``                -- best-tipped trips to one destination zone.
* ``monthly_max_toll_trips``       -- each month's single highest-toll trip.
* ``period_averages_by_zone``      -- means per fixed-width period, zone names differ.
* ``period_averages_by_location``  -- means per explicit period, location IDs differ.
* ``peak_passenger_hours``         -- per weekday, hours with the most riders per trip.
* ``top_tip_days``                 -- per month, days with the best mean tip percentage.

Each plans a single pass over trips (``max_tip_trips`` adds a scalar subquery
over the same pruned scan) with the pickup range pushed to the Parquet reader,
lookups broadcast after a size check, and no Python in the execution path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.money import percentage
from fareline.functions.time import (
    TimeLike,
    as_datetime,
    bucket_start,
    hour_label,
    period_label,
    period_start,
)
from fareline.operators.lookups import lookup_both_roles
from fareline.operators.periods import in_range
from fareline.operators.ranking import (
    best_row_per_group,
    ranks_to_columns,
    rows_at_max,
    top_k_per_group,
)
from fareline.plans import defaults as D
from fareline.sources.schema import TRIP_COLUMNS

PICKUP = "tpep_pickup_datetime"
_MICROSECOND = dt.timedelta(microseconds=1)
PEAK_NAMES = ["Highest_Peak", "Second_Highest_Peak", "Third_Highest_Peak"]


def with_zone_names(trips: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """The 19 trip columns followed by ``Start`` (pickup zone name) and
    ``Destination`` (drop-off zone name). Inner: a trip whose either ID is null
    or unknown is left out."""
    roles = [("PULocationID", "Zone", "Start"), ("DOLocationID", "Zone", "Destination")]
    return lookup_both_roles(trips.select(*TRIP_COLUMNS), zones, "LocationID", roles, how)


def max_tip_trips(
    trips: DataFrame,
    zones: DataFrame,
    start: TimeLike = D.MONTH_START,
    end: TimeLike = D.MONTH_END,
    destination: str = D.DESTINATION,
) -> DataFrame:
    """Every trip picked up in ``[start, end)`` and ending in the zone named exactly
    ``destination`` whose tip equals the largest such tip.

    The zone joins come before the maximum, so a trip with an unknown pickup
    zone cannot win. Ties and repeated rows are all returned.
    """
    named = with_zone_names(in_range(trips, start, end), zones)
    candidates = named.where(F.col("Destination") == F.lit(destination))
    return rows_at_max(candidates, "tip_amount")


MAX_TIP_TRIPS_SQL = """
WITH named AS (
  SELECT t.*, pz.Zone AS Start, dz.Zone AS Destination
  FROM trips t
  JOIN zones pz ON t.PULocationID = pz.LocationID
  JOIN zones dz ON t.DOLocationID = dz.LocationID
  WHERE t.tpep_pickup_datetime >= TIMESTAMP '2022-03-01'
    AND t.tpep_pickup_datetime < TIMESTAMP '2022-04-01'
), candidates AS (
  SELECT * FROM named WHERE Destination = 'Harbor Flats'
)
SELECT * FROM candidates
WHERE tip_amount = (SELECT max(tip_amount) FROM candidates)
"""


def monthly_max_toll_trips(
    trips: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """One trip per calendar month: the highest non-zero toll (negative tolls count).

    Ties go to the earliest pickup, then the other columns in schema order,
    ascending with nulls last. Zone names are added after the choice, so a
    winner with an unknown zone removes its month rather than promoting the
    runner-up.
    """
    candidates = in_range(trips, start, end).where(F.col("tolls_amount") != 0)
    order = [("tolls_amount", "desc"), (PICKUP, "asc")] + [
        (c, "asc") for c in TRIP_COLUMNS if c not in ("tolls_amount", PICKUP)
    ]
    best = best_row_per_group(candidates, [F.year(PICKUP), F.month(PICKUP)], order)
    return with_zone_names(best.select(*TRIP_COLUMNS), zones)


MONTHLY_MAX_TOLL_TRIPS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY year(tpep_pickup_datetime), month(tpep_pickup_datetime)
    ORDER BY tolls_amount DESC, tpep_pickup_datetime ASC NULLS LAST,
      VendorID ASC NULLS LAST, tpep_dropoff_datetime ASC NULLS LAST,
      passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, RatecodeID ASC NULLS LAST,
      store_and_fwd_flag ASC NULLS LAST, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST,
      payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST,
      mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
      total_amount ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST
  ) AS rn
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01'
    AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'
    AND tolls_amount <> 0
)
SELECT r.VendorID, r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.passenger_count,
  r.trip_distance, r.RatecodeID, r.store_and_fwd_flag, r.PULocationID, r.DOLocationID,
  r.payment_type, r.fare_amount, r.extra, r.mta_tax, r.tip_amount, r.tolls_amount,
  r.improvement_surcharge, r.total_amount, r.congestion_surcharge, r.airport_fee,
  pz.Zone AS Start, dz.Zone AS Destination
FROM ranked r
JOIN zones pz ON r.PULocationID = pz.LocationID
JOIN zones dz ON r.DOLocationID = dz.LocationID
WHERE rn = 1
ORDER BY r.tpep_pickup_datetime
"""


def period_averages_by_zone(
    trips: DataFrame,
    zones: DataFrame,
    start: TimeLike = D.YEAR_START,
    end: TimeLike = D.YEAR_END,
    days: int = D.PERIOD_DAYS,
) -> DataFrame:
    """Mean distance and mean total per ``days``-day period from ``start``, over trips
    whose pickup and drop-off zone names differ exactly.

    Unknown or null IDs drop the trip (inner lookups); a null name drops it
    too, and different IDs sharing one name count as the same zone.
    """
    named = with_zone_names(in_range(trips, start, end), zones)
    moved = named.where(F.col("Start") != F.col("Destination"))
    return (
        moved.groupBy(period_start(PICKUP, start, days).alias("Interval_Start"))
        .agg(
            F.avg("trip_distance").alias("Average_Trip_Distance"),
            F.avg("total_amount").alias("Average_Total_Amount"),
        )
        .orderBy("Interval_Start")
    )


PERIOD_AVERAGES_BY_ZONE_SQL = """
SELECT TIMESTAMP '2022-01-01' + to_seconds(CAST(floor(
         (epoch(t.tpep_pickup_datetime) - epoch(TIMESTAMP '2022-01-01')) / 1296000) * 1296000 AS BIGINT))
         AS Interval_Start,
       avg(t.trip_distance) AS Average_Trip_Distance,
       avg(t.total_amount) AS Average_Total_Amount
FROM trips t
JOIN zones pz ON t.PULocationID = pz.LocationID
JOIN zones dz ON t.DOLocationID = dz.LocationID
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2022-01-01'
  AND t.tpep_pickup_datetime < TIMESTAMP '2023-01-01'
  AND pz.Zone <> dz.Zone
GROUP BY 1
ORDER BY 1
"""


def period_averages_by_location(
    trips: DataFrame, boundaries: Sequence[TimeLike] = tuple(D.PERIOD_BOUNDARIES)
) -> DataFrame:
    """Mean distance and mean total per explicit period, over trips whose pickup and
    drop-off location IDs are distinct (null counts as a value: one null keeps
    the trip, two nulls drop it). No zone lookup, so unknown IDs stay.

    ``boundaries`` ascend; each but the last starts a period ending at the next.
    ``Interval_Start`` is the boundary as ``yyyy-MM-dd HH:mm:ss`` text.
    """
    bounds = sorted(as_datetime(b) for b in boundaries)
    kept = in_range(trips, bounds[0], bounds[-1]).where(~F.col("PULocationID").eqNullSafe(F.col("DOLocationID")))
    return (
        kept.groupBy(bucket_start(PICKUP, bounds).alias("__bucket"))
        .agg(
            F.avg("trip_distance").alias("Average_Trip_Distance"),
            F.avg("total_amount").alias("Average_Total_Amount"),
        )
        .orderBy("__bucket")
        .select(
            period_label("__bucket").alias("Interval_Start"),
            "Average_Trip_Distance",
            "Average_Total_Amount",
        )
    )


def _bucket_case_sql(boundaries) -> str:
    bounds = sorted(as_datetime(b) for b in boundaries)
    arms = " ".join(
        f"WHEN tpep_pickup_datetime >= TIMESTAMP '{b:%Y-%m-%d %H:%M:%S}' THEN TIMESTAMP '{b:%Y-%m-%d %H:%M:%S}'"
        for b in reversed(bounds[:-1])
    )
    return f"CASE {arms} END"


PERIOD_AVERAGES_BY_LOCATION_SQL = f"""
SELECT strftime(bucket, '%Y-%m-%d %H:%M:%S') AS Interval_Start,
       avg(trip_distance) AS Average_Trip_Distance,
       avg(total_amount) AS Average_Total_Amount
FROM (
  SELECT {_bucket_case_sql(D.PERIOD_BOUNDARIES)} AS bucket, trip_distance, total_amount
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01'
    AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'
    AND PULocationID IS DISTINCT FROM DOLocationID
)
GROUP BY bucket
ORDER BY bucket
"""


def _rank_names(k: int, named: Sequence[str], prefix: str) -> list[str]:
    return [named[i] if i < len(named) else f"{prefix}{i + 1}" for i in range(k)]


def peak_passenger_hours(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, k: int = 3
) -> DataFrame:
    """Per weekday (1 = Sunday ... 7 = Saturday), the ``k`` pickup hours with the
    highest mean passenger count per trip, as labels such as ``8-9`` or ``23-0``.

    Null scores rank last and ties go to the lower hour; a weekday with fewer
    hours has nulls in the missing ranks.
    """
    cells = (
        in_range(trips, start, end)
        .groupBy(F.dayofweek(PICKUP).alias("Day_Of_Week"), F.hour(PICKUP).alias("Hour"))
        .agg(F.avg("passenger_count").alias("score"))
    )
    return peak_hours_from_cells(cells, k)


def peak_hours_from_cells(cells: DataFrame, k: int = 3) -> DataFrame:
    """The peak-hour report from ``(Day_Of_Week, Hour, score)`` cells."""
    ranked = top_k_per_group(cells, ["Day_Of_Week"], [F.desc_nulls_last("score"), F.asc("Hour")], k)
    names = _rank_names(k, PEAK_NAMES, "Peak_")
    return ranks_to_columns(ranked, ["Day_Of_Week"], "Rank", hour_label("Hour"), names).orderBy(
        "Day_Of_Week"
    )


PEAK_PASSENGER_HOURS_SQL = """
WITH cells AS (
  SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS dow,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS h,
         avg(passenger_count) AS score
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01'
    AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'
  GROUP BY 1, 2
), ranked AS (
  SELECT dow, CAST(h AS VARCHAR) || '-' || CAST((h + 1) % 24 AS VARCHAR) AS label,
         row_number() OVER (PARTITION BY dow ORDER BY score DESC NULLS LAST, h) AS rn
  FROM cells
)
SELECT dow AS Day_Of_Week,
       max(CASE WHEN rn = 1 THEN label END) AS Highest_Peak,
       max(CASE WHEN rn = 2 THEN label END) AS Second_Highest_Peak,
       max(CASE WHEN rn = 3 THEN label END) AS Third_Highest_Peak
FROM ranked
GROUP BY dow
ORDER BY dow
"""


def top_tip_days(
    trips: DataFrame,
    start: TimeLike = D.YEAR_START,
    end: TimeLike = D.YEAR_END,
    months: Iterable[int] = D.REPORTED_MONTHS,
    k: int = 5,
) -> DataFrame:
    """Per reported month, the ``k`` days of the month with the highest mean tip
    percentage per trip (``tip / fare * 100``, a mean of ratios).

    A zero or null fare gives a null ratio, skipped by the mean; a day with
    only null ratios ranks last. Ties go to the lower day. The output has no
    year, so a range spanning two calendar years is refused.
    """
    check_one_year(start, end)
    months = [int(m) for m in months]
    cells = (
        in_range(trips, start, end)
        .where(F.month(PICKUP).isin(months))
        .groupBy(F.month(PICKUP).alias("Month"), F.dayofmonth(PICKUP).alias("Day"))
        .agg(F.avg(percentage("tip_amount", "fare_amount")).alias("score"))
    )
    return tip_days_from_cells(cells, k)


def check_one_year(start: TimeLike, end: TimeLike) -> None:
    """Refuse a range spanning two calendar years (the tip-days output has no year)."""
    first, last = as_datetime(start), as_datetime(end)
    if first.year != (last - _MICROSECOND).year:
        raise ValueError("top_tip_days needs a range inside one calendar year")


def tip_days_from_cells(cells: DataFrame, k: int = 5) -> DataFrame:
    """The tip-days report from ``(Month, Day, score)`` cells."""
    ranked = top_k_per_group(cells, ["Month"], [F.desc_nulls_last("score"), F.asc("Day")], k)
    names = [f"Top{i}" for i in range(1, k + 1)]
    return ranks_to_columns(ranked, ["Month"], "Rank", "Day", names).orderBy("Month")


TOP_TIP_DAYS_SQL = """
WITH cells AS (
  SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS m,
         CAST(day(tpep_pickup_datetime) AS INTEGER) AS d,
         avg(tip_amount / NULLIF(fare_amount, 0) * 100) AS score
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01'
    AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'
    AND month(tpep_pickup_datetime) IN (1, 2, 3, 4, 5, 6)
  GROUP BY 1, 2
), ranked AS (
  SELECT m, d, row_number() OVER (PARTITION BY m ORDER BY score DESC NULLS LAST, d) AS rn
  FROM cells
)
SELECT m AS Month,
       max(CASE WHEN rn = 1 THEN d END) AS Top1,
       max(CASE WHEN rn = 2 THEN d END) AS Top2,
       max(CASE WHEN rn = 3 THEN d END) AS Top3,
       max(CASE WHEN rn = 4 THEN d END) AS Top4,
       max(CASE WHEN rn = 5 THEN d END) AS Top5
FROM ranked
GROUP BY m
ORDER BY m
"""
