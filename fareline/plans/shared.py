"""One scan of trips for several reports.

``trip_cube`` aggregates trips once by pickup date, pickup hour, pickup ID
and drop-off ID, keeping for every measure its sum and its count of non-null
values. The fixed-period and explicit-period averages, the peak-hour report
and the tip-days report all derive from it exactly (a mean is the sum of sums
over the sum of counts). The cube's size is bounded by days x 24 x observed
zone pairs, not by the number of trips, so the four reports together read
trips once instead of four times.

The derivation needs periods that start at midnight; ``cube_applies`` says
whether a set of report parameters allows it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.money import percentage
from fareline.functions.time import TimeLike, as_datetime, bucket_start, period_label
from fareline.operators.lookups import lookup_both_roles
from fareline.operators.periods import in_range
from fareline.plans import defaults as D
from fareline.plans.reports import check_one_year, peak_hours_from_cells, tip_days_from_cells

PICKUP = "tpep_pickup_datetime"


def trip_cube(trips: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """Trips in ``[start, end)`` aggregated by (day, hour, PULocationID,
    DOLocationID) with trip counts and the sum and non-null count of distance,
    total, passengers and tip percentage."""
    tip_pct = percentage("tip_amount", "fare_amount")
    return (
        in_range(trips, start, end)
        .groupBy(F.to_date(PICKUP).alias("day"), F.hour(PICKUP).alias("hour"), "PULocationID", "DOLocationID")
        .agg(
            F.count("*").alias("trips"),
            F.sum("trip_distance").alias("distance_sum"),
            F.count("trip_distance").alias("distance_n"),
            F.sum("total_amount").alias("total_sum"),
            F.count("total_amount").alias("total_n"),
            F.sum("passenger_count").alias("passengers_sum"),
            F.count("passenger_count").alias("passengers_n"),
            F.sum(tip_pct).alias("tip_pct_sum"),
            F.count(tip_pct).alias("tip_pct_n"),
        )
    )


def _mean(measure: str):
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_n"))


def _days(cube: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    first, last = as_datetime(start).date(), as_datetime(end).date()
    return cube.where((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(last)))


def is_midnight(value: TimeLike) -> bool:
    t = as_datetime(value)
    return t == dt.datetime(t.year, t.month, t.day)


def cube_applies(bounds: Iterable[TimeLike]) -> bool:
    """Whether every range bound and period start falls on a midnight."""
    return all(is_midnight(b) for b in bounds)


def period_averages_by_zone(
    cube: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END,
    days: int = D.PERIOD_DAYS,
) -> DataFrame:
    """``reports.period_averages_by_zone`` from the cube."""
    roles = [("PULocationID", "Zone", "Start"), ("DOLocationID", "Zone", "Destination")]
    named = lookup_both_roles(_days(cube, start, end), zones, "LocationID", roles)
    first = as_datetime(start).date()
    index = F.floor(F.datediff(F.col("day"), F.lit(first)) / F.lit(int(days)))
    interval = F.date_add(F.lit(first), (index * F.lit(int(days))).cast("int")).cast("timestamp_ntz")
    return (
        named.where(F.col("Start") != F.col("Destination"))
        .groupBy(interval.alias("Interval_Start"))
        .agg(_mean("distance").alias("Average_Trip_Distance"), _mean("total").alias("Average_Total_Amount"))
        .orderBy("Interval_Start")
    )


def period_averages_by_location(
    cube: DataFrame, boundaries: Sequence[TimeLike] = tuple(D.PERIOD_BOUNDARIES)
) -> DataFrame:
    """``reports.period_averages_by_location`` from the cube."""
    bounds = sorted(as_datetime(b) for b in boundaries)
    kept = _days(cube, bounds[0], bounds[-1]).where(~F.col("PULocationID").eqNullSafe(F.col("DOLocationID")))
    return (
        kept.groupBy(bucket_start(F.col("day").cast("timestamp_ntz"), bounds).alias("__bucket"))
        .agg(_mean("distance").alias("Average_Trip_Distance"), _mean("total").alias("Average_Total_Amount"))
        .orderBy("__bucket")
        .select(period_label("__bucket").alias("Interval_Start"), "Average_Trip_Distance", "Average_Total_Amount")
    )


def peak_passenger_hours(cube: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, k: int = 3):
    """``reports.peak_passenger_hours`` from the cube."""
    cells = (
        _days(cube, start, end)
        .groupBy(F.dayofweek("day").alias("Day_Of_Week"), F.col("hour").alias("Hour"))
        .agg(_mean("passengers").alias("score"))
    )
    return peak_hours_from_cells(cells, k)


def top_tip_days(
    cube: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END,
    months: Iterable[int] = D.REPORTED_MONTHS, k: int = 5,
) -> DataFrame:
    """``reports.top_tip_days`` from the cube."""
    check_one_year(start, end)
    months = [int(m) for m in months]
    cells = (
        _days(cube, start, end)
        .where(F.month("day").isin(months))
        .groupBy(F.month("day").alias("Month"), F.dayofmonth("day").alias("Day"))
        .agg(_mean("tip_pct").alias("score"))
    )
    return tip_days_from_cells(cells, k)
