"""Zone enrichment and validation: trips with zone names, trips the zone lookup
cannot place, per-destination best tips, and the validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.time import TimeLike, in_period
from fareline.operators.lookups import lookup
from fareline.operators.periods import in_range
from fareline.operators.ranking import rows_at_group_max
from fareline.plans import defaults as D
from fareline.plans.reports import with_zone_names
from fareline.sources.schema import TRIP_COLUMNS

PICKUP = "tpep_pickup_datetime"


def _zone_presence(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips plus two flags telling whether each location ID is in the lookup."""
    ids = zones.where(F.col("LocationID").isNotNull()).select("LocationID", F.lit(True).alias("known"))
    out = lookup(trips, ids, "PULocationID", "LocationID", {"known": "__pu_known"}, "left")
    return lookup(out, ids, "DOLocationID", "LocationID", {"known": "__do_known"}, "left")


def trips_without_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup or drop-off ID is null or absent from the lookup, with the
    failing role: ``pickup``, ``dropoff`` or ``both``. With the zone-named trips
    this covers every trip exactly once."""
    flagged = _zone_presence(trips, zones)
    pu_bad, do_bad = F.col("__pu_known").isNull(), F.col("__do_known").isNull()
    role = F.when(pu_bad & do_bad, "both").when(pu_bad, "pickup").when(do_bad, "dropoff")
    return flagged.where(pu_bad | do_bad).select(*TRIP_COLUMNS, role.alias("missing_role"))


TRIPS_WITHOUT_ZONE_SQL = """
SELECT t.*,
  CASE WHEN pz.LocationID IS NULL AND dz.LocationID IS NULL THEN 'both'
       WHEN pz.LocationID IS NULL THEN 'pickup' ELSE 'dropoff' END AS missing_role
FROM trips t
LEFT JOIN zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN zones dz ON t.DOLocationID = dz.LocationID
WHERE pz.LocationID IS NULL OR dz.LocationID IS NULL
"""

TRIPS_WITH_ZONE_NAMES_SQL = """
SELECT t.*, pz.Zone AS Start, dz.Zone AS Destination
FROM trips t
JOIN zones pz ON t.PULocationID = pz.LocationID
JOIN zones dz ON t.DOLocationID = dz.LocationID
"""


def max_tip_trips_per_destination(
    trips: DataFrame, zones: DataFrame, start: TimeLike = D.MONTH_START, end: TimeLike = D.MONTH_END
) -> DataFrame:
    """For every destination zone name, all trips in range at that name's highest
    tip; IDs sharing a name form one group and a null name is left out."""
    named = with_zone_names(in_range(trips, start, end), zones)
    return rows_at_group_max(named.where(F.col("Destination").isNotNull()), ["Destination"], "tip_amount")


MAX_TIP_TRIPS_PER_DESTINATION_SQL = """
WITH named AS (
  SELECT t.*, pz.Zone AS Start, dz.Zone AS Destination
  FROM trips t
  JOIN zones pz ON t.PULocationID = pz.LocationID
  JOIN zones dz ON t.DOLocationID = dz.LocationID
  WHERE t.tpep_pickup_datetime >= TIMESTAMP '2022-03-01'
    AND t.tpep_pickup_datetime < TIMESTAMP '2022-04-01'
    AND dz.Zone IS NOT NULL
)
SELECT n.* FROM named n
JOIN (SELECT Destination, max(tip_amount) AS m FROM named GROUP BY 1) x
  ON n.Destination = x.Destination AND n.tip_amount = x.m
"""


def classify_trips(
    trips: DataFrame, zones: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END
) -> DataFrame:
    """Every trip with ``reason``, the first rule it fails, or null when clean:
    ``out_of_period``, ``dropoff_before_pickup``, ``unknown_zone``. Outliers
    (huge tolls, zero distance, negative amounts) are not rejected."""
    flagged = _zone_presence(trips, zones)
    reason = (
        F.when(~F.coalesce(in_period(PICKUP, start, end), F.lit(False)), "out_of_period")
        .when(F.col("tpep_dropoff_datetime") < F.col(PICKUP), "dropoff_before_pickup")
        .when(F.col("__pu_known").isNull() | F.col("__do_known").isNull(), "unknown_zone")
    )
    return flagged.select(*TRIP_COLUMNS, reason.alias("reason"))


VALIDATE_TRIPS_SQL = """
SELECT t.*,
  CASE WHEN NOT coalesce(t.tpep_pickup_datetime >= TIMESTAMP '2022-01-01'
                         AND t.tpep_pickup_datetime < TIMESTAMP '2023-01-01', false) THEN 'out_of_period'
       WHEN t.tpep_dropoff_datetime < t.tpep_pickup_datetime THEN 'dropoff_before_pickup'
       WHEN pz.LocationID IS NULL OR dz.LocationID IS NULL THEN 'unknown_zone' END AS reason
FROM trips t
LEFT JOIN zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN zones dz ON t.DOLocationID = dz.LocationID
"""
