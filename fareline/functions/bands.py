"""Distance bands for the distance histogram."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (inclusive) of the positive distance bands, in miles.
DISTANCE_BAND_EDGES = [1, 2, 5, 10, 20, 50, 100]


def distance_band(distance: Column | str) -> Column:
    """``negative``, ``0``, ``0-1``, ``1-2``, ``2-5``, ``5-10``, ``10-20``, ``20-50``,
    ``50-100`` (lower bound exclusive, upper inclusive), ``100+``; null stays null."""
    d = F.col(distance) if isinstance(distance, str) else distance
    expr = F.when(d < 0, F.lit("negative")).when(d == 0, F.lit("0"))
    lower = 0
    for upper in DISTANCE_BAND_EDGES:
        expr = expr.when(d <= upper, F.lit(f"{lower}-{upper}"))
        lower = upper
    return expr.when(d > DISTANCE_BAND_EDGES[-1], F.lit(f"{DISTANCE_BAND_EDGES[-1]}+"))
