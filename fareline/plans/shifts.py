"""Days on which a zone's daily demand changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.time import TimeLike, as_datetime
from fareline.operators.periods import in_range
from fareline.plans import defaults as D

PICKUP = "tpep_pickup_datetime"


def best_cuts(days: np.ndarray, min_days: int, cost: float) -> list[int]:
    """First days of all stretches but the first, for the cheapest way to cut ``days``.

    A stretch of at least ``min_days`` costs the squared differences from its mean,
    and each cut ``cost`` times the variance of all days. Ways to cut the first
    ``n`` days are built on the best ones for fewer days. Without a gain there is
    no cut.
    """
    n = len(days)
    sums = np.concatenate([[0.0], np.cumsum(days, dtype=np.float64)])
    squares = np.concatenate([[0.0], np.cumsum(days.astype(np.float64) ** 2)])

    def spread(first, end: int):
        return squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)

    whole = spread(0, n)
    price = cost * whole / n
    score, before = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    score[0] = -price
    for end in range(min_days, n + 1):
        first = np.arange(end - min_days + 1)
        total = score[first] + price + spread(first, end)
        before[end] = total.argmin()
        score[end] = total[before[end]]
    if n < 2 * min_days or whole <= score[n] * (1 + 1e-9) + 1e-9:
        return []
    cuts, at = [], before[n]
    while at:
        cuts.append(int(at))
        at = before[at]
    return cuts[::-1]


def zone_demand_shifts(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = "2022-07-01", min_days: int = 28, cost: float = 10.0
) -> DataFrame:
    """Per pickup zone the days from which its daily pickups kept to another level,
    with the mean of the days since the last change and up to the next one.

    ``start`` and ``end`` are midnights. Trips are counted per zone and day first,
    so what is searched in one go is one number for each day of one zone.
    """
    first, last = as_datetime(start), as_datetime(end)
    n_days = (last - first).days
    day = F.datediff(F.to_date(PICKUP), F.lit(first.date()))
    counts = (
        in_range(trips, start, end)
        .where(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", day.alias("day"))
        .agg(F.count("*").alias("n"))
    )

    def shifts(zone: pd.DataFrame) -> pd.DataFrame:
        days = np.zeros(n_days)
        days[zone["day"]] = zone["n"]
        cuts = best_cuts(days, min_days, cost)
        bounds = [0, *cuts, n_days]
        means = [float(days[a:b].mean()) for a, b in zip(bounds, bounds[1:], strict=False)]
        return pd.DataFrame({
            "PULocationID": zone["PULocationID"].iloc[0], "day": cuts, "Before": means[:-1], "After": means[1:],
        })

    found = counts.groupBy("PULocationID").applyInPandas(shifts, "PULocationID long, day int, Before double, After double")
    return found.select("PULocationID", F.date_add(F.lit(first.date()), "day").alias("Change_Day"), "Before", "After")
