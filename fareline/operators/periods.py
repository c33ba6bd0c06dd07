"""Restricting trips to a pickup period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.time import TimeLike, as_datetime, in_period

PICKUP = "tpep_pickup_datetime"
MONTH_PARTITION = "pickup_month"


def in_range(trips: DataFrame, start: TimeLike, end: TimeLike, ts: str = PICKUP) -> DataFrame:
    """Rows whose ``ts`` lies in ``[start, end)``.

    The range is compared on the raw column so it reaches the Parquet reader.
    On trips landed by the staging job, which carry the ``pickup_month``
    partition column, the matching months are selected too, so only their
    folders are listed and read; the partition column is dropped afterwards.
    """
    rows = trips.where(in_period(ts, start, end))
    if MONTH_PARTITION in trips.columns:
        first = as_datetime(start).strftime("%Y-%m")
        last = (as_datetime(end) - dt.timedelta(microseconds=1)).strftime("%Y-%m")
        month = F.col(MONTH_PARTITION)
        rows = rows.where((month >= first) & (month <= last)).drop(MONTH_PARTITION)
    return rows
