"""Time axis expressions on ``timestamp_ntz`` columns.

Pickup times are wall-clock times without a zone. Literals are cast to
``timestamp_ntz`` too, so results never depend on the session time zone, and
range predicates compare the raw column with literals so they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = str | dt.datetime | dt.date


def ts_literal(value: TimeLike) -> Column:
    """A ``timestamp_ntz`` literal from text, a date or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def as_datetime(value: TimeLike) -> dt.datetime:
    """Python form of a bound, for checks made while building a plan."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def epoch_micros(ts: Column | str) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``.

    Built from the date and time fields, so no time zone is involved: Spark's
    ``timestamp_diff``/``timestamp_add`` pass ``timestamp_ntz`` values through
    the session zone, which moves wall-clock times that fall in a daylight
    saving gap by an hour.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(_MICROS_PER_DAY)
        + F.hour(ts).cast("long") * F.lit(_MICROS_PER_HOUR)
        + F.minute(ts).cast("long") * F.lit(_MICROS_PER_MINUTE)
        + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    )


def from_epoch_micros(micros: Column) -> Column:
    """The ``timestamp_ntz`` at ``micros`` wall-clock microseconds since 1970-01-01;
    inverse of ``epoch_micros``."""
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rest = micros - day * F.lit(_MICROS_PER_DAY)
    date = F.date_from_unix_date(day.cast("int"))
    seconds = (rest % F.lit(_MICROS_PER_MINUTE)).cast("decimal(18,0)") / F.lit(1_000_000)
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(rest / F.lit(_MICROS_PER_HOUR)).cast("int"),
        F.floor((rest % F.lit(_MICROS_PER_HOUR)) / F.lit(_MICROS_PER_MINUTE)).cast("int"),
        seconds.cast("decimal(8,6)"),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (wall clock), rounded down."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000))


def add_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` plus a number of seconds, on the wall clock."""
    return from_epoch_micros(epoch_micros(ts) + seconds.cast("long") * F.lit(1_000_000))


def in_period(ts: Column | str, start: TimeLike, end: TimeLike) -> Column:
    """Half-open range ``start <= ts < end``; null times fall outside."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ts_literal(start)) & (ts < ts_literal(end))


def period_start(ts: Column | str, origin: TimeLike, days: int) -> Column:
    """Start of the fixed-width period holding ``ts``; periods begin at ``origin``
    and every ``days`` days after it (a tumbling window anchored on ``origin``)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    width = int(days) * _MICROS_PER_DAY
    origin_micros = epoch_micros(ts_literal(origin))
    periods = F.floor((epoch_micros(ts) - origin_micros) / F.lit(width))
    return from_epoch_micros(origin_micros + periods * F.lit(width))


def bucket_start(ts: Column | str, boundaries: Sequence[TimeLike]) -> Column:
    """Greatest boundary at or before ``ts``; null before the first boundary and at or
    after the last, which only closes the final period."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    bounds = sorted(as_datetime(b) for b in boundaries)
    if len(bounds) < 2:
        raise ValueError("need at least two boundaries")
    expr = None
    for lower in reversed(bounds[:-1]):
        cond = ts >= ts_literal(lower)
        expr = F.when(cond, ts_literal(lower)) if expr is None else expr.when(cond, ts_literal(lower))
    return F.when(ts < ts_literal(bounds[-1]), expr)


def period_label(ts: Column | str) -> Column:
    """A period boundary as text, ``yyyy-MM-dd HH:mm:ss``, in every session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def month_label(ts: Column | str) -> Column:
    """The calendar month of ``ts`` as text, ``yyyy-MM``, in every session time zone."""
    return F.substring(period_label(ts), 1, 7)


def hour_label(hour: Column | str) -> Column:
    """Hour range label, unpadded and wrapping at midnight: ``8-9``, ``23-0``.
    A null hour gives a null label."""
    hour = F.col(hour) if isinstance(hour, str) else hour
    return F.concat(hour.cast("string"), F.lit("-"), ((hour + 1) % 24).cast("string"))


def week_start(ts: Column | str) -> Column:
    """Monday of the week holding ``ts``, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the clock hour, staying ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from ``start`` to ``end``; negative when ``end`` is earlier."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(60_000_000.0)



def wall_clock_instant(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` as the zoned ``timestamp`` of the same wall-clock time in
    UTC, whatever the session time zone. Event-time watermarks need a zoned
    timestamp; hour and minute boundaries are the same in both."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(epoch_micros(ts))


def wall_clock(instant: Column | str) -> Column:
    """Inverse of ``wall_clock_instant``: back to ``timestamp_ntz``."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    return from_epoch_micros(F.unix_micros(instant))
