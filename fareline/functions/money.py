"""Money and ratio expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100``; null when ``whole`` is zero or either side is null."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(part, F.when(whole != 0, whole)) * F.lit(100.0)


def cents(amount: Column | str) -> Column:
    """Whole cents, rounding half away from zero; null stays null."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.round(amount * F.lit(100.0), 0).cast("long")
