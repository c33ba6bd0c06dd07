"""Exact quantiles of one column without gathering the column in one place.

Spark's exact ``percentile`` merges a map of every distinct value into a
single task. Here each wanted rank is found by narrowing instead: a
``percentile_approx`` pass (a mergeable summary with a guaranteed rank error)
brackets the rank, a counting pass fixes how many values lie below the
bracket, and the bracket shrinks by a large factor per round. All ranks share
the rounds: one summary job and one counting job per round serve every rank.
Once every bracket holds few rows (or cannot shrink because it holds few
distinct values), one job counts each distinct value inside each bracket
(copies collapse before the shuffle), runs a cumulative count per bracket and
reads the exact ranks. After the first round only the rows inside the
brackets are kept (checkpointed), so the source is read a fixed number of
times however many rounds run. Only a handful of numbers per round reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.session import checkpoint_root

# Summary accuracy of the narrowing passes: rank error at most count / ACCURACY.
ACCURACY = 20_000
# A bracket holding at most this many rows is numbered directly.
SMALL_BAND = 50_000


@dataclass
class _Bracket:
    rank: int  # wanted 0-based rank among all values
    lo: float | None = None  # bracket bounds (inclusive); None = unbounded
    hi: float | None = None
    below: int = 0  # values under the bracket
    size: int = 0  # values inside the bracket
    value: float | None = None  # found early when the bracket collapses to one value
    stuck: bool = False  # the bracket stopped shrinking

    def inside(self, v: Column) -> Column:
        cond = F.lit(True)
        if self.lo is not None:
            cond = cond & (v >= F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (v <= F.lit(self.hi))
        return cond


def kth_smallest(values: DataFrame, column: str, ranks: Sequence[int], count: int) -> dict[int, float]:
    """The values at the given 0-based ``ranks`` of the non-null ``column``;
    ``count`` is the number of non-null values."""
    v = F.col(column)
    checkpoint_root(values.sparkSession)
    brackets = [_Bracket(rank=k, size=count) for k in sorted(set(ranks))]
    margin = 2.0 / ACCURACY
    while True:
        active = [b for b in brackets if b.value is None and not b.stuck and b.size > SMALL_BAND]
        if not active:
            break
        sketches = []
        for i, b in enumerate(active):
            q = (b.rank - b.below + 0.5) / b.size
            probs = [max(q - margin, 0.0), min(q + margin, 1.0)]
            sketches.append(F.percentile_approx(F.when(b.inside(v), v), probs, ACCURACY).alias(f"q{i}"))
        bounds = values.agg(*sketches).first()
        counts = []
        for i, b in enumerate(active):
            lo, hi = bounds[f"q{i}"]
            counts.append(F.count_if(b.inside(v) & (v < F.lit(lo))).alias(f"u{i}"))
            counts.append(F.count_if(b.inside(v) & (v >= F.lit(lo)) & (v <= F.lit(hi))).alias(f"n{i}"))
        tallies = values.agg(*counts).first()
        progressed = False
        for i, b in enumerate(active):
            lo, hi = bounds[f"q{i}"]
            under, inside = tallies[f"u{i}"], tallies[f"n{i}"]
            if not (under <= b.rank - b.below < under + inside) or inside >= b.size:
                b.stuck = True  # few distinct values: resolved by counting them below
                continue
            progressed = True
            if lo == hi:
                b.value = float(lo)
                continue
            b.lo, b.hi, b.below, b.size = float(lo), float(hi), b.below + under, inside
        if not progressed:
            break
        # Later rounds need only the rows inside the brackets: keep them once
        # (a small fraction of the column) instead of reading the source again.
        open_brackets = [b for b in brackets if b.value is None]
        if open_brackets:
            keep = F.lit(False)
            for b in open_brackets:
                keep = keep | b.inside(v)
            values = values.where(keep).checkpoint()
    pending = [b for b in brackets if b.value is None]
    if pending:
        tagged = None
        for i, b in enumerate(pending):
            part = values.where(b.inside(v)).select(F.lit(i).alias("__b"), v.alias("__v"))
            tagged = part if tagged is None else tagged.unionByName(part)
        counts = tagged.groupBy("__b", "__v").agg(F.count("*").alias("__c"))
        upto = F.sum("__c").over(
            Window.partitionBy("__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        wanted = F.lit(None).cast("long")
        for i, b in enumerate(pending):
            wanted = F.when(F.col("__b") == i, F.lit(b.rank - b.below)).otherwise(wanted)
        hits = (
            counts.withColumn("__upto", upto)
            .where((F.col("__upto") > wanted) & (F.col("__upto") - F.col("__c") <= wanted))
            .collect()
        )
        found = {int(r["__b"]): float(r["__v"]) for r in hits}
        for i, b in enumerate(pending):
            b.value = found[i]
    return {b.rank: b.value for b in brackets}


def exact_percentiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> list[float | None]:
    """Exact percentiles of ``column`` with linear interpolation between the two
    nearest ranks (position ``(n - 1) * p``), as Spark's ``percentile`` and the
    SQL ``percentile_cont`` define them. Nulls are ignored; no values gives
    None."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return [None for _ in probabilities]
    positions = [(n - 1) * float(p) for p in probabilities]
    ranks = set()
    for pos in positions:
        ranks.add(math.floor(pos))
        ranks.add(min(math.floor(pos) + 1, n - 1))
    at = kth_smallest(values, "v", sorted(ranks), n)
    out = []
    for pos in positions:
        low = math.floor(pos)
        frac = pos - low
        value = at[low]
        if frac > 0:
            value = value + (at[min(low + 1, n - 1)] - value) * frac
        out.append(value)
    return out


def grouped_count_mean_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: the number of non-null ``value``s, their mean and their exact
    median (the mean of the two middle values for an even count).

    Each distinct value is counted per group first (a partial aggregate, so
    repeated values never travel one by one); one window per group, sorted by
    value, then runs over the group's distinct values only and can spill to
    disk, unlike a median buffer that must hold the group in memory.
    """
    keys = list(keys)
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(*keys, v.alias("__v")).agg(F.count("*").alias("__c"))
    ordered = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        "__v",
        "__c",
        F.sum("__c").over(ordered).alias("__upto"),
        F.sum("__c").over(whole).alias("__n"),
    )
    low = F.floor((F.col("__n") - 1) / 2)
    high = F.floor(F.col("__n") / 2)

    def covers(position):
        return (F.col("__upto") - F.col("__c") <= position) & (position < F.col("__upto"))

    return ranked.groupBy(*keys).agg(
        F.sum("__c").alias("count"),
        (F.sum(F.col("__v") * F.col("__c")) / F.sum("__c")).alias("mean"),
        ((F.max(F.when(covers(low), F.col("__v"))) + F.max(F.when(covers(high), F.col("__v")))) / 2).alias("median"),
    )
