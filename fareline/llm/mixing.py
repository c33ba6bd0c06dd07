"""Mixing sources to target weights.

Every source gets a target number of words. A document is taken as often as its
source's target needs whole rounds, and once more if its hash lies below the
source's threshold. Thresholds come from histograms of words by hash bucket: the
bucket in which the target falls is split again until it holds one hash value, so
nothing is sorted and every rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.lookups import sized_broadcast
from fareline.session import checkpoint_root

#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this, so no target exceeds this share of its source.
MAX_ROUNDS = 3
#: A hash has LEVELS digits of this many bits; each level splits one bucket by its next digit.
DIGIT_BITS, LEVELS = 12, 5


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, source_size)``.

    The sources share the total by weight. Targets stop at ``MAX_ROUNDS`` times
    the source's size and the others share the excess by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    rows = sizes.withColumn(
        "weight", F.get(weights, (F.row_number().over(order) - 1) % len(WEIGHTS))
    ).withColumn("cap", F.lit(float(MAX_ROUNDS)) * F.col("source_size"))
    # Sources reach their cap in order of cap by weight. With the first k capped, the rest
    # share what is left; the share per weight that holds is the first below the next cap.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    position = F.row_number().over(filled)
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    holds = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("position", "level"))
    leveled = rows.withColumns({"level": level, "position": position}).withColumn(
        "level", F.min(holds).over(everything)["level"]
    )
    return leveled.select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def thresholds(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """``(source, below)``: documents with ``draw < below`` hold the part of the target
    beyond whole rounds, to within half of the document at the threshold.

    ``drawn`` has ``source``, ``size`` and ``draw``. Documents with equal hashes go together.
    """
    size = F.col("source_size")
    state = targets.where(size > 0).select(
        F.col("source").alias("of"),
        F.least(F.col("target") - F.floor(F.col("target") / size) * size, size - 1).alias("wanted"),
        F.lit(0).cast("long").alias("start"),
    )
    rows = drawn
    for level in range(LEVELS):
        width = 1 << (DIGIT_BITS * (LEVELS - 1 - level))
        end = F.col("start") + F.lit(width << DIGIT_BITS)
        rows = (
            rows.join(sized_broadcast(state), F.expr("source <=> of"))
            .where((F.col("draw") >= F.col("start")) & (F.col("draw") < end))
            .withColumn("digit", F.floor((F.col("draw") - F.col("start")) / width))
        )
        sums = rows.groupBy("of", "wanted", "start", "digit").agg(F.sum("size").alias("size"))
        up_to = F.sum("size").over(Window.partitionBy("of").orderBy("digit"))
        # Only at the last level may the bucket at the threshold go over the target, by half its size.
        over = F.col("size") / 2 if level == LEVELS - 1 else F.lit(0)
        fits = F.col("total") - over <= F.col("wanted")
        state = (
            sums.withColumn("total", up_to)
            .groupBy("of", "wanted", "start")
            .agg(
                F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0)).alias("taken"),
                F.coalesce(F.min(F.when(~fits, F.col("digit"))), F.lit(1 << DIGIT_BITS)).alias("digit"),
            )
            .select(
                "of",
                (F.col("wanted") - F.col("taken")).alias("wanted"),
                (F.col("start") + F.col("digit") * width).cast("long").alias("start"),
            )
            .checkpoint()
        )
        rows = rows.select("source", "size", "draw")
        if level == 0:  # from here on only the rows of the buckets at a threshold matter
            found = rows.join(sized_broadcast(state), F.expr("source <=> of"))
            rows = found.where((F.col("draw") >= F.col("start")) & (F.col("draw") < F.col("start") + width))
            rows = rows.select("source", "size", "draw").checkpoint()
    return state.select("of", F.col("start").alias("below"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``rounds``, how often the mix takes each.

    Sizes are words; a null text has none. A null source is a source of its own.
    Columns of these names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.withColumns(
        {"size": word_count("text"), "__draw": F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << DIGIT_BITS * LEVELS) - 1))}
    )
    drawn = sized.select("source", "size", F.col("__draw").alias("draw")).checkpoint()
    targets = source_targets(drawn.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    below = thresholds(drawn, targets)
    plan = targets.join(below, F.expr("source <=> of"), "left").select(
        F.col("source").alias("__of"), "source_size", "target", F.coalesce("below", F.lit(0)).alias("__below")
    )
    whole = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    return (
        sized.drop("source_size", "target")
        .join(sized_broadcast(plan), F.expr("source <=> __of"))
        .withColumn("rounds", (whole + (F.col("__draw") < F.col("__below")).cast("int")).cast("int"))
        .drop("__draw", "__below", "__of")
    )
