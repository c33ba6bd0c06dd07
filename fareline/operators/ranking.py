"""Ranking operators: rows at a maximum, one best row per group, top k per group.

None of them sorts or windows raw rows inside one partition per group, so a
group holding a large share of the rows does not become one huge task:

* ``rows_at_max`` compares every row with a scalar subquery (a partial and
  final max), so the filter runs in parallel over all rows.
* ``rows_at_group_max`` aggregates the per-group maximum map-side, keeps that
  small table, then joins it back, broadcast when the number of groups allows.
* ``best_row_per_group`` finds the rows at each group's best first value in the
  same way and only orders those.
* ``top_k_per_group`` and ``ranks_to_columns`` are meant for already
  aggregated rows, where a group's size is bounded by the key domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.lookups import fits_broadcast
from fareline.session import checkpoint_root

# Groups below this count are broadcast when joined back to their rows.
GROUP_BROADCAST_LIMIT = 2_000_000


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """All rows whose ``value`` equals the largest non-null ``value``; ties and
    repeated rows are kept. No rows, or only nulls, gives an empty result."""
    top = df.select(F.max(value)).scalar()
    return df.where(F.col(value) == top)


def _rows_at_group_best(df: DataFrame, keys: Sequence[str], best: Column, matches: Column) -> DataFrame:
    """Rows of ``df`` for which ``matches`` holds with their group's ``best``, there named ``__best``.

    The table of best values is computed once, into the checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    top = df.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(best.alias("__best")).checkpoint()
    if fits_broadcast(top, GROUP_BROADCAST_LIMIT):
        top = F.broadcast(top)
    return df.join(top, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys] + [matches], "left_semi")


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """All rows whose ``value`` equals their group's largest non-null ``value``.

    Rows with a null key are dropped. The maxima table has one row per group.
    """
    filled = df.dropna(subset=list(keys))
    return _rows_at_group_best(filled, keys, F.max(value), F.col(value) == F.col("__best"))


def order_key(columns: Sequence[tuple[str, str]]) -> list[Column]:
    """Struct fields that sort ascending in the requested order.

    ``columns`` holds ``(name, direction)`` with direction ``asc`` (nulls
    last) or ``desc`` (numeric columns only, nulls last). Each value is
    preceded by a null flag, because a struct compares a null field as the
    smallest value.
    """
    fields = []
    for i, (name, direction) in enumerate(columns):
        col = F.col(name)
        fields.append(col.isNull().alias(f"n{i}"))
        if direction == "desc":
            fields.append((-col).alias(f"v{i}"))
        elif direction == "asc":
            fields.append(col.alias(f"v{i}"))
        else:
            raise ValueError(f"unknown direction {direction!r}")
    return fields


def best_row_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[tuple[str, str]]
) -> DataFrame:
    """Exactly one whole row per group: the first under ``order``, a total order
    when it names every column. Output: the group keys, then ``df``'s columns.

    A hash aggregate finds each group's best value of the first column in
    ``order``. Only the rows that have it are compared whole, by ``min(struct(order
    fields, row))``.
    """
    names = [f"__g{i}" for i in range(len(keys))]
    keyed = df.withColumns({n: F.col(k) if isinstance(k, str) else k for k, n in zip(keys, names, strict=True)})
    first, direction = order[0]
    best = F.max(first) if direction == "desc" else F.min(first)
    ties = _rows_at_group_best(keyed, names, best, F.col(first).eqNullSafe(F.col("__best")))
    row = F.struct(*df.columns).alias("row")
    chosen = ties.groupBy(*names).agg(F.min(F.struct(*order_key(order), row)).alias("__row"))
    return chosen.select(*names, *[F.col(f"__row.row.{c}").alias(c) for c in df.columns])


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "Rank"
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered 1..k.

    Use on aggregated rows. Spark plans the rank filter as a group limit on
    each side of the shuffle, so only the k best rows per group move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def ranks_to_columns(
    df: DataFrame, keys: Sequence[str], rank: str, item: Column | str, names: Sequence[str]
) -> DataFrame:
    """One row per group with the item at rank ``i`` in column ``names[i-1]``;
    a missing rank gives null. Equivalent to a pivot with the ranks listed."""
    item = F.col(item) if isinstance(item, str) else item
    return df.groupBy(*keys).agg(
        *[F.max(F.when(F.col(rank) == i, item)).alias(name) for i, name in enumerate(names, start=1)]
    )
