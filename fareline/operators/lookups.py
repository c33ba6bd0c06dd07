"""Dimension lookups.

Lookup tables (zones, payment and rate labels) are joined by broadcast only
after their row count has been checked against a limit; a larger table falls
back to the planner's shuffle join, so a lookup that grows never overwhelms
executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every executor; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``dim`` holds at most ``max_rows`` rows (default ``BROADCAST_ROW_LIMIT``).

    The rows are counted where they are; none travels to the driver.
    """
    return dim.count() <= (BROADCAST_ROW_LIMIT if max_rows is None else max_rows)


def sized_broadcast(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``dim`` with a broadcast hint if it holds at most ``max_rows`` rows, else as is."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    values: dict[str, str],
    how: str = "inner",
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Add dimension attributes to ``fact``.

    ``values`` maps a dimension column to its name in the result. With
    ``how="inner"`` an unmatched or null key drops the fact row; with
    ``how="left"`` the attributes are null instead. The dimension key must be
    unique for the fact rows to keep their multiplicity. The dimension is
    broadcast when it holds at most ``broadcast_limit`` rows (default
    ``BROADCAST_ROW_LIMIT``), else the join shuffles both sides.
    """
    key_alias = f"__key_{fact_key}"
    small = dim.select(F.col(dim_key).alias(key_alias), *[F.col(c).alias(n) for c, n in values.items()])
    joined = fact.join(sized_broadcast(small, broadcast_limit), F.col(fact_key) == F.col(key_alias), how)
    return joined.drop(key_alias)


def lookup_both_roles(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Sequence[tuple[str, str, str]],
    how: str = "inner",
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Join one dimension in several roles; ``roles`` holds ``(fact_key, dim_value, name)``.

    The fact's own columns keep their order and the role columns follow in the
    order given. The dimension is checked and broadcast once for all roles.
    """
    value_cols = sorted({value for _, value, _ in roles})
    small = dim.select(dim_key, *value_cols)
    broadcast = fits_broadcast(small, broadcast_limit)
    out = fact
    for i, (fact_key, value, name) in enumerate(roles):
        k = f"__key{i}"
        side = small.select(F.col(dim_key).alias(k), F.col(value).alias(name))
        if broadcast:
            side = F.broadcast(side)
        out = out.join(side, F.col(fact_key) == F.col(k), how).drop(k)
    return out.select(*fact.columns, *[name for _, _, name in roles])
