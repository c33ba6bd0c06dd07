"""Iterative graph algorithms on vertex and edge DataFrames.

Vertices are ``(id)``, edges ``(src, dst[, weight])``. Each algorithm keeps
its state in a DataFrame with one row per vertex and iterates with joins and
aggregates. Lineage is cut with ``checkpoint()`` into the session's
``spark.checkpoint.dir``, so a lost executor recomputes at most one step and
plans stay small however many steps run. The per-vertex state is broadcast to
the edge join only when the vertex count, checked once, allows it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.lookups import fits_broadcast
from fareline.session import checkpoint_root, new_work_dir
from fareline.sources.sinks import write_table


def _small(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def _prepare(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
    checkpoint_root(vertices.sparkSession)
    vertices = vertices.select("id").distinct().checkpoint()
    edges = edges.checkpoint()
    return vertices, edges, fits_broadcast(vertices)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest vertex id reachable ignoring edge direction.

    Min-label propagation: every step a vertex takes the smallest label among
    itself and its neighbours; it stops when no label changes, after at most
    the graph's diameter plus one steps.
    """
    vertices, edges, small = _prepare(vertices, edges)
    links = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint()
    )
    labels = vertices.select("id", F.col("id").alias("component"))
    while True:
        offers = links.join(_small(labels, small), links.src == labels.id).select(
            F.col("dst").alias("id"), "component"
        )
        new = labels.unionByName(offers).groupBy("id").agg(F.min("component").alias("component")).checkpoint()
        changed = new.join(labels.withColumnRenamed("component", "old"), "id").where(
            F.col("component") != F.col("old")
        )
        labels = new
        if changed.isEmpty():
            break
    return labels


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_iterations: int = 2000,
    steps_per_checkpoint: int = 10,
) -> DataFrame:
    """``(id, rank)``: weighted PageRank with uniform teleport; the rank of
    vertices without out-weight is spread evenly over all vertices. Ranks sum
    to 1.

    With teleport and dangling rank both spread uniformly, the ranks equal
    the "leaky" iteration ``x = (1 - d) / N + d * P^T x`` (dangling rank simply
    dropped) divided by its sum, so no step needs a global total: a step is
    one broadcast join of the transition table with the ranks and one
    aggregate by destination. Every vertex carries a zero-weight self edge so
    it appears in each step. Steps run in blocks between checkpoints; power
    iteration stops when a whole block changes the ranks by less than
    ``tolerance`` in L1 (a single step then changes them by less still, and
    the remaining error is below ``tolerance * d / (1 - d)``), and the result
    is normalised once.
    """
    vertices, edges, small = _prepare(vertices, edges.select("src", "dst", "weight"))
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("W"))
    moves = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("W")).alias("p"))
    keep = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"))
    transitions = moves.unionByName(keep).checkpoint()

    base, d = (1.0 - damping) / n, damping
    ranks = vertices.select("id", F.lit(1.0 / n).alias("rank")).checkpoint()
    settled = ranks
    for step in range(1, max_iterations + 1):
        ranks = (
            transitions.join(_small(ranks, small), transitions.src == ranks.id)
            .groupBy(F.col("dst").alias("id"))
            .agg((F.lit(base) + F.lit(d) * F.sum(F.col("rank") * F.col("p"))).alias("rank"))
        )
        if step % steps_per_checkpoint == 0 or step == max_iterations:
            ranks = ranks.checkpoint()
            if _l1_change(ranks, settled) < tolerance:
                break
            settled = ranks
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} steps")
    total = ranks.select(F.sum("rank")).scalar()
    return ranks.select("id", (F.col("rank") / total).alias("rank"))


def _l1_change(new: DataFrame, old: DataFrame) -> float:
    old = old.select("id", F.col("rank").alias("old"))
    delta = new.join(old, "id").agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
    return float(delta or 0.0)


def shortest_hops(vertices: DataFrame, edges: DataFrame, source) -> DataFrame:
    """``(id, hops)``: least number of directed edges from ``source``; unreachable
    vertices have no row, and an absent source gives an empty result.

    Breadth-first search: each step joins the newly reached frontier with the
    edges and removes vertices already reached.
    """
    vertices, edges, small = _prepare(vertices, edges)
    links = edges.select("src", "dst").distinct().checkpoint()
    reached = vertices.where(F.col("id") == F.lit(source)).select("id", F.lit(0).alias("hops")).checkpoint()
    frontier = reached
    for step in itertools.count(1):
        nxt = (
            links.join(_small(frontier, small), links.src == frontier.id)
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(reached, "id", "left_anti")
            .select("id", F.lit(step).alias("hops"))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
    return reached


def communities(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, community)``: groups with more weight inside than their sizes would give by chance.

    Every vertex begins as a group. In each round two groups merge if each is the
    other's best partner: the one with which modularity rises most. The links of merged
    groups are added up, so the graph shrinks from round to round. It ends when no
    merger raises modularity. Edge direction does not count. A community is named by its
    smallest id; a vertex without edges is one by itself.
    """
    spark, folder = vertices.sparkSession, new_work_dir(vertices.sparkSession, "communities")

    def stored(df: DataFrame, name: str) -> DataFrame:
        # A written table carries no lineage and no constraints from earlier rounds into the next plan.
        write_table(df, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    both = edges.select("src", "dst", "weight").unionByName(back)
    links = stored(both.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), "pairs")
    sizes = links.groupBy("src").agg(F.sum("weight").cast("double").alias("src_size"))
    total = float(sizes.agg(F.sum("src_size")).first()[0] or 1)
    links = stored(links.join(sizes, "src").join(sizes.toDF("dst", "dst_size"), "dst"), "links-0")
    merged = []
    for step in itertools.count(1):
        gain = F.col("weight") - F.col("src_size") * F.col("dst_size") / F.lit(total)
        # Ties are settled alike from both sides, so the best pair of all always merges.
        order = F.struct(-gain, F.least("src", "dst"), F.greatest("src", "dst"))
        partner = F.struct("dst", (F.col("src_size") + F.col("dst_size")).alias("size"))
        best = links.where((F.col("src") != F.col("dst")) & (gain > 0)).groupBy("src").agg(F.min_by(partner, order).alias("to"))
        # A pair that chose each other is there twice, once from each side.
        pairs = best.groupBy(F.least("src", "to.dst").alias("into"), F.greatest("src", "to.dst").alias("other")).agg(
            F.count("*").alias("n"), F.max("to.size").alias("size")
        )
        mergers = pairs.where("n = 2").select(F.explode(F.array("into", "other")).alias("id"), "into", "size")
        mergers = stored(mergers, f"mergers-{step}")
        if mergers.isEmpty():
            break
        merged.append(f"{folder}/mergers-{step}")
        for end in ("src", "dst"):
            new = mergers.toDF(end, "into", "size")
            links = links.join(new, end, "left").withColumns(
                {end: F.coalesce("into", end), f"{end}_size": F.coalesce("size", f"{end}_size")}
            ).drop("into", "size")
        weights = [F.sum("weight").alias("weight"), F.max("src_size").alias("src_size"), F.max("dst_size").alias("dst_size")]
        links = stored(links.groupBy("src", "dst").agg(*weights), f"links-{step}")
    groups = vertices.select("id", F.col("id").alias("community")).distinct()
    if not merged:
        return groups
    # Each id merged once, into a smaller one: follow the mergers, twice as far each time.
    parents = spark.read.schema(mergers.schema).parquet(*merged).where(F.col("id") != F.col("into")).select("id", "into")
    for step in itertools.count(1):
        above = parents.select(F.col("id").alias("into"), F.col("into").alias("above"))
        further = parents.join(above, "into", "left").select("id", F.coalesce("above", "into").alias("into"), "above")
        further = stored(further, f"parents-{step}")
        parents = further.select("id", "into")
        if further.where(F.col("above").isNotNull()).isEmpty():
            break
    return groups.join(parents, "id", "left").select("id", F.coalesce("into", "community").alias("community"))
