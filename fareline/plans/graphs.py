"""Reports over the zone-to-zone trip graph.

The graph has a vertex for every location ID seen as a pickup or drop-off in
range (IDs missing from the lookup included) and a directed edge per trip
from pickup to drop-off, repeats adding weight. One aggregate over trips
gives the weighted pair counts; vertices and edges both derive from that
checkpointed table, so trips are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.time import TimeLike
from fareline.operators import graph
from fareline.plans import defaults as D
from fareline.operators.periods import in_range
from fareline.session import checkpoint_root

# Default starting zone of the reachability report: the busiest pickup zone.
DEFAULT_SOURCE_ZONE = 186


def trip_graph(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END):
    """``(vertices, edges)`` of the trip graph; edges carry ``weight``, the trip count."""
    checkpoint_root(trips.sparkSession)
    pairs = (
        in_range(trips, start, end)
        .groupBy("PULocationID", "DOLocationID")
        .agg(F.count("*").alias("weight"))
        .checkpoint()
    )
    ids = F.explode(F.array("PULocationID", "DOLocationID")).alias("id")
    vertices = pairs.select(ids).where(F.col("id").isNotNull()).distinct()
    edges = pairs.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).select(
        F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"), "weight"
    )
    return vertices, edges


def zone_connected_groups(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Zones linked by any trip in either direction share a group, labelled by its
    smallest location ID."""
    vertices, edges = trip_graph(trips, start, end)
    groups = graph.connected_components(vertices, edges)
    return groups.select(F.col("id").alias("LocationID"), F.col("component").alias("Group_ID"))


def zone_flow_pagerank(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, damping: float = 0.85
) -> DataFrame:
    """Weighted PageRank of every zone in the trip graph (ranks sum to 1)."""
    vertices, edges = trip_graph(trips, start, end)
    ranks = graph.pagerank(vertices, edges, damping=damping)
    return ranks.select(F.col("id").alias("LocationID"), F.col("rank").alias("Rank"))


def zone_reachability_hops(
    trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END, source: int = DEFAULT_SOURCE_ZONE
) -> DataFrame:
    """Least number of rides from ``source`` to every zone reachable along observed
    trips; ``source`` itself has 0."""
    vertices, edges = trip_graph(trips, start, end)
    hops = graph.shortest_hops(vertices, edges, source)
    return hops.select(F.col("id").alias("LocationID"), F.col("hops").cast("int").alias("Hops"))


def zone_communities(trips: DataFrame, start: TimeLike = D.YEAR_START, end: TimeLike = D.YEAR_END) -> DataFrame:
    """Communities of zones that exchange more trips than their sizes would give by
    chance; each is named by its smallest zone ID."""
    vertices, edges = trip_graph(trips, start, end)
    labels = graph.communities(vertices, edges)
    return labels.select(F.col("id").alias("LocationID"), F.col("community").alias("Community"))
