"""The flown route network: reachability by breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import work_root


def route_edges(flights: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst) of the flown network."""
    return (flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
            .select(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).distinct())


def hub_reachability(flights: DataFrame, source: str) -> DataFrame:
    """Airports reachable from ``source`` with the fewest legs needed.

    Each round joins the current frontier with the edge list and removes
    airports already reached. The edge list is materialised once and every
    round's frontier and reached set are checkpointed to the shared checkpoint
    folder, so lineage stays one round deep and a lost executor only repeats
    the current round. Rounds stop when the frontier is empty, i.e. after the
    network's eccentricity from ``source`` plus one.
    """
    spark = flights.sparkSession
    work_root(spark)
    edges = route_edges(flights).checkpoint()
    reached = edges.where(F.col("src") == source).select(F.col("src").alias("airport")).distinct() \
        .withColumn("hops", F.lit(0)).checkpoint()
    frontier = reached
    hops = 0
    while True:
        hops += 1
        step = (frontier.join(edges, frontier["airport"] == edges["src"])
                .select(F.col("dst").alias("airport")).distinct()
                .join(reached.select("airport"), "airport", "left_anti")
                .withColumn("hops", F.lit(hops)))
        frontier = step.checkpoint()
        if frontier.isEmpty():
            break
        reached = reached.unionByName(frontier).checkpoint()
    return reached.where(F.col("airport") != source).select("airport", F.col("hops").cast("int"))
