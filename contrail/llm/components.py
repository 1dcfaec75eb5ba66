"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.columns import persisted


def _towards_smallest(links: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them: larger neighbours only, or smaller ones and the node."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
    tied = both.join(smallest, "node")
    if large:
        tied = tied.where("other > node").select(F.col("other").alias("a"), F.col("smallest").alias("b"))
    else:
        tied = (tied.select(F.col("other").alias("a"), F.col("smallest").alias("b"))
                .unionByName(smallest.select(F.col("node").alias("a"), F.col("smallest").alias("b"))))
    return tied.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and self-links do not matter.
    Large and small stars alternate until every node points at the smallest of its
    component; each round is written to the shared work area.
    """
    current = persisted(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = persisted(_towards_smallest(_towards_smallest(current, large=True), large=False), "links")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
