"""Bring sets of shingles together that may be nearly equal, by the rarest shingles of each.

Linked sets share most shingles, so however all shingles are ordered, two linked sets have one in
common among the first few of each. The order is by rarity: most shingles occur in one text only,
and a text with enough of these has no partner at all; common phrases come last and bring
nothing together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.columns import persisted
from contrail.llm.components import connected_components
from contrail.llm.shingles import set_digest, shingle_set

#: Texts sampled to find common shingles, and the share (one in so many) from which a shingle is common.
_SAMPLE, _COMMON_SHARE = 2000, 50
#: Tasks among which the holders of a common shingle are spread, and what counts as the number of these holders.
_SPREAD, _ALL = 1024, 1 << 62
#: Sets that a task remembers, to spell out each of many copies once.
_REMEMBERED = 1_000_000


def _set_id(digest: bytes) -> int:
    """A number for a set: the first seven bytes of its digest."""
    return int.from_bytes(digest[:7], "big")


class Common(NamedTuple):
    """Shingles known to be in many sets, sorted, and their place in the order from rare to frequent."""

    shingles: np.ndarray
    places: np.ndarray


def _common_shingles(documents: DataFrame, count: int, width: int) -> Common:
    """Shingles of at least one in `_COMMON_SHARE` texts of a sample of about `_SAMPLE` (so at most that many times a text's length)."""
    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(value.as_py(), width) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64))], names=["shingle"])

    # All copies of a text are in the sample or none; one of them counts.
    drawn = F.pmod(F.xxhash64("text"), F.lit(max(1, count // _SAMPLE))) == 0
    texts = documents.where(F.col("text").isNotNull() & drawn).select("text").dropDuplicates()
    frequent = (texts.mapInArrow(spell_out, "shingle long").groupBy("shingle").count()
                .where(F.col("count") >= _SAMPLE // _COMMON_SHARE).toArrow().sort_by([("count", "ascending"), ("shingle", "ascending")]))
    shingles = frequent.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return Common(shingles[order], order)


def ordered_shingles(own: np.ndarray, percent: int, common: Common) -> tuple[np.ndarray, np.ndarray, int]:
    """What is needed of a set to find sets linked with it: its own rarer shingles, common ones, and how many of the former may be left out.

    Linked sets have a shingle in common among the rarest ones of each, as many as they can differ in and one
    more. Common shingles are the last in the order, so only sets with few others need them.
    """
    needed = len(own) - -(-percent * len(own) // 100) + 1
    at = np.minimum(np.searchsorted(common.shingles, own), max(0, len(common.shingles) - 1))
    known = common.shingles[at] == own if len(common.shingles) else np.zeros(len(own), bool)
    rare, frequent = own[~known], own[known][np.argsort(common.places[at[known]], kind="stable")] if known.any() else own[:0]
    return rare, frequent[:max(0, needed - len(rare))], max(0, len(rare) - needed)


def _rare_holdings(shingles: DataFrame) -> DataFrame:
    """Shingles that each set shares with others among its rarest.

    ``shingles`` has a row for each ``shingle`` of a ``set_id``, the most frequent of which may be left out (``spare``).
    Those known to be common have a ``spread`` above 0, so that no task gets all sets that hold one. Rows may repeat.
    """
    alike = Window.partitionBy("shingle", "spread")
    counted = shingles.select("*", F.when(F.col("spread") > 0, _ALL).otherwise(F.count("*").over(alike)).alias("held"),
                              F.min("set_id").over(alike).alias("low"), F.max("set_id").over(alike).alias("high"))
    shared = (counted.where("spread > 0 OR low <> high").groupBy("set_id", "spare")
              .agg(F.array_sort(F.collect_set(F.struct("held", "shingle"))).alias("shared")))
    # The shingles that only this set has come first in the order.
    return (shared.where("size(shared) > spare")
            .select("set_id", F.explode(F.slice("shared.shingle", F.lit(1), F.size("shared") - F.col("spare"))).alias("shingle")))


def _shared_links(held: DataFrame) -> DataFrame:
    """Sets that hold a shingle with others, each with the smallest one that holds it."""
    first = held.groupBy("shingle").agg(F.min("set_id").alias("first"))
    return held.join(first, "shingle").where("set_id <> first").select(F.col("set_id").alias("a"), F.col("first").alias("b"))


def rare_clusters(documents: DataFrame, nodes: DataFrame, percent: int, width: int) -> DataFrame:
    """Sets that may be linked at ``percent`` in a hundred with another one, and the cluster that this puts them in.

    ``documents`` has ``doc_id`` and ``text``, ``nodes`` a ``node`` for the ``digest`` of each set. Returns ``node`` and
    ``component``, the smallest node of the cluster.
    """
    common = _common_shingles(documents, documents.count(), width)

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            columns = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32))]
            for value in batch.column("text"):
                own = shingle_set(value.as_py() or "", width)
                number = _set_id(set_digest(own))
                if len(own) and number not in seen:
                    seen.add(number)
                    rare, frequent, spare = ordered_shingles(own, percent, common)
                    spread = np.repeat([0, 1 + number % _SPREAD], [len(rare), len(frequent)]).astype(np.int32)
                    columns.append((np.concatenate([rare, frequent]), np.full(len(spread), number), np.full(len(spread), spare, np.int32), spread))
            if len(seen) > _REMEMBERED:
                seen.clear()
            shingle, set_id, spare, spread = map(np.concatenate, zip(*columns))
            yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(set_id), pa.array(spare), pa.array(spread)],
                                             names=["shingle", "set_id", "spare", "spread"])

    shingles = documents.where("doc_id is not null").select("text").mapInArrow(spell_out, "shingle long, set_id long, spare int, spread int")
    held = persisted(_rare_holdings(shingles), "rare-shingles")
    brought = connected_components(_shared_links(held)).withColumnRenamed("node", "set_id")
    set_id = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long")
    named = persisted(nodes.select("node", set_id.alias("set_id")).join(brought, "set_id"), "similar-sets")
    return named.join(named.groupBy("component").agg(F.min("node").alias("first")), "component").select("node", F.col("first").alias("component"))
