"""Cut a corpus into shards of nearly equal bytes by histogram sort.

Every document gets a sort key: high bits from its text, low bits from its id, so equal
texts are neighbours yet a large group of copies can still be cut. The bytes below
candidate key boundaries are counted exactly over all partitions, and the probes are
refined around each wanted boundary until it meets the tolerance. Then the documents
are exchanged once.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.columns import packed, persisted

_KEY_BITS = 63
_ID_BITS = 24
#: Probes inside each interval that still holds a boundary.
_PROBES = 1024


def _sort_key(text: Column, doc_id: Column) -> Column:
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), _ID_BITS + 1), _ID_BITS)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _ID_BITS))


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Key boundaries that cut ``keys`` (columns ``key`` and ``size``) into ranges of equal bytes.

    A boundary is off its exact place by at most ``tolerance`` of a shard's bytes, or by the
    documents that share one key.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / shards for i in range(1, shards)]
    intervals = {(0, 1 << _KEY_BITS): (0, goals)}  # (from, to) -> bytes below it, boundaries wanted in it
    splitters: list[int] = []
    while intervals:
        cell = F.lit(None).cast("struct<interval:int,probe:long>")
        steps = []
        for number, (low, high) in enumerate(intervals):
            step = max(1, -(-(high - low) // _PROBES))
            steps.append(step)
            inside = (F.col("key") >= low) & (F.col("key") <= high - 1)
            probe = F.floor((F.col("key") - low) / step) if step == 1 else F.expr(f"(key - {low}L) div {step}L")
            cell = F.when(inside, F.struct(F.lit(number).alias("interval"), probe.cast("long").alias("probe"))).otherwise(cell)
        rows = (keys.select(cell.alias("cell"), "size").where("cell is not null")
                .groupBy("cell.interval", "cell.probe").agg(F.sum("size")).collect())
        refined: dict[tuple[int, int], tuple[int, list[float]]] = {}
        for number, ((low, high), (below, wanted)) in enumerate(intervals.items()):
            cells = sorted((probe, size) for interval, probe, size in rows if interval == number)
            ends = list(accumulate((size for _, size in cells), initial=below))
            for goal in wanted:
                at = next((i for i in range(len(cells)) if ends[i + 1] >= goal), None)
                if at is None:
                    splitters.append(high)
                    continue
                start = low + cells[at][0] * steps[number]
                if cells[at][1] <= tolerance * total / shards or steps[number] == 1:
                    near_end = ends[at + 1] - goal < goal - ends[at]
                    splitters.append(start + steps[number] if near_end else start)
                else:
                    kept = refined.setdefault((start, start + steps[number]), (ends[at], []))
                    kept[1].append(goal)
        intervals = refined
    return sorted(splitters)


def shard_documents(documents: DataFrame, shards: int = 16, tolerance: float = 0.001, text: str = "text",
                    doc_id: str = "doc_id", rows_per_task: int = 1_000_000,
                    carry: list[str] | None = None) -> DataFrame:
    """Assign every row a shard and a slot in it.

    Returns one row per input row: ``document`` (the ``carry`` columns, default all, as a
    struct), ``size`` (UTF-8 bytes of the text plus one), ``shard`` and ``slot`` (0, 1, 2 ...
    in each shard). Shards hold nearly equal bytes. Null text counts as no bytes; rows that
    repeat id and text stay together; an empty table gives no rows. Equal texts lie in
    one shard unless a boundary falls inside their group.
    """
    size = (F.coalesce(F.octet_length(documents[text]), F.lit(0)) + 1).cast("long")
    key = _sort_key(documents[text], documents[doc_id])
    keys = persisted(documents.select(key.alias("key"), size.alias("size")), "shard-keys")
    splitters = find_splitters(keys, shards, tolerance)
    shard = sum((F.when(F.col("key") >= F.lit(s - 1) + 1, 1).otherwise(0) if s < 1 << _KEY_BITS else F.lit(0)
                 for s in splitters), F.lit(0)).cast("int")
    # Each shard is numbered in parts, so no task has to sort a whole shard.
    parts = max(1, -(-keys.count() // (shards * rows_per_task)))
    part = F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keys.groupBy(shard.alias("shard"), part.alias("part")).count()
               .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    order = Window.partitionBy("shard", "part").orderBy("key", "size")
    placed = (documents.select(packed(documents, carry).alias("document"), size.alias("size"), key.alias("key"))
              .withColumn("shard", shard).withColumn("part", part)
              .withColumn("number", F.row_number().over(order) - 1))
    return (placed.join(offsets, ["shard", "part"])
            .select("document", "size", "shard", (F.col("offset") + F.col("number")).cast("long").alias("slot")))
