"""Link documents whose sets of word shingles are nearly equal.

Equal sets are joined first, so each is searched once. To bring possible partners together,
every set is divided into parts by the hash of its shingles, one part more than two linked
sets can differ in; linked sets therefore share a whole part, and mostly a known number of
them, so a chance match of few parts does not count. Where linked sets may differ more, parts hold
few shingles and common phrases would match; then the rarest shingles bring sets together
(`rare_shingles`). Inside the small clusters
this gives, a T-occurrence search settles the links: short inverted lists are merged, long
ones probed by binary search, and documents that reach the required overlap are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, floor, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.columns import bounded_batches, persisted
from contrail.llm.components import connected_components
from contrail.llm.rare_shingles import rare_clusters
from contrail.llm.shingles import ODD, mixed, set_digest, shingle_set

#: Linked sets of one size group differ in too many shingles for parts below this similarity in a hundred.
LEAST_FOR_PARTS = 67
#: Rows of 16 bytes that are broadcast at most.
_BROADCAST_ROWS = 2_000_000
#: Shingles held by one block of a cluster; larger clusters are searched in several blocks.
BLOCK_SHINGLES = 2_000_000
#: Sets are grouped by size; each group reaches half as far again as the one before.
_GROWTH = 1.5
#: Inverted lists longer than this are probed, not merged.
_LONG_LIST = 64


def part_signatures(own: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of the parts of a set, and how many of them it shares at least with any linked but unequal set.

    The number of parts depends on the size group alone. A set close to the next group also
    gets that group's parts. Some parts more than needed allow for empty ones, which have no
    signature; only a set with unusually many empty parts gets one for each of these too.
    Where fewer are empty, the parts left over are shared as well.
    """
    size = len(own)
    if not size:
        return np.empty(0, np.uint64), 1
    group = floor(log(size) / log(_GROWTH) + 1e-9)
    found, certain = [np.empty(0, np.uint64)], []
    for number in (group, group + 1):
        smallest, largest = ceil(_GROWTH ** number - 1e-6), ceil(_GROWTH ** (number + 1) - 1e-6)
        if number > group and 100 * size < percent * smallest:
            continue
        differing = (100 - percent) * (200 * largest // (100 + percent)) // 100
        if not differing:
            continue  # linked sets this small are equal
        usual = differing * exp(-smallest / differing)
        spare = 1 + floor(usual + 5 * sqrt(usual))
        parts = differing + 1 + spare
        edges = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        starts = np.searchsorted(own, edges)
        filled = np.diff(np.append(starts, size)) > 0
        sums = np.add.reduceat(mixed(own ^ ODD[2]), starts[filled])
        found.append(mixed(sums + mixed(edges[filled] + np.uint64(number + 1))))
        empty = parts - int(filled.sum())
        certain.append(max(1, 1 + spare - empty))
        if empty > spare:
            found.append(mixed(edges[~filled] + np.uint64(number + 1)))
    return np.concatenate(found), min(certain, default=1)


class _Block:
    """Inverted lists over the sets of one block."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(own) for own in sets])
        tokens = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.owners = owners[order]
        self.tokens, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))

    def partners(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members whose similarity with ``query`` is at least ``percent`` in a hundred."""
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        at = at[self.tokens[at] == query]
        needed = -(-percent * len(query) // 100)
        lengths = self.ends[at] - self.starts[at]
        order = np.argsort(lengths, kind="stable")
        n_long = min(int((lengths > _LONG_LIST).sum()), needed - 1)
        short, long = at[order[:len(at) - n_long]], at[order[len(at) - n_long:]]
        if not len(short):
            return np.empty(0, int)
        merged = np.concatenate([self.owners[a:b] for a, b in zip(self.starts[short], self.ends[short])])
        members, overlap = np.unique(merged, return_counts=True)
        for left, token in zip(range(n_long, 0, -1), long):
            able = overlap + left >= needed
            members, overlap = members[able], overlap[able]
            listed = self.owners[self.starts[token]:self.ends[token]]
            found = np.searchsorted(listed, members)
            overlap = overlap + (listed[np.minimum(found, len(listed) - 1)] == members)
        union = len(query) + self.sizes[members] - overlap
        return members[100 * overlap >= percent * union]


def _link_members(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component number of each set of a block.

    Members of the largest component need no query of their own once all others had theirs.
    """
    block, roots = _Block(sets), np.arange(len(sets))
    asked = np.zeros(len(sets), bool)
    while True:
        largest = np.bincount(roots).argmax()
        open_ones = np.flatnonzero(~asked & (roots != largest)) if asked.any() else np.array([0])
        if not len(open_ones):
            return roots
        query = open_ones[0]
        asked[query] = True
        linked = roots[np.append(block.partners(sets[query], percent), query)]
        roots[np.isin(roots, linked)] = linked.min()


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """Rows of sorted batches, gathered by key; sets become arrays."""
    current, rows = None, {}
    for batch in batches:
        plain = {name: batch.column(name).to_pylist() for name in batch.schema.names if name != "shingles"}
        column = batch.column("shingles")
        values, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
        for i in range(len(column)):
            key = tuple(plain[name][i] for name in keys)
            if key != current:
                if rows:
                    yield rows
                current, rows = key, {name: [] for name in batch.schema.names}
            for name, own in plain.items():
                rows[name].append(own[i])
            rows["shingles"].append(values[ends[i]:ends[i + 1]].copy())
    if rows:
        yield rows


def _part_links(sets: DataFrame) -> DataFrame:
    """Nodes that share parts with others, each with the smallest node that has the same part.

    A node that shares fewer parts than it would with a linked one (``certain``) is left out.
    """
    parts = sets.select("node", "certain", F.explode("parts").alias("part"))
    shared = persisted(parts.groupBy("part").count().where("count > 1").select("part"), "shared-parts")
    held = persisted(parts.join(shared, "part"), "part-holders")
    able = held.groupBy("node").agg(F.count("*").alias("held"), F.min("certain").alias("certain")).where("held >= certain")
    held = held.join(able.select("node"), "node").select("node", "part")
    first = held.groupBy("part").agg(F.min("node").alias("first"))
    return held.join(first, "part").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))


def _candidates(sets: DataFrame) -> DataFrame:
    """Nodes that share a part with another one, and the cluster this puts them in."""
    return connected_components(_part_links(sets))


def join_similar(documents: DataFrame, percent: int = 90, width: int = 3, text: str = "text",
                 doc_id: str = "doc_id", rare_first: bool = False) -> DataFrame:
    """Group the documents by links of at least ``percent`` in a hundred Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set of ``width``-word
    shingles) and ``component_id`` (the smallest id reachable by links, its own included). A text of
    fewer words is one shingle; null or empty text has none and links with nothing. Rows that
    share an id share their links; a row without id gets the component of documents with an
    equal set, if there are any.

    With ``rare_first`` possible partners are found by their rarest shingles instead of parts of their sets: this
    moves every shingle once, and keeps clusters small at any ``percent``. Results are the same.
    """
    if not rare_first and percent < LEAST_FOR_PARTS:
        raise ValueError(f"below {LEAST_FOR_PARTS} in a hundred, use rare_first")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(value.as_py() or "", width) for value in batch.column("text")]
            signed = [(own[:0], 1) if rare_first else part_signatures(own, percent) for own in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()),
                pa.array([set_digest(own) if len(own) else None for own in sets], pa.binary()),
                pa.array([parts.view(np.int64) for parts, _ in signed], pa.list_(pa.int64())),
                pa.array([certain for _, certain in signed], pa.int32())],
                names=["doc_id", "n_shingles", "digest", "parts", "certain"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(value.as_py() or "", width).view(np.int64) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("cluster"), batch.column("node"), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["cluster", "node", "shingles"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, ["cluster", "block"]):
            roots = _link_members(rows["shingles"], percent)
            nodes = np.array(rows["node"], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[roots])], names=["a", "b"])

    def search_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, ["cluster", "block", "turn"]):
            asking = np.array(rows["asks"])
            members = [own for own, asks in zip(rows["shingles"], asking) if not asks]
            nodes = np.array(rows["node"], np.int64)
            if members and asking.any():
                block = _Block(members)
                for query in np.flatnonzero(asking):
                    found = nodes[~asking][block.partners(rows["shingles"][query], percent)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), nodes[query])), pa.array(found)], names=["a", "b"])

    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = persisted(bounded_batches(source).mapInArrow(describe, "doc_id long, n_shingles long, digest binary, parts array<long>, certain int"), "shingle-parts")
    nodes = described.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("parts").alias("parts"), F.first("certain").alias("certain"))
    found = rare_clusters(source, nodes, percent, width) if rare_first else _candidates(nodes)
    clusters = persisted(found, "similar-clusters").withColumnRenamed("component", "cluster")

    # Often few texts have possible partners; beyond a size that fits every task, Spark chooses how to join them.
    few = F.broadcast(clusters) if clusters.count() <= _BROADCAST_ROWS else clusters
    members = persisted(source.join(few, F.col("doc_id") == F.col("node")).select("cluster", "node", "text")
                        .mapInArrow(measure, "cluster long, node long, shingles array<long>"), "cluster-sets")
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # The cluster's first document joins every block, so that blocks hang together through it.
    own_block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = members.join(sizes, "cluster")
    blocks = placed.select("cluster", "node", "shingles", F.explode(
        F.when(F.col("node") == F.col("cluster"), every_block).otherwise(F.array(own_block))).alias("block"))
    links = persisted(blocks.repartition("cluster", "block").sortWithinPartitions("cluster", "block", "node")
                      .mapInArrow(search, "a long, b long").where("a <> b"), "similar-links")

    # Documents of a divided cluster that hang neither on its first document nor on one of
    # its partners are compared with all other blocks.
    divided = placed.where("blocks > 1")
    if not divided.isEmpty():
        tied = connected_components(links).select("node", "component")
        loose = (divided.join(tied, "node", "left").where("component is null or component <> cluster"))
        turns = loose.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("turns"))
        asked = (loose.join(turns, "cluster")
                 .select("cluster", "node", "shingles", F.explode(every_block).alias("block"),
                         F.pmod(F.xxhash64("node"), F.col("turns")).cast("int").alias("turn"), F.lit(True).alias("asks")))
        answering = (divided.join(turns, "cluster")
                     .select("cluster", "node", "shingles", own_block.alias("block"),
                             F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), F.lit(False).alias("asks")))
        links = links.unionByName(asked.unionByName(answering).repartition("cluster", "block", "turn")
                                  .sortWithinPartitions("cluster", "block", "turn")
                                  .mapInArrow(search_across, "a long, b long"))

    components = connected_components(links)
    by_digest = (nodes.select("digest", "node").join(components, "node", "left")
                 .select("digest", F.coalesce("component", "node").alias("component")))
    return (described.select("doc_id", "n_shingles", "digest").join(by_digest, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
