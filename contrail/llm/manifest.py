"""A Merkle manifest of a dataset, from which any document can be proven to belong to it.

The leaves of each group form a binary hash tree, and the groups' roots form another one above
them. The trees are kept as content-addressed records: the digest at the top of eight levels,
with the up to 256 nodes below them. To prove documents, their ranks are written as digits of
base 256. Requests go down from the root record by record, each digit selecting a child while
the nodes beside the way are collected; put in reverse, these segments lead from leaf to root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from contrail.llm.columns import persisted

#: Levels of a tree held by one record, and how many nodes it has below them at most.
LEVELS, FAN_OUT = 8, 256


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields as text, each with its length in bytes before it; null is a dash."""
    texts = [field.cast("string") for field in fields]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(nodes: list[str], height: int) -> list[list[str]]:
    """``nodes`` and the ``height`` levels above them; each two neighbours, or a last one alone, are hashed."""
    found = [nodes]
    for _ in range(height):
        below = found[-1]
        found.append([_hash("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return found


def path_segment(levels: list[list[str]], digit: int) -> list[str]:
    """Siblings of a node on its way up: ``<`` and a digest if it is to the left, ``>`` if to the right, empty if there is none."""
    segment = []
    for level in levels[:-1]:
        beside = digit ^ 1
        segment.append("<>"[beside > digit] + level[beside] if beside < len(level) else "")
        digit >>= 1
    return segment


def fold(digest: str, path: list[str]) -> str:
    """The root that a leaf and its path lead to."""
    for sibling in path:
        digest = _hash(sibling[1:] + digest if sibling[:1] == "<" else digest + sibling[1:])
    return digest


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 by ``order`` and add the tree's ``size``; no task sorts a whole tree."""
    spread = (rows.withColumn("spread", F.rand(7)).repartitionByRange("tree", *order, "spread")
              .withColumn("part", F.spark_partition_id()))
    spread = persisted(spread, "manifest-leaves")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (spread.groupBy("tree", "part").count()
             .select("tree", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"),
                     F.sum("count").over(Window.partitionBy("tree")).alias("size")))
    inside = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order, "spread")) - 1
    return (spread.withColumn("inside", inside).join(parts, ["tree", "part"])
            .withColumn("rank", F.col("offset") + F.col("inside")).drop("spread", "part", "inside", "offset"))


@dataclass
class HashTrees:
    """``nodes`` (the leaves), ``records`` (``digest``, ``children``, ``height``) and ``roots`` (``tree``, ``digest``, ``layer``)."""

    nodes: DataFrame
    records: DataFrame
    roots: DataFrame
    layers: int


def _build(nodes: DataFrame) -> HashTrees:
    """Hash the ranked ``nodes`` of each tree up to its root, eight levels at a time."""
    def hash_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights = [min(LEVELS, (size - 1).bit_length()) for size in batch.column("size").to_pylist()]
            tops = [levels_above(children, height)[-1][0] for children, height in zip(batch.column("children").to_pylist(), heights)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string()), pa.array(heights, pa.int32())],
                                             names=[*batch.schema.names, "digest", "height"])

    largest, layers = nodes.agg(F.max("size")).first()[0] or 0, 0
    while FAN_OUT ** layers < largest:
        layers += 1
    layer, records, roots = nodes.select("tree", "rank", "size", "digest"), [], []
    for number in range(layers):
        roots.append(layer.where("size = 1").select("tree", "digest", F.lit(number).alias("layer")))
        pages = (layer.where("size > 1").groupBy("tree", "size", F.expr(f"rank div {FAN_OUT}").alias("rank"))
                 .agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("children"))
                 .select("tree", "rank", "size", F.col("children.digest").alias("children")))
        hashed = persisted(pages.mapInArrow(hash_up, "tree string, rank long, size long, children array<string>, digest string, height int"),
                           "manifest-records")
        records.append(hashed.select("digest", "children", "height"))
        layer = hashed.select("tree", "rank", F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"), "digest")
    roots.append(layer.select("tree", "digest", F.lit(layers).alias("layer")))
    return HashTrees(nodes, _all(records) if records else None, _all(roots), layers)


def _all(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for other in others:
        first = first.unionByName(other)
    return first


def _descend(trees: HashTrees, roots: DataFrame, requests: DataFrame) -> DataFrame:
    """Add to each request (``tree``, ``rank`` and ``asked``) the digest found there and its path to the very top.

    ``roots`` has each tree's own ``path`` above its root.
    """
    requests = requests.select("tree", "rank", "asked")
    schema = requests.schema.add("digest", "string").add("path", ArrayType(StringType()))
    names = schema.names

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                page = batch.slice(row, 1)
                tree, rank, children, height, above = (page.column(name)[0].as_py() for name in ("tree", "rank", "children", "height", "path"))
                levels, wanted = levels_above(children, height), page.column("wanted").flatten()
                digits = wanted.field("digit").to_pylist()
                yield pa.RecordBatch.from_arrays([
                    pa.array([tree] * len(digits), pa.string()), pa.array([rank * FAN_OUT + digit for digit in digits], pa.int64()),
                    wanted.field("asked"), pa.array([children[digit] for digit in digits], pa.string()),
                    pa.array([path_segment(levels, digit) + above for digit in digits], pa.list_(pa.string()))], names=names)

    found = roots.where(F.col("layer") == trees.layers).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")
    records = trees.records and trees.records.dropDuplicates(["digest"])
    for layer in reversed(range(trees.layers)):
        # Above the leaves, one request is made for all that go the same way.
        rank = F.expr(f"rank div {FAN_OUT ** layer}L")
        asked = requests if not layer else requests.select("tree", rank.alias("rank")).distinct().withColumn("asked", F.lit(None).cast(schema["asked"].dataType))
        wanted = (asked.groupBy("tree", F.expr(f"rank div {FAN_OUT}").alias("rank"))
                  .agg(F.collect_list(F.struct((F.col("rank") % FAN_OUT).cast("int").alias("digit"), "asked")).alias("wanted")))
        found = (found.join(wanted, ["tree", "rank"]).join(records, "digest")
                 .select("tree", "rank", "children", "height", "path", "wanted")
                 .mapInArrow(select, schema))
        at_root = roots.where(F.col("layer") == layer).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")
        if layer:
            found = found.select("tree", "rank", "digest", "path").unionByName(at_root)
        else:
            found = found.unionByName(at_root.join(requests, ["tree", "rank"]).select(*names))
    return found if trees.layers else found.join(requests, ["tree", "rank"]).select(*names)


@dataclass
class Manifest:
    """Hash trees of the groups (``documents``) and the one above them (``groups``), whose leaves are the groups' roots."""

    documents: HashTrees
    groups: HashTrees


def build_manifest(documents: DataFrame, fields: list[str], group: str = "lang", order: str = "doc_id",
                   carry: dict[str, Column] | None = None) -> Manifest:
    """Hash every row of ``documents`` over ``fields`` and build the trees above them.

    The rows of a ``group`` ascend by ``order``, the groups by their name's bytes; null comes first
    in both. Rows that share an id ascend by digest. ``carry`` names values to keep with each row.
    """
    kept = F.struct(*[value.alias(name) for name, value in (carry or {order: documents[order]}).items()])
    rows = documents.select(F.coalesce(F.concat(F.lit("="), documents[group].cast("string")), F.lit("")).alias("tree"),
                            documents[order].alias("key"), leaf_digest(*[documents[name] for name in fields]).alias("digest"), kept.alias("asked"))
    trees = _build(persisted(_ranked(rows, ["key", "digest"]), "manifest-ranks"))
    trees.roots = persisted(trees.roots, "manifest-roots")
    tops = trees.roots.select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("group")).alias("asked"))
    return Manifest(trees, _build(persisted(_ranked(tops, ["asked"]), "manifest-groups")))


def prove(manifest: Manifest) -> DataFrame:
    """Find every document from the root of the manifest down.

    Returns one row per document: ``document`` (what was carried), ``leaf`` (its digest), ``subroot`` (its
    group's root), ``root`` (the manifest's) and ``path``, from the leaf upwards (see `path_segment`);
    `fold` leads from a leaf over its path to the root. An empty table gives no rows.
    """
    top = manifest.groups.roots.withColumn("path", F.array().cast("array<string>"))
    groups = _descend(manifest.groups, top, manifest.groups.nodes).select(F.col("asked.group").alias("tree"), "path")
    root = manifest.groups.roots.first()
    groups = persisted(manifest.documents.roots.join(groups, "tree")
                       .withColumn("root", F.lit(root and root.digest).cast("string")), "manifest-paths")
    found = _descend(manifest.documents, groups, manifest.documents.nodes)
    return (found.join(groups.select("tree", F.col("digest").alias("subroot"), "root"), "tree")
            .select(F.col("asked").alias("document"), F.col("digest").alias("leaf"), "subroot", "root", "path"))


def audit(documents: DataFrame, fields: list[str], presented: dict[str, str], group: str = "lang", order: str = "doc_id",
          carry: list[str] | None = None) -> DataFrame:
    """Check a presented version of every document against the manifest of ``documents``.

    ``presented`` names, for fields that may have been changed, the column with the presented value.
    Returns the columns of `prove`, ``document`` holding the ``carry`` columns (default: ``order``), and ``folded``,
    the root that the presented version leads to over the original's path: it equals
    ``root`` only if all fields are as they were.
    """
    shown = leaf_digest(*[documents[presented.get(name, name)] for name in fields])
    columns = {name: documents[name] for name in carry or [order]}
    kept = {"document": F.struct(*[column.alias(name) for name, column in columns.items()]), "shown": shown}

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = map(fold, batch.column("shown").to_pylist(), batch.column("path").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(roots, pa.string())], names=[*batch.schema.names[:-1], "folded"])

    proofs = prove(build_manifest(documents, fields, group, order, kept)).select("document.document", "leaf", "subroot", "root", "path", "document.shown")
    return proofs.mapInArrow(lead, proofs.drop("shown").schema.add("folded", "string"))
