"""The manifest and its proofs against plain hash trees over all rows."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from contrail.llm.manifest import audit, build_manifest, fold, prove

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, tree int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root above ``nodes`` and, for each of them, its siblings from below."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, place in zip(siblings, at):
            beside = place ^ 1
            own.append(("<" if beside < place else ">") + nodes[beside] if beside < len(nodes) else "")
        at = [place // 2 for place in at]
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes and nodes[0], siblings


def expected_proofs(rows):
    """Doc id, leaf, subroot, root, path and the root that the presented version leads to."""
    def leaf(row, more=0):
        doc_id, text, lang, source, n_chars, *_ = row
        values = [doc_id, source, lang, n_chars if n_chars is None else n_chars + more, text]
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted(groups[lang], key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))) for lang in order}
    climbed = {lang: climb([leaf(row) for row in trees[lang]]) for lang in order}
    root, above = climb([climbed[lang][0] for lang in order])
    for lang, upper in zip(order, above):
        subroot, own = climbed[lang]
        for row, lower in zip(trees[lang], own):
            path = lower + upper
            yield row[0], leaf(row), subroot, root, tuple(path), fold(leaf(row, int(row[0] is not None and row[0] % 7 == 0)), path)


#: Made up for the test: one language over several records, nulls everywhere, repeated rows and ids, one lone leaf.
ROWS = ([(i, f"text {i}", "en", "s", i % 50 or None, "x", 1) for i in range(700, 0, -1)]
        + [(i, None if i % 3 else "Ä", None, None, None, "x", 1) for i in range(5)]
        + [(7, "same", "de", "s", 4, "x", 1)] * 300 + [(None, "no id", "de", "s", 4, "x", 1)] * 2 + [(7, "other", "de", "s", 4, "x", 1), (1, "", "", "s", 0, "x", 1)])


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:257], [(1, "a", "en", "s", 1, "x", 1), (2, "b", "fr", "s", 1, "x", 1)], []])
def test_proofs_equal_plain_trees(spark, rows):
    documents = spark.createDataFrame(rows, COLUMNS).repartition(4)
    longer = documents.withColumn("shown", F.col("n_chars") + F.coalesce(F.col("doc_id") % 7 == 0, F.lit(False)).cast("int"))
    got = audit(longer, ["doc_id", "source", "lang", "n_chars", "text"], {"n_chars": "shown"})
    assert Counter((d.doc_id, *ds, tuple(path), folded) for d, *ds, path, folded in got.collect()) == Counter(expected_proofs(rows))


def test_paths_lead_to_the_root(spark):
    rows = spark.createDataFrame(ROWS, COLUMNS)
    for row in prove(build_manifest(rows, ["doc_id", "text"], group="source")).where("document.doc_id < 20").collect():
        assert fold(row.leaf, row.path) == row.root
