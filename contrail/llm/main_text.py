"""Extract the article of a web page with a conditional random field over its text blocks.

A page becomes the sequence of its leaf blocks in page order. Ancestor tags, words in their
class, id and role, and traits of the text are the features; a linear-chain model trained on
labelled pages decides for the whole sequence at once, by the Viterbi algorithm.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.columns import bounded_batches, packed

#: Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|title|svg|textarea|select|iframe|object"
#: Rest of a tag: only after an equals sign do quotes hide its end. What the page never closes runs to the page's end,
#: so no part is read twice.
_REST = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+"
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){_REST}(?<=/)>"
                     rf"|<({_HIDDEN})(?=[\s/>]){_REST}(?:>.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|\Z)"
                     rf"|<(/?)([a-z][^\s/>]*+)({_REST})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var wbr img".split())
#: Elements that end an open paragraph or item of the same kind.
_CLOSED_BY = {"li": frozenset(["li"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "tr": frozenset(["tr", "td", "th"]),
              "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"])}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[a-z]+")
_TRAITS = ("short", "long", "sentence", "linked", "copyright")


@lru_cache(maxsize=50_000)
def _own_features(tag: str, attributes: str) -> frozenset[str]:
    named = " ".join("".join(groups) for groups in _NAMES.findall(attributes)).lower()
    return frozenset([f"<{tag}>", *(f".{word}" for word in _PARTS.findall(named))])


@dataclass
class Block:
    """Text of one leaf block with the features of its ancestors."""

    text: str
    ancestors: frozenset[str]
    linked: int

    def traits(self) -> list[str]:
        size = len(self.text)
        shown = (size < 25, size > 100, self.text[-1] in ".!?:;\"”»…", 2 * self.linked > size, "©" in self.text)
        return [name for name, holds in zip(_TRAITS, shown) if holds]


def text_blocks(page: str) -> list[Block]:
    """Leaf blocks of a page in order, character references decoded and white space made single."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    pieces: list[str] = []
    linked = in_link = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, stack[-1][1], linked))
        pieces.clear()
        linked = 0

    def close(at: int) -> None:
        del stack[at:]

    last = 0
    for match in _MARKUP.finditer(page):
        if match.start() > last:
            piece = page[last:match.start()]
            piece = html.unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            linked += len(piece) if in_link else 0
        last = match.end()
        tag = match[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            in_link = int(not match[2]) if tag == "a" else in_link
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        finish()
        in_link = 0
        if tag in _EMPTY:
            continue
        if match[2]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if at:
                close(at)
            continue
        if stack[-1][0] == "p":
            close(len(stack) - 1)
        if stack[-1][0] in _CLOSED_BY.get(tag, ()):
            close(len(stack) - 1)
        stack.append((tag, stack[-1][1] | _own_features(tag, match[4])))
    pieces.append(html.unescape(page[last:]))
    finish()
    return blocks


@dataclass(frozen=True)
class BlockModel:
    """Weights for "belongs to the article", and of the four steps from one block to the next."""

    weights: dict[str, float]
    steps: np.ndarray

    def evidence(self, block: Block, known: dict[frozenset[str], float]) -> float:
        score = known.get(block.ancestors)
        if score is None:
            score = known[block.ancestors] = sum(self.weights.get(name, 0.0) for name in block.ancestors) + self.weights[""]
        return score + sum(self.weights.get(name, 0.0) for name in block.traits())

    def choose(self, evidence: list[float]) -> list[bool]:
        """Most likely sequence of labels (Viterbi)."""
        (stay_out, enter), (leave, stay_in) = self.steps.tolist()
        out, inside, origins = 0.0, 0.0, []
        for i, score in enumerate(evidence):
            if i:
                origins.append((inside + leave > out + stay_out, inside + stay_in >= out + enter))
                out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
            inside += score
        chosen = [inside > out]
        for origin in reversed(origins):
            chosen.append(origin[chosen[-1]])
        return chosen[::-1]


def _gradient(evidence: np.ndarray, labels: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected labels and steps, by the forward-backward algorithm."""
    n = len(evidence)
    local = np.stack([np.zeros(n), evidence], 1)
    forward, backward = local.copy(), np.zeros((n, 2))
    for i in range(1, n):
        forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + steps, axis=0)
        backward[n - 1 - i] = np.logaddexp.reduce(steps + local[n - i] + backward[n - i], axis=1)
    total = np.logaddexp.reduce(forward[-1])
    expected = np.exp(forward + backward - total)[:, 1]
    pairs = np.exp(forward[:-1, :, None] + steps + (local[1:] + backward[1:])[:, None, :] - total).sum(0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[:-1], labels[1:]), 1)
    return labels - expected, seen - pairs


def fit_block_model(pages: list[str], rounds: int = 80, hidden: float = 0.1, penalty: float = 0.001, seed: int = 3) -> BlockModel:
    """Train on pages whose article blocks start with ``*``.

    In every round each page hides a random share of its features, so that no single tag or
    class decides alone.
    """
    rng = np.random.default_rng(seed)
    parsed = [text_blocks(page) for page in pages]
    labels = [np.array([block.text.startswith("*") for block in blocks], int) for blocks in parsed]
    rows = [[["", *block.ancestors, *Block(block.text.lstrip("*"), block.ancestors, block.linked).traits()] for block in blocks]
            for blocks in parsed]
    names = sorted({name for blocks in rows for row in blocks for name in row})
    place = {name: i for i, name in enumerate(names)}
    tables = []
    for blocks in rows:
        table = np.zeros((len(blocks), len(names)))
        for i, row in enumerate(blocks):
            table[i, [place[name] for name in row]] = 1
        tables.append(table)
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    past_weights, past_steps = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        for table, known in zip(tables, labels):
            shown = table * (rng.random(len(names)) >= hidden)
            surplus, step = _gradient(shown @ weights, known, steps)
            slope = surplus @ shown - penalty * weights
            past_weights += slope ** 2
            past_steps += step ** 2
            weights += 0.3 * slope / np.sqrt(past_weights)
            steps += 0.1 * step / np.sqrt(past_steps)
    return BlockModel(dict(zip(names, weights.tolist())), steps)


def extract_main_text(pages: DataFrame, model: BlockModel, page: str = "html", carry: list[str] | None = None) -> DataFrame:
    """Main text of every page: ``document`` (the ``carry`` columns, default all, as a struct) and ``text``.

    Blocks of the article are joined by one space in page order. Null and empty pages, and
    pages without an article, give an empty text.
    """
    rows = pages.select(packed(pages, carry).alias("document"), F.col(page).alias("page"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[frozenset[str], float] = {}
        for batch in batches:
            texts = []
            for value in batch.column("page"):
                blocks = text_blocks(value.as_py() or "")
                chosen = model.choose([model.evidence(block, known) for block in blocks]) if blocks else []
                texts.append(" ".join(block.text for block, keep in zip(blocks, chosen) if keep))
            known = {} if len(known) > 100_000 else known
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(texts, pa.string())], names=["document", "text"])

    return bounded_batches(rows).mapInArrow(extract, rows.select("document").schema.add("text", "string"))
