"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter leads from one to the other. Every
word generates its edits and probes them against Bloom filters of the vocabulary, which are cut
into shards by word length and held by every task. Only edits that a filter knows are shuffled, to an
exact join with the vocabulary that removes false positives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.columns import bounded_batches, persisted

#: Letters that make up words; A-Z count as a-z.
LETTERS = "a-zÀ-ÿ"
#: Distinct words a task counts before it hands on what it has.
_COUNTED = 1_000_000
#: Vocabulary words for each 64-bit block of a filter, and the most blocks broadcast at once (64 MB).
_PER_BLOCK, MAX_BLOCKS = 4, 8 << 20
#: Edits probed at once.
_PROBED = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 1 << 64))


def count_words(documents: DataFrame, text: str = "text", min_length: int = 5) -> DataFrame:
    """How often (``n``) each ``word`` of ``min_length`` letters or more occurs in all texts."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column("text").drop_null():
                found.update(word.findall(value.as_py().lower().decode()))
                if len(found) > _COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    # As bytes, lower-casing leaves all but A-Z alone.
    texts = bounded_batches(documents.select(documents[text].cast("binary").alias("text")))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words of equal length and their letters as a matrix, in parts of bounded size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        alike = np.flatnonzero(lengths == length)
        for part in np.array_split(alike, -(-len(alike) * length // _PROBED)):
            letters = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), "<u4")
            yield part, letters.reshape(len(part), length).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(length, _BASE, np.uint64)], dtype=np.uint64)


def _places(sums: np.ndarray, blocks: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Round, block and the bits in it of each word, given by the sum of its letters times the powers of the base."""
    mixed = (sums ^ (sums >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros_like(mixed)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return (mixed >> np.uint64(56)) % np.uint64(rounds), (mixed >> np.uint64(24)) % np.uint64(blocks), bits


def _near_candidates(vocabulary: DataFrame, max_blocks: int) -> DataFrame:
    """Edits of each word that the filters know: ``other``, with the ``word`` and its ``n``.

    Of two near words, the longer one or else the one with the smaller letter generates the other. A
    vocabulary too large for one broadcast is divided among several rounds of filters.
    """
    spark = vocabulary.sparkSession
    sizes = {length: count for length, count in vocabulary.groupBy(F.length("word")).count().collect()}
    letters = [ord(row.letter) for row in vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect() if row.letter]
    rounds = -(-sum(sizes.values()) // (_PER_BLOCK * max_blocks)) or 1
    blocks = {length: -(-count // (_PER_BLOCK * rounds)) for length, count in sizes.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in _by_length(batch.column("word").to_pylist()):
                length = matrix.shape[1]
                turn, block, bits = _places((matrix * _powers(length)[:length]).sum(axis=1, dtype=np.uint64), blocks[length], rounds)
                yield pa.RecordBatch.from_arrays([pa.array(turn.astype(np.int32)), pa.array(np.full(len(bits), length, np.int32)),
                                                  pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))],
                                                 names=["turn", "length", "block", "bits"])

    placed = persisted(vocabulary.select("word").mapInArrow(place, "turn int, length int, block long, bits long")
                       .groupBy("turn", "length", "block").agg(F.bit_or("bits").alias("bits")), "word-filters")
    found = []
    for turn in range(rounds):
        filters = {length: np.zeros(count, np.uint64) for length, count in blocks.items()}
        rows = placed.where(F.col("turn") == turn).toArrow()
        of, at, bits = (rows.column(name).to_numpy() for name in ("length", "block", "bits"))
        for length, own in filters.items():
            own[at[of == length]] = bits[of == length].view(np.uint64)
        found.append(_probe(vocabulary, spark.sparkContext.broadcast(filters), letters, turn, rounds))
    first, *others = found
    for other in others:
        first = first.unionByName(other)
    return first


def _probe(vocabulary: DataFrame, filters, letters: list[int], turn: int, rounds: int) -> DataFrame:
    def known(sums: np.ndarray, length: int) -> np.ndarray:
        own = filters.value.get(length)
        if own is None:
            return np.zeros(sums.shape, bool)
        of, block, bits = _places(sums, len(own), rounds)
        return (own[block] & bits == bits) & (of == turn)

    def edits(words: list[str]) -> Iterator[tuple[int, str]]:
        for numbers, matrix in _by_length(words):
            length = matrix.shape[1]
            powers = _powers(length)[:length]
            terms = matrix * powers
            total = terms.sum(axis=1, dtype=np.uint64)[:, None]
            below = np.cumsum(terms, axis=1, dtype=np.uint64)
            shorter = known(below - terms + (total - below) * _UNBASE, length - 1)
            # Without any one of several equal letters in a row, the same word is left.
            shorter[:, :-1] &= matrix[:, :-1] != matrix[:, 1:]
            for row, at in zip(*np.nonzero(shorter)):
                word = words[numbers[row]]
                yield numbers[row], word[:at] + word[at + 1:]
            for letter in letters:
                replaced = known(total + (np.uint64(letter) - matrix) * powers, length) & (matrix < letter)
                for row, at in zip(*np.nonzero(replaced)):
                    word = words[numbers[row]]
                    yield numbers[row], word[:at] + chr(letter) + word[at + 1:]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(edits(batch.column("word").to_pylist()))
            own = batch.take(pa.array([number for number, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([edit for _, edit in found], pa.string()), *own.columns], names=["other", "word", "n"])

    return vocabulary.select("word", "n").mapInArrow(probe, "other string, word string, n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to its own form and so on; ``root`` is the last. Each step doubles the way covered."""
    at = persisted(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        at = persisted(at.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "word-roots")
        if at.where("moved").isEmpty():
            return at.select("word", "root")
        at = at.drop("moved")


def group_variants(documents: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2,
                   max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Find for each word of the texts the more usual spelling it may be a variant of.

    Words are runs of letters (`LETTERS`, A-Z lower-cased) of at least ``min_length`` that occur
    ``min_count`` times. Returns one row per word: ``word``, ``n`` (occurrences), ``n_near`` (words one letter
    away), ``form`` (the most frequent of these, ties going to the first in code-point order, if it
    occurs at least ``ratio`` times as often; else null), ``form_n`` and ``root``, to which forms lead step by
    step. Null, empty and wordless texts add nothing; an empty table gives no rows.
    """
    vocabulary = persisted(count_words(documents, text, min_length).where(F.col("n") >= min_count), "vocabulary")
    candidates = _near_candidates(vocabulary, max_blocks)
    pairs = persisted(candidates.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other"), "near-words")
    both = (pairs.select("word", "other", "other_n")
            .unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rarity"), "other")).alias("best"))
    usual = -F.col("best.rarity") >= ratio * F.col("n")
    words = persisted(vocabulary.join(near, "word", "left")
                      .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                              F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.rarity")).alias("form_n")), "word-forms")
    roots = _last_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
