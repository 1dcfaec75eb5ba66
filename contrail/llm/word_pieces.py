"""Encode whole texts with a BPE vocabulary that marks word ends, and decode the ids.

A merge only ever makes a token of the vocabulary. So where two neighbouring bytes stand side by
side in no token, no merge can join them, and the text can be cut there for certain. White
space is in no token, nor is punctuation beside a letter, which cuts a text into short runs; inside a
run the byte pairs cut further. The fragments are encoded independently, and their ids put
one after the other.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from contrail.llm.columns import bounded_batches, packed

#: Unicode white space, which the vocabulary's normaliser turns into one space (U+001C to U+001F are not part of it).
WHITE_SPACE = "\t-\r \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: ASCII punctuation that begins no contraction.
_MARKS = r"!-&(-/:-@\[-`{-~"
#: Latin and Cyrillic letters and ASCII digits.
_LETTERS = "A-Za-z0-9\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0400-\u0481"
#: Runs of a text: letters before a mark or white space; marks before an ASCII letter or white space; else all up to white space.
_RUN = f"[{_LETTERS}]+(?=[{_MARKS}{WHITE_SPACE}]|$)|[{_MARKS}]+(?=[A-Za-z0-9{WHITE_SPACE}]|$)|[^{WHITE_SPACE}]+"
#: Runs remembered by a worker, and the longest of them; the memory starts anew when full.
_REMEMBERED, _LONGEST = 1_000_000, 64


class _Runs(dict):
    """Ids of runs without white space, as little-endian unsigned 32-bit integers; worked out when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        whole = Tokenizer.from_file(path)
        self.normalise, self.split = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, special = stored["model"], {token["content"]: token["id"] for token in stored["added_tokens"]}
        ending, merges = model["end_of_word_suffix"], [tuple(pair) for pair in model["merges"]]
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=ending)
        plain = (token.removesuffix(ending) for token in model["vocab"])
        self.joined = {token[i:i + 2] for token in plain for i in range(len(token) - 1)}
        self.texts = np.empty(max([*model["vocab"].values(), *special.values()]) + 1, dtype=object)
        for token, number in [*model["vocab"].items(), *special.items()]:
            self.texts[number] = token
        self.special = {token: struct.pack("<I", number) for token, number in special.items()}
        self.find_special = re.compile("(" + ("|".join(map(re.escape, special)) or "(?!)") + ")")
        self.find = re.compile(_RUN).findall

    def fragments(self, word: str) -> list[str]:
        """Cut a word, one character for each byte, wherever no token holds both neighbours."""
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def words(self, run: str) -> list[str]:
        """Normalised words of a run, one character for each byte. Letters of ASCII stand for themselves."""
        if run.isascii() and run.isalpha():
            return [run.lower()]
        return [word for word, _ in self.split(self.normalise(run))]

    def __missing__(self, run: str) -> bytes:
        numbers = []
        for word in self.words(run):
            *inner, last = self.fragments(word)
            for fragment in inner:
                numbers += [token.id for token in self.inner.tokenize(fragment)]
            numbers += [token.id for token in self.last.tokenize(last)]
        ids = struct.pack(f"<{len(numbers)}I", *numbers)
        if len(run) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[run] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the odd parts of its split are special tokens."""
        parts = self.find_special.split(text)
        found = [self.special[part] if i % 2 else b"".join(map(self.__getitem__, self.find(part))) for i, part in enumerate(parts)]
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.texts[ids].tolist())


@lru_cache(maxsize=2)
def _load(path: str) -> _Runs:
    return _Runs(path)


def encode_words(documents: DataFrame, vocabulary: str, text: str = "text", carry: list[str] | None = None,
                 digests: bool = False) -> DataFrame:
    """Encode each whole text by the tokenizer file ``vocabulary`` (JSON) and decode the ids.

    Returns one row per input row: ``document`` (the ``carry`` columns, default all, as a struct),
    ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (the tokens
    with a space between them, in UTF-8: such vocabularies lower-case and do not keep white
    space). With ``digests`` the last two hold their SHA-256 instead. Null, empty and blank texts have no
    tokens. The file's special tokens are recognised in a text and none are added. The file is
    sent to every executor; it needs a normaliser that does not look across white space.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = urlparse(vocabulary).path.rsplit("/", 1)[-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _load(SparkFiles.get(name))
        for batch in batches:
            counts, ids, decoded = [], [], []
            for value in batch.column("text"):
                own = runs.encode(value.as_py() or "")
                raw = runs.decode(own).encode()
                counts.append(len(own))
                ids.append(hashlib.sha256(own).digest() if digests else own.tobytes())
                decoded.append(hashlib.sha256(raw).digest() if digests else raw)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                names=["document", "n_tokens", "ids", "decoded"])

    rows = documents.select(packed(documents, carry).alias("document"), F.col(text).alias("text"))
    schema = rows.select("document").schema.add("n_tokens", "long").add("ids", "binary").add("decoded", "binary")
    return bounded_batches(rows).mapInArrow(encode, schema)
