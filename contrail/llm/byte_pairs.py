"""Encode whole texts with a byte-level BPE vocabulary and decode the ids again.

Long texts are cut into overlapping chunks that are split into pre-tokens independently.
Two neighbouring scans are joined where their pre-token boundaries fall together inside
the overlap; from there on both would split the text alike. The pieces between such points
are encoded one by one, which gives the ids of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.columns import bounded_batches, packed

#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and of the overlap with the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10
_LONG_SPACE = regex.compile(r"\s{100000,}")


@lru_cache(maxsize=2)
def _load(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    tokens = np.empty(max(ranks.values()) + 1, dtype=object)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens


def _boundaries(text: str, start: int, end: int) -> list[int]:
    """Pre-token ends found by a scan of ``text[start:end]``, without the last, which the cut may have moved.

    Ends after white space are left out: a space is split off by what follows it.
    """
    scan = regex.compile(PATTERN).finditer(text[start:end])
    found = [start + match.end() for match in scan]
    return [at for at in found[:-1] if not text[at - 1].isspace()]


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """Cut ``text`` at pre-token boundaries, so that encoding each part alone gives the same ids.

    Neighbouring scans that never meet in the overlap (one very long word) stay in one piece.
    """
    if len(text) <= chunk:
        return [text]
    cuts = [0]
    scans = ((start, _boundaries(text, start, start + chunk + overlap)) for start in range(0, len(text), chunk))
    _, before = next(scans)
    for start, after in scans:
        # The earlier scan is trusted as far as it runs from an agreed boundary.
        agreed = sorted(set(after).intersection(before[-overlap:] if before else ()))
        if agreed:
            cuts.append(agreed[0])
            before = after
        else:
            before = _boundaries(text, cuts[-1], start + chunk + overlap)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text.

    Very long white space, on which the library's pattern fails, is one pre-token but for its last character before
    other text, so it is merged without the pattern.
    """
    ids, last = [np.empty(0, np.uint32)], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [encoding.encode_to_numpy(part, disallowed_special=()) for part in pieces(text[last:run.start()])]
        ids.append(np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32))
        last = end
    ids += [encoding.encode_to_numpy(part, disallowed_special=()) for part in pieces(text[last:])]
    return np.concatenate(ids).astype("<u4")


def encode_documents(documents: DataFrame, vocabulary: str, text: str = "text",
                     carry: list[str] | None = None, digests: bool = False) -> DataFrame:
    """Encode each whole text by the ranks in the file ``vocabulary`` and decode the ids.

    Returns one row per input row: ``document`` (the ``carry`` columns, default all, as a
    struct), ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (the raw
    bytes of all tokens, joined). With ``digests`` the last two hold their SHA-256 instead, so
    that only short rows leave the Python workers. Null and empty texts have no tokens; strings that look
    like special tokens are ordinary text. The vocabulary file is sent to every executor.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = urlparse(vocabulary).path.rsplit("/", 1)[-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, tokens = _load(SparkFiles.get(name))
        for batch in batches:
            counts, ids, decoded = [], [], []
            for value in batch.column("text"):
                own = encode_text(encoding, value.as_py() or "")
                raw = b"".join(tokens[own].tolist())
                counts.append(len(own))
                ids.append(hashlib.sha256(own).digest() if digests else own.tobytes())
                decoded.append(hashlib.sha256(raw).digest() if digests else raw)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                names=["document", "n_tokens", "ids", "decoded"])

    rows = documents.select(packed(documents, carry).alias("document"), F.col(text).alias("text"))
    schema = rows.select("document").schema.add("n_tokens", "long").add("ids", "binary").add("decoded", "binary")
    return bounded_batches(rows).mapInArrow(encode, schema)
