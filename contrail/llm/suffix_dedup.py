"""Remove every stretch of bytes that already occurred earlier in the corpus.

As in induced suffix sorting, only sampled suffixes are sorted; what holds for the suffixes
between two samples follows from them. A window of ``length`` bytes is sampled at its
``SEED`` bytes with the smallest hash, so equal windows are sampled alike wherever they
stand. Neighbouring windows with one sample form a block. Spark sorts the blocks on disk by
seed and content:

* a block that follows an equal one repeats it, and all its bytes go;
* where blocks share the seed but differ, they may have a part of their windows in common,
  if they also agree in what stands halfway to the left or right end of a window. Only the first
  block of each such kind is taken apart, and its windows on that side are sorted the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from contrail.llm.columns import bounded_batches, packed, persisted

#: Bytes compared to tell whether two blocks may share a window.
SEED = 16
#: Windows hashed at once; bounds the memory that a long text takes.
SLICE = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(32))
    values *= _ODD
    values ^= values >> np.uint64(29)
    return values


def _joined(hashes: np.ndarray, distance: int) -> np.ndarray:
    """Hash of each string made of two hashed ones that start ``distance`` apart."""
    second = hashes[distance:] * _ODD
    second += hashes[:-distance]
    return _mix(second)


def _hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``SEED`` bytes and of all those of ``length`` bytes."""
    size = 8
    words = np.ndarray(len(data) - size + 1, "<u8", np.ascontiguousarray(data), strides=(1,))
    hashes = _mix(words)
    while size < SEED:
        hashes, size = _joined(hashes, size), 2 * size
    seeds = hashes
    while size < length:
        step = min(size, length - size)
        hashes, size = _joined(hashes, step), size + step
    return seeds, hashes


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = np.minimum(values[:-step], values[step:]), size + step
    return values


def _slices(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Position, seed hashes, window hashes, and which windows lie within one text, slice by slice."""
    for at in range(0, len(data) - length + 1, SLICE):
        seeds, windows = _hashes(data[at:at + SLICE + length - 1], length)
        whole = np.ones(len(windows), bool)
        for end in ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(windows) + length)] - at:
            whole[max(0, end - length + 1):end] = False
        yield at, seeds, windows, whole


def _samples(seeds: np.ndarray, length: int) -> np.ndarray:
    """Where the sample of each window starts: at its smallest seed, the first one of equals."""
    low = np.uint64(0xFFFFFFFF)
    return (_smallest((seeds & ~low) | np.arange(len(seeds), dtype=np.uint64), length - SEED + 1) & low).astype(np.int64)


def _blocks(data: np.ndarray, ends: np.ndarray, length: int) -> list[np.ndarray]:
    """Seed, content hash, start, end and sides of each block of windows with the same sample.

    Any window reaches at least half of its free length to the left or to the right of the seed, so
    blocks that have one in common agree in one of their sides: the hashes (16 bits each) of what stands there.
    """
    found = [[np.empty(0, kind)] for kind in ("u8", "u8", "i8", "i8", "u8")]
    half = (length - SEED) // 2
    for at, seeds, windows, whole in _slices(data, ends, length):
        sample = _samples(seeds, length)
        sample[~whole] = -1
        change = np.flatnonzero(np.diff(sample)) + 1
        first, last = np.r_[0, change], np.r_[change, len(sample)] - 1
        first, last = first[whole[first]], last[whole[first]]
        content = _mix(_mix(windows[first] * _ODD + windows[last]) + (last - first).astype(np.uint64))
        middle, low = sample[first], np.uint64(0xFFFF)
        left = np.where(middle >= half, seeds[middle - half], content) & low
        right = np.where(middle + half < len(seeds), seeds[np.minimum(middle + half, len(seeds) - 1)], content) & low
        for column, values in zip(found, (seeds[middle], content, at + first, at + last + length, left << np.uint64(16) | right)):
            column.append(values)
    return [np.concatenate(column) for column in found]


def _single_windows(data: np.ndarray, ends: np.ndarray, length: int, on_left: np.ndarray, on_right: np.ndarray) -> list[np.ndarray]:
    """The same for single windows, which have no sides: those of each block that reach far to a side on which it agrees."""
    found = [[np.empty(0, kind)] for kind in ("u8", "u8", "i8", "i8", "u8")]
    for at, seeds, windows, whole in _slices(data, ends, length):
        first = np.flatnonzero(whole)
        block = np.searchsorted(ends, at + first, "right")
        far_left = _samples(seeds, length)[first] - first >= (length - SEED) // 2
        first = first[np.where(far_left, on_left[block], on_right[block])]
        for column, values in zip(found, (seeds[first], windows[first], at + first, at + first + length, np.zeros(len(first), "u8"))):
            column.append(values)
    return [np.concatenate(column) for column in found]


def _in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Documents by id and variant, null ids first, each one once."""
    known = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
    keys = np.stack([batch.column("variant").to_numpy(), batch.column("id").fill_null(0).to_numpy(), known])
    order = np.lexsort(keys)
    new = np.r_[True, (np.diff(keys[:, order]) != 0).any(axis=0)][:len(order)]
    return batch.take(pa.array(order[new]))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array of bytes, and where each one starts, with the end of the last."""
    texts = pa.concat_arrays([texts.fill_null("")]).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _rows(batch: pa.RecordBatch, owner: np.ndarray, seed: np.ndarray, content: np.ndarray,
          start: np.ndarray, end: np.ndarray, sides: np.ndarray) -> pa.RecordBatch:
    """Blocks as rows; those equal to an earlier one of the batch are merged to stretches without content.

    Settling these at once keeps text that is copied everywhere from gathering in one task.
    """
    first = np.zeros(len(content), bool)
    first[np.unique(content, return_index=True)[1]] = True
    again = np.flatnonzero(~first)
    apart = np.ones(len(again), bool)
    apart[1:] = (owner[again[1:]] != owner[again[:-1]]) | (start[again[1:]] > end[again[:-1]])
    opening = np.flatnonzero(apart)
    closing = np.r_[opening[1:], len(again)][:len(opening)] - 1
    kept = np.flatnonzero(first)
    rows = np.r_[kept, again[opening]]
    settled = np.arange(len(rows)) >= len(kept)
    seed = np.where(settled, _mix(np.arange(len(rows), dtype=np.uint64)), seed[rows]).astype(np.uint32).view(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(seed), pa.array(content[rows].view(np.int64), mask=settled),
         batch.column("id").take(pa.array(owner[rows])), batch.column("variant").take(pa.array(owner[rows])),
         pa.array(start[rows].astype(np.int32)), pa.array((np.r_[end[kept], end[again[closing]]] - start[rows]).astype(np.int32)),
         pa.array(sides[rows].astype(np.uint32).view(np.int32))],
        names=["seed", "content", "id", "variant", "start", "size", "sides"])


def _merged(spans: list[dict]) -> list[list[int]]:
    runs: list[list[int]] = []
    for start, end in sorted((span["start"], span["start"] + span["size"]) for span in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def remove_repeated_bytes(documents: DataFrame, length: int = 100, text: str = "text", doc_id: str = "doc_id",
                          carry: list[str] | None = None, digests: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller integer id, or further to the front of the same
    one. Strings lie within one text (as UTF-8) and are judged on the input, not on what is
    left; ``length`` is at least 40. Strings count as equal when their 64-bit hashes and those of their
    seeds agree.

    Returns one row per input row: ``document`` (the ``carry`` columns, default all, as a
    struct), ``n_bytes``, ``n_removed``, ``n_spans`` (separate stretches removed) and ``kept`` (the
    remaining bytes, which may start or end inside a character; with ``digests`` their SHA-256).
    Null counts as empty; shorter texts stay whole; rows that repeat both id and text count as
    one document and are treated alike; a null id comes before all others.
    """
    if length < SEED + 8:
        raise ValueError(f"length must be at least {SEED + 8}")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = _in_order(batch)
            data, offsets = _bytes_of(batch.column("text"))
            seed, content, start, end, sides = _blocks(data, offsets[1:], length)
            owner = np.searchsorted(offsets, start, "right") - 1
            yield _rows(batch, owner, seed, content, start - offsets[owner], end - offsets[owner], sides)

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = _in_order(batch)
            data, offsets = _bytes_of(batch.column("text"))
            spans = batch.column("spans")
            owners = np.repeat(np.arange(len(batch)), spans.value_lengths().to_numpy())
            places = spans.flatten()
            starts, sizes = (places.field(name).to_numpy().astype(np.int64) for name in ("start", "size"))
            sides = [places.field(name).to_numpy(zero_copy_only=False) for name in ("same_left", "same_right")]
            order = np.lexsort((starts, owners))
            owners, starts, sizes = owners[order], starts[order], sizes[order]
            borders = np.r_[0, np.cumsum(sizes)]
            shift = offsets[owners] + starts - borders[:-1]
            pieces = data[np.arange(borders[-1]) + np.repeat(shift, sizes)]
            seed, content, start, end, sides = _single_windows(pieces, borders[1:], length, *[side[order] for side in sides])
            piece = np.searchsorted(borders, start, "right") - 1
            inside = starts[piece] - borders[piece]
            yield _rows(batch, owners[piece], seed, content, start + inside, end + inside, sides)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, kept = [], [], [], []
            for value, spans in zip(batch.column("text"), batch.column("spans")):
                raw = (value.as_py() or "").encode()
                runs = _merged(spans.as_py() or [])
                edges = [0, *[edge for run in runs for edge in run], len(raw)]
                left = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                sizes.append(len(raw))
                removed.append(len(raw) - len(left))
                counts.append(len(runs))
                kept.append(hashlib.sha256(left).digest() if digests else left)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), *[pa.array(values, pa.int64()) for values in (sizes, removed, counts)], pa.array(kept, pa.binary())],
                names=["document", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = bounded_batches(documents.select(
        F.struct(documents[doc_id].cast("long").alias("id"), F.hash(documents[text]).alias("variant")).alias("own"),
        documents[text].alias("text"), packed(documents, carry).alias("document")))
    found = "seed int, content long, id long, variant int, start int, size int, sides int"
    place = ["id", "variant", "start", "size"]

    by_seed = (Window.partitionBy("seed").orderBy("content", "id", "variant", "start")
               .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    by_content = Window.partitionBy("seed", "content").orderBy("id", "variant", "start")
    repeats = F.col("content").isNull() | (F.rank().over(by_content) > 1)
    first = F.when(~F.col("repeats"), F.col("content"))

    def differ(window: WindowSpec) -> Column:
        return F.coalesce(F.min(first).over(window) != F.max(first).over(window), F.lit(False))

    left, right = F.shiftright("sides", 16), F.col("sides").bitwiseAND(0xFFFF)
    blocks = persisted(
        rows.select("own.id", "own.variant", "text").mapInArrow(sample, found)
        .withColumn("mixed", F.min("content").over(by_seed) != F.max("content").over(by_seed))
        .withColumn("repeats", repeats).where("repeats or mixed")
        .withColumn("same_left", differ(Window.partitionBy("seed", left)))
        .withColumn("same_right", differ(Window.partitionBy("seed", right)))
        .where("repeats or same_left or same_right").select(*place, "repeats", "same_left", "same_right"), "repeated-blocks")

    own = F.struct("id", "variant").alias("own")
    # Sets, as rows that repeat a document find each place again.
    unclear = blocks.where("not repeats").groupBy(own).agg(F.collect_set(F.struct("start", "size", "same_left", "same_right")).alias("spans"))
    # The unused column keeps this shuffle of the texts equal to the one below, so that Spark runs it once.
    windows = (rows.join(unclear, "own").select("own.id", "own.variant", "text", "spans", "document")
               .mapInArrow(take_apart, found).withColumn("repeats", repeats).where("repeats"))
    removed = blocks.where("repeats").select(place).union(windows.select(place))
    rows = rows.join(removed.groupBy(own).agg(F.collect_set(F.struct("start", "size")).alias("spans")), "own", "left").select("document", "text", "spans")
    schema = (rows.select("document").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))
    return rows.mapInArrow(cut, schema)
