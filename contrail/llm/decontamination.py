"""Find benchmark passages inside a corpus.

A window is ``window`` consecutive words of a benchmark item (a shorter item is one
window). Windows are compared as sequences of short shingles. One pass over the corpus
keeps only the positions whose shingle occurs in the benchmark; their counts order the
shingles by rarity, and each window is looked up by its rarest shingle alone, the only
prefix an exact containment needs. Position and length bounds and a comparison of the
whole shingle run, by its hash, then settle each candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.columns import alphanumeric_words, packed, persisted

#: Words in a shingle; windows of fewer words are one shingle.
SHINGLE = 3


def _shingle_at(position: Column, width: int) -> Column:
    return F.xxhash64(F.lit(width), *[F.get("words", position + i) for i in range(width)])


def _shingles_from(start: Column, length: Column, width: int) -> Column:
    return F.transform(F.sequence(start, start + length - width), lambda position: _shingle_at(position, width))


def _benchmark_windows(benchmark: DataFrame, window: int, item_id: str, text: str) -> DataFrame:
    """Distinct windows: width of their shingles, the shingle hashes in order, and a window id."""
    items = (benchmark.where(F.col(item_id).isNotNull())
             .select(F.col(item_id).cast("string").alias("item"), alphanumeric_words(F.col(text)).alias("words"))
             .where(F.size("words") > 0)
             .select("item", "words", F.least(F.size("words"), F.lit(window)).alias("length"),
                     F.least(F.size("words"), F.lit(SHINGLE)).alias("width")))
    starts = items.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("start"))
    hashes = None
    for width in range(1, SHINGLE + 1):
        own = _shingles_from(F.col("start"), F.col("length"), width)
        hashes = F.when(F.col("width") == width, own) if hashes is None else hashes.when(F.col("width") == width, own)
    return (starts.select("item", "width", "length", hashes.alias("shingles"))
            .withColumn("window_id", F.xxhash64("width", "shingles")).distinct())


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text",
                       carry: list[str] | None = None) -> DataFrame:
    """Mark the words of each document that lie inside an occurrence of a benchmark window.

    Returns one row per input row: ``document`` (the ``carry`` columns, default all, as a
    struct), ``n_words``, ``n_hit`` (words covered), ``spans`` (covered word ranges, first
    and one past the last, sorted; they may overlap) and ``item_ids`` (matching items, sorted
    as text). Null or empty text has no words and no hits; repeated rows are each
    reported; benchmark rows without id or words are ignored; an empty benchmark marks
    nothing. Words are compared by 64-bit hashes of their shingles.
    """
    windows = persisted(_benchmark_windows(benchmark, window, item_id, item_text), "benchmark-windows")
    known = persisted(windows.select(F.explode("shingles").alias("shingle")).distinct(), "benchmark-shingles")
    widths = sorted(row[0] for row in windows.select("width").distinct().collect()) or [SHINGLE]

    # One row per word, and one more at the end that stands for the document itself.
    words = documents.select(packed(documents, carry).alias("document"),
                             F.monotonically_increasing_id().alias("row_id"),
                             alphanumeric_words(documents[text]).alias("words"))
    places = words.select("*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("position"))
    is_document = F.col("position") == F.size("words")
    hashes = [_shingle_at(F.col("position"), width) for width in widths]
    if len(widths) == 1:
        places = places.select("*", F.lit(widths[0]).alias("width"), hashes[0].alias("shingle"))
    else:
        places = (places.select("*", F.explode(F.array(*[F.struct(F.lit(w).alias("width"), h.alias("shingle"))
                                                         for w, h in zip(widths, hashes)])).alias("one"))
                  .where(~is_document | (F.col("one.width") == widths[0]))
                  .select("document", "row_id", "words", "position", "one.width", "one.shingle"))
    marker = 0
    known = known.unionByName(
        documents.sparkSession.range(1).select(F.lit(marker).cast("long").alias("shingle")))
    places = places.select("row_id", "position", "width",
                           F.when(is_document, F.lit(marker).cast("long")).otherwise(F.col("shingle")).alias("shingle"),
                           F.when(is_document, F.col("document")).alias("document"))
    found = persisted(places.join(known, "shingle"), "benchmark-places")

    rows = found.where(F.col("shingle") == marker).select("row_id", "document", F.col("position").alias("n_words"))
    found = found.where(F.col("shingle") != marker).select("row_id", "position", "width", "shingle")

    # The rarest shingle of each window; a window with a shingle the corpus lacks cannot occur.
    counts = found.groupBy("shingle").count()
    distinct = windows.select("window_id", "width", "length", "shingles").distinct()
    anchors = (distinct.select("*", F.posexplode("shingles").alias("offset", "shingle"))
               .join(counts, "shingle")
               .groupBy("window_id", "width", "length", "shingles")
               .agg(F.count("*").alias("present"), F.min(F.struct("count", "shingle", "offset")).alias("rarest"))
               .where(F.col("present") == F.size("shingles"))
               .select("window_id", "width", "length", "shingles", "rarest.shingle", "rarest.offset"))

    # Candidates travel alone and meet the shingles of their document once, as one list.
    runs = found.groupBy("row_id", "width").agg(F.array_sort(F.collect_list(F.struct("position", "shingle"))).alias("places"))
    candidates = (runs.select("row_id", "width", F.posexplode("places").alias("index", "place"))
                  .select("row_id", "width", "index", "place.shingle").join(anchors, ["width", "shingle"])
                  .select("row_id", "width", (F.col("index") - F.col("offset")).alias("first"), F.size("shingles").alias("size"),
                          "length", "window_id").where("first >= 0")
                  .groupBy("row_id", "width").agg(F.collect_list(F.struct("first", "size", "length", "window_id")).alias("candidates")))

    def position(index: Column) -> Column:
        return F.get("places", index)["position"]

    def occurs(one: Column) -> Column:
        unbroken = position(one["first"] + one["size"] - 1) - position(one["first"]) == one["size"] - 1
        return unbroken & (F.xxhash64("width", F.slice("places", one["first"] + 1, one["size"])["shingle"]) == one["window_id"])

    hits = runs.join(candidates, ["row_id", "width"]).select("row_id", F.inline(F.transform(
        F.filter("candidates", occurs),
        lambda one: F.struct(one["window_id"].alias("window_id"), position(one["first"]).alias("start"), one["length"].alias("length")))))
    hits = persisted(hits, "benchmark-hits")

    spans = (hits.select("row_id", "start", (F.col("start") + F.col("length")).alias("end"))
             .groupBy("row_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))
    items = (hits.select("row_id", "window_id").distinct()
             .join(windows.select("window_id", "item").distinct(), "window_id")
             .groupBy("row_id").agg(F.array_sort(F.collect_set("item")).alias("item_ids")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("total"), F.lit(0).alias("upto")),
        lambda a, s: F.struct((a["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["upto"]))).alias("total"),
                              F.greatest(a["upto"], s["end"]).alias("upto")), lambda a: a["total"])
    return (rows.join(spans.join(items, "row_id"), "row_id", "left")
            .select("document", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
                    "spans", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
