"""Remove passages of three or more lines that occurred earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.columns import packed, persisted

#: Consecutive lines that are compared together.
WINDOW_LINES = 3


def remove_repeated_lines(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          carry: list[str] | None = None) -> DataFrame:
    """Drop the lines covered by a window of three lines that also starts earlier.

    Windows are three consecutive lines with visible text, compared without outer white
    space. The occurrence in the smallest id, and there the first one, stays; of all later
    ones the covered lines go, overlapping windows merged, with blank lines between them.
    Windows are judged on the input, not on what is left.

    Returns one row per input row: ``document`` (the ``carry`` columns, default all, as a
    struct), ``n_lines``, ``n_removed`` and ``text`` (what is left). Null text stays null;
    texts of fewer than three lines are never changed; rows that repeat both id and text count
    as one document and are treated alike; a null id comes before all others.
    """
    text_hash = F.xxhash64(documents[text])
    lines = F.split(documents[text], "\n")
    shown = F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("at"), F.trim(F.translate(line, "\t\r", "  ")).alias("line"))),
                     lambda x: x["line"] != "")
    windows = (documents.select(documents[doc_id].alias("id"), text_hash.alias("text_hash"), shown.alias("lines"))
               .where(F.size("lines") >= WINDOW_LINES)
               .select("id", "text_hash", "lines",
                       F.explode(F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES)).alias("number"))
               .select(F.struct("id", "text_hash", "number").alias("place"),
                       F.xxhash64(*[F.get("lines", F.col("number") + i)["line"] for i in range(WINDOW_LINES)]).alias("window"),
                       F.get("lines", F.col("number"))["at"].alias("first"),
                       (F.get("lines", F.col("number") + WINDOW_LINES - 1)["at"] + 1).alias("last")))
    # Hashed once and stored, as both steps below read them.
    windows = persisted(windows, "line-windows")
    earliest = (windows.groupBy("window").agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
                .where(F.col("earliest") != F.col("latest")).select("window", "earliest"))
    later = (windows.join(earliest, "window").where(F.col("place") != F.col("earliest"))
             .select("place.id", "place.text_hash", "first", "last").distinct())

    by_place = Window.partitionBy("id", "text_hash").orderBy("first")
    starts_run = F.coalesce((F.col("first") > F.lag("last").over(by_place)).cast("int"), F.lit(1))
    runs = (later.withColumn("starts", starts_run).withColumn("run", F.sum("starts").over(by_place))
            .groupBy("id", "text_hash", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs")))

    own = documents.select(packed(documents, carry).alias("document"), documents[text].alias("text"),
                           documents[doc_id].alias("own_id"), text_hash.alias("own_hash"))
    kept = F.zip_with(F.concat(F.array(F.lit(0)), F.col("runs.last")),
                      F.concat(F.col("runs.first"), F.array(F.size("lines"))),
                      lambda start, end: F.slice("lines", start + 1, end - start))
    removed = F.aggregate("runs", F.lit(0), lambda total, run: total + run["last"] - run["first"])
    return (own.join(runs, own.own_id.eqNullSafe(runs.id) & (own.own_hash == runs.text_hash), "left")
            .select("document", "text", "runs", F.split("text", "\n").alias("lines"))
            .select("document", F.greatest(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
                    F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(kept), "\n")).alias("text")))
