"""Frequency-ordered vocabularies of the categorical model inputs."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATEGORY_FIELDS = ["Carrier", "Origin", "Dest", "Route"]


def route(origin: Column, dest: Column) -> Column:
    """``ORIGIN-DEST``; null when either side is null."""
    return F.concat(origin, F.lit("-"), dest)


def with_route(df: DataFrame) -> DataFrame:
    return df.withColumn("Route", route(F.col("Origin"), F.col("Dest")))


def category_vocabularies(rows: DataFrame, fields: list[str] = CATEGORY_FIELDS) -> DataFrame:
    """(field, value, rows, index) for every distinct value of each field.

    Values are counted in one pass over all fields (partial aggregation keeps
    the shuffle to one row per distinct value and map task). Indexes follow
    rows descending, then value ascending in code-point order; nulls are not
    part of a vocabulary.
    """
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    long = rows.selectExpr(f"stack({len(fields)}, {pairs}) as (field, value)").where(F.col("value").isNotNull())
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("field").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


def indexer_from_vocabularies(vocab: DataFrame, fields: list[str] = CATEGORY_FIELDS) -> list[StringIndexerModel]:
    """One StringIndexerModel per field; unseen and null values map to that field's vocabulary size.

    Only the vocabularies (one entry per distinct category) are brought to the
    driver, which is what any fitted indexer holds. One model per field keeps
    the extra index of each field at its own vocabulary size.
    """
    grouped = (vocab.groupBy("field")
               .agg(F.array_sort(F.collect_list(F.struct("index", "value"))).alias("entries"))
               .collect())
    by_field = {r.field: [e.value for e in r.entries] for r in grouped}
    return [StringIndexerModel.from_labels(by_field.get(f, []), inputCol=f, outputCol=f"{f}_index",
                                           handleInvalid="keep") for f in fields]


def apply_indexers(indexers: list[StringIndexerModel], df: DataFrame) -> DataFrame:
    for indexer in indexers:
        df = indexer.transform(df)
    return df
