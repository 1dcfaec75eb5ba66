"""Turn a raw corpus into clean, encoded training documents, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.byte_pairs import encode_documents
from contrail.llm.decontamination import find_contamination
from contrail.llm.line_dedup import remove_repeated_lines
from contrail.llm.ngram_join import join_similar
from contrail.llm.quality_classifier import fit_quality_model, score_documents
from contrail.llm.queries import VOCABULARY
from contrail.session import fresh_folder, table_path

#: Documents scoring lower are rejected.
MIN_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    model = fit_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_documents(docs, model).where(F.col("score") >= MIN_QUALITY).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occurred earlier; those with nothing else go."""
    names = docs.columns
    left = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") == 0, F.col("document.n_chars")).otherwise(F.length("text"))}
    return left.select(*[changed.get(name, F.col("document")[name]).alias(name) for name in names])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Near duplicates share at least 80 in a hundred of their five-word shingles; null and blank
    texts have none. Rows that repeat both id and text are one document, of which one row
    stays. A null id comes after all others; different texts may share an id.
    """
    # Apart from the documents' own columns, whatever their names.
    keyed = docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("document"), docs["doc_id"].alias("doc_id"),
                        docs["text"].alias("text"), F.xxhash64("doc_id", "text").alias("document_key"))
    groups = (join_similar(keyed, percent=80, width=5, doc_id="document_key", rare_first=True)
              .select(F.col("doc_id").alias("document_key"), "component_id").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "document_key")).alias("first")
    kept = (keyed.select("document_key", "doc_id").distinct().join(groups, "document_key")
            .groupBy("component_id").agg(first).select("first.document_key"))
    return keyed.dropDuplicates(["document_key"]).join(kept, "document_key", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with less than one word in twenty inside a benchmark passage."""
    found = find_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.where((F.col("n_hit") == 0) | (20 * F.col("n_hit") < F.col("n_words"))).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, little-endian unsigned 32-bit, and whether they decode to its text."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    same = F.col("decoded") == F.coalesce(F.col("document.text"), F.lit("")).cast("binary")
    return encoded.select("document.doc_id", "document.lang", "document.source", "n_tokens", "ids", same.alias("decodes"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        folder = fresh_folder(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
