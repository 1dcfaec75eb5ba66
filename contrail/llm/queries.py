"""The corpus jobs over a folder of tables; each returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.byte_pairs import encode_documents
from contrail.llm.decontamination import find_contamination
from contrail.llm.labelled_pages import LABELLED_PAGES
from contrail.llm.line_dedup import remove_repeated_lines
from contrail.llm.main_text import extract_main_text, fit_block_model
from contrail.llm.ngram_join import join_similar
from contrail.llm.quality_classifier import fit_quality_model, score_documents
from contrail.llm.quality_rules import apply_quality_rules
from contrail.llm.sharding import shard_documents
from contrail.llm.suffix_dedup import remove_repeated_bytes
from contrail.llm.warc import archive_pages
from contrail.llm.word_pieces import encode_words
from contrail.session import table_path


#: Rank file of the multilingual byte-level vocabulary, inside the tokenizer folder.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Tokenizer file of the vocabulary with word ends.
WORD_VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside a benchmark passage; contaminated from one word in twenty."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), carry=["doc_id"])
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes."""
    documents = _table(spark, data_dir, "documents")
    checked = documents.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return (shard_documents(checked, shards=16, carry=["doc_id", "text_crc32"])
            .select("document.doc_id", "size", "document.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of three lines that occurred earlier."""
    return (remove_repeated_lines(_table(spark, data_dir, "documents"), carry=["doc_id"])
            .select("document.doc_id", "n_lines", "n_removed", "text"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and verdict of the quality rules for each document."""
    return (apply_quality_rules(_table(spark, data_dir, "documents"), carry=["doc_id"])
            .select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "distance"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document and the bytes they decode to, as digests."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return (encode_documents(_table(spark, data_dir, "documents"), vocabulary, carry=["doc_id"], digests=True)
            .select("document.doc_id", "n_tokens", F.lower(F.hex("ids")).alias("ids_sha256"),
                    F.lower(F.hex("decoded")).alias("decoded_sha256")))


def word_token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document in the vocabulary with word ends and the text they decode to, as digests."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    return (encode_words(_table(spark, data_dir, "documents"), vocabulary, carry=["doc_id"], digests=True)
            .select("document.doc_id", "n_tokens", F.lower(F.hex("ids")).alias("ids_sha256"),
                    F.lower(F.hex("decoded")).alias("decoded_sha256")))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document inside strings of 100 bytes that occurred earlier, and a digest of the others."""
    return (remove_repeated_bytes(_table(spark, data_dir, "documents"), carry=["doc_id"], digests=True)
            .select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("kept")).alias("kept_sha256")))


def _held_out() -> Column:
    """One row in four, by its id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from the labelled rows that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = fit_quality_model(documents, _table(spark, data_dir, "labels").where(~_held_out()))
    return (score_documents(documents, model, carry=["doc_id"]).select("document.doc_id", "score")
            .select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document's shingle set and the smallest document it is linked with."""
    return join_similar(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of each web page."""
    pages = _table(spark, data_dir, "pages")
    return (extract_main_text(pages, fit_block_model(LABELLED_PAGES), carry=["page_id", "url"])
            .select("document.page_id", "document.url", "text", F.length("text").cast("long").alias("n_chars")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from a web archive: its payload and whether it refers to another page."""
    pages = _table(spark, data_dir, "pages")
    number = pages.schema["page_id"].dataType
    return archive_pages(pages).select(F.col("id").cast(number).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                       F.col("refers_to").cast(number).alias("refers_to"))
