"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm import (bpe, divergence, line_dedup, main_text, nearest, packing, shingle_join, simhash, suffix_dedup,
                         toxicity, warc)
from liftlog.llm.staging import bounded_batches, staged
from liftlog.session import new_workspace

TOXIC_FROM = 0.7


def word_vocabulary() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bounded_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and describe every record read back."""
    return warc.page_round_trip(spark, new_workspace(spark, "warc-archive"), _table(spark, folder, "pages"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into as few sequences as possible."""
    return packing.pack(packing.token_pieces(_table(spark, folder, "documents"), word_vocabulary()))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with digests of ids and decoded text."""
    ids = _table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), word_vocabulary()).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids"), word_vocabulary()), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; the labels of a third of the ids, by checksum, never teach the model."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score(documents, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates it belongs to."""
    prints = staged(_table(spark, folder, "documents").select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint")), "simhash")
    grouped = simhash.near_duplicate_groups(prints)
    return grouped.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest.nearest(vectors, F.col("id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html"), main_text.fit(pages)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    kept = suffix_dedup.remove_repeated_strings(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the group of similar documents it belongs to."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and which terms mark each of them."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
