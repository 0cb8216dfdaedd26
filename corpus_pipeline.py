"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept. ``run`` writes each stage's result as Parquet and reads it back, so a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm import line_dedup, packing, simhash, suffix_dedup, toxicity
from liftlog.llm.jobs import TOXIC_FROM, word_vocabulary
from liftlog.llm.staging import staged


def _with_text(docs: DataFrame, text) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the folder's labels does not take for toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.score(docs, F.col("text"), model) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of lines that stand in earlier ones; those with no text left go."""
    kept = line_dedup.remove_repeated_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    return _with_text(kept.select(*docs.columns), F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    prints = staged(docs.select("doc_id", simhash.fingerprint(F.col("text"), 3).alias("fingerprint")), "simhash")
    groups = simhash.near_duplicate_groups(prints, 3)
    # Written first, so that Spark need not shuffle all texts to drop a few.
    return docs.join(staged(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates"), "doc_id", "left_anti")


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings that earlier ones hold; those with no text left go.

    Bytes of a character cut in two go with the cut.
    """
    cut = suffix_dedup.remove_repeated_strings(docs, whole_characters=True).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    return _with_text(cut, text).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of at most 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, word_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_dedup", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
