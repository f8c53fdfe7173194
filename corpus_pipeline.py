"""From raw documents to token ids: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import byte_bpe, decontaminate, line_dedup, quality, simhash
from salesmart.llm.queries import table, tokenizer_file
from salesmart.plans.workspace import Scratch

HOLDS_LAST = "_holds_last_line"


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model scores 0.5 or more."""
    return quality.keep_good(docs, quality.fit_quality(docs, table(spark, folder, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many of them share.

    ``_holds_last_line``, which replaces any column of that name, marks those
    that keep such a line.
    """
    kept = line_dedup.drop_shared_lines(docs.drop(HOLDS_LAST)).select("row.*", F.col("holds_last").alias(HOLDS_LAST))
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the largest id of each group of near-duplicates, and all without an id.

    Others stay only if the line stage says that they have the last copy of a
    line, which would be lost with them.  Shared lines stay in the largest id
    too, so this is rare.
    """
    groups = simhash.near_duplicates(docs, radius=3, shingle_words=3)
    kept = groups.groupBy("component_id").agg(F.max("doc_id").alias("kept_id")).select("kept_id")
    holders = docs.where(F.col(HOLDS_LAST) | F.col("doc_id").isNull()).select(F.col("doc_id").alias("kept_id"))
    kept = kept.unionByName(holders)
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").drop(HOLDS_LAST)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item.  One leak among those without an id drops all of these."""
    leaks = decontaminate.find_leaks(docs, table(spark, folder, "benchmark")).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaked"]), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and the text that they decode to.

    The ids are stored before they are decoded, so that no task needs the
    memory of two Python workers at once.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = Scratch(spark, "corpus-ids").store(byte_bpe.encode_documents(docs, ranks), "ids")
    return byte_bpe.decode_documents(ids, ranks)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs, scratch = table(spark, folder, "documents"), Scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, folder), str(number))
    return docs
