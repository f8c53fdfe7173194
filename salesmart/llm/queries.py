"""Each operator applied to a folder of tables, with its figures as columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.workspace import Scratch

from . import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    line_dedup,
    quality,
    repeated_bytes,
    secret_scan,
    shard_ring,
    simhash,
    token_files,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(column) -> F.Column:
    return F.sha2(column, 256)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints lie within three bits of each other."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), radius=3, shingle_words=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in binary token files, as read back from them."""
    path = Scratch(spark, "token-files").path
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to strings of 100 bytes that occur earlier."""
    found = repeated_bytes.drop_repeated_bytes(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), _sha256("kept").alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in each document."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))

    def joined(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *map(count, secret_scan.KINDS), _sha256(joined(base)).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, by a model that never saw the labels of held-out rows."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_dedup.deduplicate_files(spark, f"{folder}/documents.parquet")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once lines that many documents share are gone."""
    found = line_dedup.drop_shared_lines(table(spark, folder, "documents"))
    return found.select("row.doc_id", "n_lines", "n_dropped",
                        _sha256(F.coalesce("row.text", F.lit(""))).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited ones included."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def _token_digests(docs: DataFrame) -> DataFrame:
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).select(
        "doc_id", "n_tokens", _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))


def byte_bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's byte-level BPE ids and of the bytes they decode to."""
    return _token_digests(table(spark, folder, "documents"))


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A place in one of eight equally filled shards for each document."""
    return shard_ring.assign_shards(table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
