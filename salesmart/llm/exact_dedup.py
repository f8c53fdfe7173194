"""Exact deduplication with disk-backed streaming state.

A stream of documents keeps, for every text digest ever seen, the largest
document id, where that document lies, and the number of copies.  The state is
held in RocksDB and never expires, so a later run over the same checkpoint
folder only reads new files.  Documents under one digest are then compared
byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.workspace import Scratch
from salesmart.streaming.batches import rocksdb_state

from .storage import documents


def digest(text) -> F.Column:
    return F.unhex(F.sha2(text, 256))


def update_digests(stream: DataFrame, folder: str, locator: F.Column | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Run a stream of documents through the keyed state until its input is exhausted.

    ``locator`` says where a document's content lies; by default it is the
    source file.  Returns the current ``digest``, ``keep_id``, ``locator`` and
    ``copies`` of every digest seen.  State and changes live in ``folder``;
    calling this again with the same folder continues from there.
    """
    spark = stream.sparkSession
    where = F.col("_metadata.file_path") if locator is None else locator
    keyed = stream.select(
        digest(F.coalesce(F.col(text_col), F.lit(""))).alias("digest"),
        F.col(id_col).cast("long").alias("doc_id"), where.alias("locator"))
    state = keyed.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.max_by("locator", "doc_id").alias("locator"), F.count("*").alias("copies"))

    def write_changes(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch}")

    with rocksdb_state(spark):
        (state.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).foreachBatch(write_changes).start().awaitTermination())
    schema = "digest binary, keep_id long, locator string, copies long, batch long"
    changes = spark.read.schema(schema).parquet(f"{folder}/changes")
    return changes.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.max_by("locator", "batch").alias("locator"),
        F.max("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, digests: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Rows with equal texts form a group, and the one with the largest id stays;
    rows that repeat that id as well all stay.  ``digests`` is the state that
    :func:`update_digests` returned for these documents.

    Texts are compared in a grouping that each task begins on its own rows, so
    of a text with any number of copies only one a task is shuffled.  Where all
    texts under a digest are equal, its rows then take their group from the
    state, and no text travels with them.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    state = scratch.store(digests.select("digest", "keep_id", F.col("copies").alias("group_size")), "state")
    rows = documents(docs, id_col, text_col).withColumn("digest", digest("text"))
    texts = rows.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Digests of different texts: none, unless SHA-256 fails.
    mixed = scratch.store(texts.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"), "mixed")
    grouped = rows.select("doc_id", "digest").join(state, "digest").join(mixed, "digest", "left_anti")
    if not mixed.isEmpty():
        apart = texts.join(mixed, "digest", "left_semi")
        grouped = grouped.unionByName(rows.join(apart, ["digest", "text"]).drop("text"))
    return grouped.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_files(spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`exact_duplicates` of the Parquet documents under ``path``, read as a stream of files."""
    docs = spark.read.parquet(path)
    stream, folder, name = spark.readStream.schema(docs.schema), *path.rstrip("/").rsplit("/", 1)
    if all(file.endswith(f"/{name}") for file in docs.inputFiles()):  # a single file: streams read folders
        stream, path = stream.option("pathGlobFilter", name), folder
    digests = update_digests(stream.parquet(path), Scratch(spark, "digests").path,
                             id_col=id_col, text_col=text_col)
    return exact_duplicates(docs, digests, id_col, text_col)
