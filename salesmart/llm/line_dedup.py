"""Removal of lines that many documents share.

A line is compared by its key: white space stripped at both ends, A-Z in lower
case.  A key of at least ``min_chars`` characters that occurs in at least
``min_docs`` documents loses its lines everywhere but in the document with the
largest id.  Decisions travel as one bitmap per document; the texts themselves
are only read again where they are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.workspace import Scratch

from .storage import documents

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = "\t\n\v\f\r "
_BUCKET = 32768  # lines that one bitmap of bitmap_construct_agg covers


def line_key(line) -> F.Column:
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def dropped_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document with shared lines: ``doc_id``, ``version``, ``n_dropped``, ``bitmaps``, ``holds_last``.

    ``bitmaps`` holds (bucket, bits): bit ``i % 32768`` of bucket ``i / 32768 + 1``
    is set if line ``i`` goes.  Trailing zero bytes are cut off.  ``holds_last``
    says whether the document keeps a line that all others lose.  ``version``
    tells apart rows that share an id but not a text.  Rows without an id are
    not compared.

    Keys are hashed to 128 bits and range-partitioned by (hash, document), so a
    line that a third of all documents hold is spread over many partitions.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    lines = (documents(docs, id_col, text_col).where("doc_id is not null")
             .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)))
             .withColumn("key", line_key("col")).where(F.char_length("key") >= min_chars)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "version", "pos"))
    # Stored first: a range shuffle reads its input twice, and hashing the texts is the costly part.
    ordered = scratch.store(
        scratch.store(lines, "hashes").repartitionByRange("h1", "h2", "doc_id")
        .sortWithinPartitions("h1", "h2", "doc_id", "version", "pos"), "keys")
    # Equal (hash, document) rows lie side by side: the first of each stands for the document.
    firsts = ordered.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
    shared = scratch.store(
        firsts.groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keep_id"))
        .where(F.col("docs") >= min_docs).select("h1", "h2", "keep_id"), "shared")
    goes = F.col("doc_id") < F.col("keep_id")
    line = F.when(goes, F.col("pos") + 1)
    return (ordered.join(shared, ["h1", "h2"])
            .groupBy("doc_id", "version", F.bitmap_bucket_number(F.col("pos") + 1).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(line)).alias("bits"),
                 F.max(F.bitmap_bit_position(line)).alias("last"), F.count_distinct(line).alias("n"),
                 F.max(~goes).alias("holds_last"))
            .withColumn("bits", F.substring("bits", F.lit(1), F.shiftright("last", 3).cast("int") + 1))
            .groupBy("doc_id", "version")
            .agg(F.sum("n").alias("n_dropped"), F.max("holds_last").alias("holds_last"),
                 F.collect_list(F.when(F.col("n") > 0, F.struct("bucket", "bits"))).alias("bitmaps")))


def _is_dropped(i) -> F.Column:
    bucket, bit = F.floor(i / _BUCKET) + 1, (i % _BUCKET).cast("int")
    bits = F.get(F.filter("bitmaps", lambda b: b["bucket"] == bucket), F.lit(0))["bits"]
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, ``n_lines`` (before), ``n_dropped`` and ``holds_last`` of every row.

    ``row`` holds all columns of ``docs``, with the remaining lines as the
    text.  ``holds_last`` marks the rows that keep a line which all others lose.
    A NULL text or an empty one is one empty line and stays as it is.
    Rows that repeat an id count as one document.
    """
    gone = dropped_lines(docs, min_chars, min_docs, id_col, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.xxhash64(text).alias("version"))
    lines = F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~_is_dropped(i)), "\n")
    return rows.join(gone, ["doc_id", "version"], "left").select(
        F.when(F.coalesce("n_dropped", F.lit(0)) == 0, F.col("row")).otherwise(F.col("row").withField(text_col, kept)).alias("row"),
        F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
        F.coalesce("holds_last", F.lit(False)).alias("holds_last"))
