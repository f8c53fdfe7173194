"""Raw envelopes and bronze normalization.

A raw record is ``(_row_id, _payload, _emitted_at)``: a UUID, the whole source
row as a JSON object, and the emission time.  Normalizing parses the payload
back into nullable typed columns, keeps the row id and emission time, and adds
the normalization time and a row fingerprint.  All of it is narrow
(per-row) work: no shuffle is needed at any scale.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import (
    is_json_object,
    is_order_time_text,
    parse_local_time,
    parse_utc_time,
    row_hash,
    row_json,
    text_hash,
)
from ..schemas import RAW_ORDER_RECORD, nullable


def _ts(value: datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def _row_ids() -> Column:
    """A UUID (version 8) per row: 14 random digits that a query's rows share, then a number of their own.

    Neighbouring rows have nearly equal ids, which compress to about a byte.
    Random ids take 20 bytes, in the raw table and again in the normalized one.
    """
    # The time is that of the query, so that each batch of a stream has ids of its own.
    shared = F.left(F.sha2(F.concat(F.lit(uuid.uuid4().hex), F.current_timestamp().cast("string")), 256), F.lit(14))
    number = F.lpad(F.lower(F.hex(F.monotonically_increasing_id())), 16, "0")
    return F.regexp_replace(F.concat(shared, number), "^(.{8})(.{4})(.{3})(.{3})(.{12})$", "$1-$2-8$3-8$4-$5")


def to_raw(df: DataFrame, emitted_at: datetime | Column) -> DataFrame:
    """Wrap each row as a raw record.

    ``_row_id`` is a fresh UUID per row.  A retried task gives the same ids,
    but a new query gives new ones: store the raw table before its ids are
    used elsewhere.
    """
    cols = df.columns
    return df.select(
        _row_ids().alias("_row_id"),
        row_json(*cols).alias("_payload"),
        _ts(emitted_at).alias("_emitted_at"),
    )


def _text_schema(schema: T.StructType) -> T.StructType:
    """Parse schema: times are read as text and parsed separately."""
    fields = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            t = T.StringType()
        fields.append(T.StructField(f.name, t, True))
    return T.StructType(fields)


def with_record(raw: DataFrame, schema: T.StructType, canonical: bool = False) -> DataFrame:
    """Add ``_record``, the parsed payload: NULL when it is not a JSON object, times still as text.

    Keys match exactly (case counts), missing keys and JSON null give NULL,
    extra keys are ignored.  ``canonical=True`` says that ``to_raw`` wrote the
    payloads, so that they need no check.
    """
    record = F.from_json("_payload", _text_schema(schema), {"mode": "PERMISSIVE"})
    record = record if canonical else F.when(is_json_object("_payload"), record)
    # Generated, not projected: filters on its fields then do not parse the payload once more.
    return raw.select("*", F.inline(F.array(F.struct(record.alias("_record")))))


def record_columns(schema: T.StructType) -> list[Column]:
    """Typed columns of ``_record``; all NULL when it is.

    Instants accept the extract time forms and are UTC; zone-less times
    (``timestamp_ntz``) are taken as written.
    """
    out = []
    for f in nullable(schema).fields:
        v = F.col("_record").getField(f.name)
        if isinstance(f.dataType, T.TimestampType):
            v = parse_utc_time(v)
        elif isinstance(f.dataType, T.TimestampNTZType):
            v = parse_local_time(v)
        out.append(v.alias(f.name))
    return out


def normalize(
    raw: DataFrame, schema: T.StructType, normalized_at: datetime | Column, canonical: bool = False
) -> DataFrame:
    """Bronze form of a raw table: one typed row per raw row, repeats kept.

    ``canonical=True`` says the payloads were written by ``to_raw`` with the
    same schema: each is then exactly the JSON text the fingerprint would
    serialize again, so it is hashed as it is (same value, one pass less).
    """
    names = [f.name for f in schema.fields]
    typed = with_record(raw, schema, canonical).select(
        *record_columns(schema),
        "_row_id",
        "_emitted_at",
        _ts(normalized_at).alias("_normalized_at"),
        *([text_hash("_payload").alias("_row_hash")] if canonical else []),
    )
    return typed if canonical else typed.withColumn("_row_hash", row_hash(*names))


def with_fingerprint(df: DataFrame, cols: list[str] | None = None, name: str = "_row_hash") -> DataFrame:
    """Add a fingerprint of the given columns (all by default)."""
    return df.withColumn(name, row_hash(*(cols or df.columns)))


def normalize_orders(raw: DataFrame, normalized_at: datetime | Column) -> DataFrame:
    """Bronze form of the raw order extracts (code, customer, orderdate)."""
    return normalize(raw, RAW_ORDER_RECORD, normalized_at)


def with_parsed_orders(raw: DataFrame) -> DataFrame:
    """Raw order records, all raw columns kept, plus their typed fields."""
    return with_record(raw, RAW_ORDER_RECORD).select(*raw.columns, *record_columns(RAW_ORDER_RECORD))


def parsed_orders(raw: DataFrame) -> DataFrame:
    """Typed order fields with the row id and emission time (no payload)."""
    return with_record(raw, RAW_ORDER_RECORD).select(*record_columns(RAW_ORDER_RECORD), "_row_id", "_emitted_at")


def classify_raw_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows with their typed fields and a rejection reason.

    ``invalid_json`` when the payload is not a JSON object, else
    ``missing_code`` when code is absent or null, else ``bad_orderdate`` when
    orderdate is absent, null or not in one of the extract time forms.
    ``_reason`` is NULL for usable rows.
    """
    time_text = F.col("_record").getField("orderdate")
    reason = (
        F.when(F.col("_record").isNull(), F.lit("invalid_json"))
        .when(F.col("_record").getField("code").isNull(), F.lit("missing_code"))
        .when(~F.coalesce(is_order_time_text(time_text), F.lit(False)), F.lit("bad_orderdate"))
    )
    return with_record(raw, RAW_ORDER_RECORD).select(
        "_row_id", "_payload", "_emitted_at", *record_columns(RAW_ORDER_RECORD), reason.alias("_reason"))
