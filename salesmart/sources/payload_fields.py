"""Which fields the payloads of each load have, and landing that copes with retyped ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import is_json_object, parse_utc_time, utc_date
from ..schemas import RAW_ORDER_RECORD

# Spark's names of variant types, by how they begin.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}


def with_variant(raw: DataFrame) -> DataFrame:
    """Add ``_variant``, the payload as a value of any shape; NULL when it is not a JSON object."""
    return raw.withColumn("_variant", F.when(is_json_object("_payload"), F.try_parse_json("_payload")))


def field_changes(raw: DataFrame) -> DataFrame:
    """Per load, top-level field and JSON type: how many records have it so, and whether that is new.

    A load is the UTC date of ``_emitted_at``.  Records delivered twice count
    once, and a JSON null counts as a missing field.  ``status`` is 'new' if no
    earlier load has the field, 'retyped' if earlier ones have it but never with
    this type, else 'known'.
    """
    records = with_variant(raw.dropDuplicates(["_row_id"])).where("_variant is not null").select(
        utc_date("_emitted_at").alias("load_date"), "_variant")
    fields = records.lateralJoin(raw.sparkSession.tvf.variant_explode(F.col("_variant").outer()))
    kind = F.schema_of_variant("value")
    json_type = F.coalesce(*(F.when(kind.startswith(name), F.lit(json)) for name, json in _JSON_TYPES.items()), F.lit("number"))
    counts = fields.where(kind != "VOID").groupBy("load_date", F.col("key").alias("field"), json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"))
    # One row per load, field and type from here on.
    first_of = {keys: F.min("load_date").over(Window.partitionBy(*keys)) for keys in (("field",), ("field", "json_type"))}
    status = (F.when(first_of["field",] == F.col("load_date"), "new")
              .when(first_of["field", "json_type"] == F.col("load_date"), "retyped").otherwise("known"))
    return counts.select("load_date", "field", "json_type", "records", status.alias("status"))


def tolerant_orders(raw: DataFrame) -> DataFrame:
    """Order records as ``parsed_orders`` gives them, also where a number has become text or the reverse."""
    def value(field: T.StructField):
        timed = isinstance(field.dataType, T.TimestampType)
        found = F.try_variant_get("_variant", f"$.{field.name}", "string" if timed else field.dataType.simpleString())
        return (parse_utc_time(found) if timed else found).alias(field.name)

    return with_variant(raw).select(*map(value, RAW_ORDER_RECORD.fields), "_row_id", "_emitted_at")
