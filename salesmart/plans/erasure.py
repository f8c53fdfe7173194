"""Erasing customers' personal data from every stored layer.

Bronze is rewritten with the personal fields set to NULL, in the raw payloads
as well, and the silver and gold tables that depend on customers are built
again.  What remains are the replaced versions of these tables, which still
hold the data.  Those that this run wrote are deleted.  Folders of earlier runs
are not this library's to delete: they are reported as an error that names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import JSON_WRITE_OPTIONS, text_hash
from ..schemas import SOURCE_SCHEMAS
from ..sources.envelope import with_record
from .files import Files
from .layers import Warehouse
from .refresh import refresh_gold, refresh_silver
from .workspace import Scratch

PERSONAL = ("Name", "Address", "Phone", "Email", "BirthDate")
# Stored tables with personal data or copies of it.
HOLDERS = (("bronze", "raw_tbcustomers"), ("bronze", "tbcustomers"), ("silver", "silver_customers"), ("silver", "silver_orders"),
           ("gold", "gold_order_summary"), ("gold", "gold_sales_by_customer"))


class ErasureIncomplete(RuntimeError):
    """The current tables are clean, but ``folders`` of earlier runs still hold erased data."""

    def __init__(self, folders: list[str]):
        super().__init__("delete these folders of earlier runs, which still hold erased data: " + ", ".join(folders))
        self.folders = folders


def erase_customers(wh: Warehouse, codes: DataFrame) -> DataFrame:
    """Erase the personal data of the customers with these ``code`` values; codes and orders stay.

    Everything else keeps its value, other customers with the same name and
    email included.  Running it again changes nothing.  A run that stopped part
    way is completed by the next one.  Returns the codes, each once.
    """
    schema = SOURCE_SCHEMAS["tbcustomers"]
    # Stored, since they may come from a table that is replaced here.
    codes = Scratch(wh.spark, "erasure").store(codes.select("code").where("code is not null").distinct(), "codes")
    erased = codes.withColumnRenamed("code", "_erased")
    empty = F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) if f.name in PERSONAL else F.col("_erased").alias(f.name)
                       for f in schema.fields))
    payload = F.to_json(empty, JSON_WRITE_OPTIONS)

    raw = wh.read("bronze", "raw_tbcustomers")
    found = with_record(raw, schema, canonical=True).join(erased, F.col("_record.code") == F.col("_erased"), "left")
    new_payload = F.when(F.col("_erased").isNotNull(), payload).otherwise(F.col("_payload"))
    wh.materialize(found.select("_row_id", new_payload.alias("_payload"), "_emitted_at"), "bronze", "raw_tbcustomers")

    typed = wh.read("bronze", "tbcustomers")
    clean = {name: F.when(F.col("_erased").isNull(), F.col(name)) for name in PERSONAL}
    clean["_row_hash"] = F.when(F.col("_erased").isNull(), F.col("_row_hash")).otherwise(text_hash(payload))
    found = typed.join(erased, typed["code"] == F.col("_erased"), "left")
    wh.materialize(found.select(*(clean.get(c, F.col(c)).alias(c) for c in typed.columns)), "bronze", "tbcustomers")

    refresh_silver(wh, resume=True)
    refresh_gold(wh, resume=True)
    remove_replaced_versions(wh)
    return codes


def remove_replaced_versions(wh: Warehouse) -> None:
    """Delete the replaced versions of tables with personal data, and name those that earlier runs wrote."""
    files, earlier = Files(wh.spark), []
    own = {_name(path) for path in wh.written}
    for layer, table in HOLDERS:
        current = _name(wh.location(layer, table))
        for folder in files.folders(f"{wh.root}/{layer}/{table}"):
            if _name(folder) == current:
                continue
            if _name(folder) in own:
                files.remove_own(folder)
            else:
                earlier.append(folder)
    if earlier:
        raise ErasureIncomplete(earlier)


def _name(path: str) -> str:
    """A version's folder name, which is unique."""
    return path.rstrip("/").rsplit("/", 1)[-1]
