"""Setting aside raw order records that cannot be used.

Each raw row lands in exactly one of two places: the usable rows, normalized,
or the quarantine table, whole and with the reason it was rejected.  The
split is a filter on one classified, per-row projection, so it needs no
shuffle; the quarantine is stored so that it can be inspected and replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.envelope import classify_raw_orders
from .layers import Warehouse


def quarantine_orders(
    wh: Warehouse, raw: DataFrame, name: str = "raw_tborders_quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Usable rows (code, customer, orderdate, _row_id, _emitted_at) and the
    stored quarantine (all raw columns plus ``reason``)."""
    classified = classify_raw_orders(raw)
    bad = classified.where(F.col("_reason").isNotNull()).select(
        "_row_id", "_payload", "_emitted_at", F.col("_reason").alias("reason")
    )
    stored = wh.materialize(bad, "bronze", name)
    good = classified.where(F.col("_reason").isNull()).select(
        "code", "customer", "orderdate", "_row_id", "_emitted_at"
    )
    return good, stored
