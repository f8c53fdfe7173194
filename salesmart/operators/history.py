"""The raw order extract history: versions, copies, loads and merges.

Every raw order extract appends envelopes; the history therefore holds
repeated deliveries, re-sent orders and unparsable payloads.  These
operators turn it into current versions and audits.

Plan shape.  "Pick one row per key" is written as a grouped ``max_by`` /
``min_by`` of a struct rather than ``row_number()`` over a window: the
aggregate combines map-side, so a key with a third of all rows costs one
partial row per task instead of sorting the whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_date


def latest_per_code(orders: DataFrame) -> DataFrame:
    """Current version of every order code in a parsed order history.

    The version with the latest ``_emitted_at`` wins, ties going to the
    largest ``_row_id``; a later version wins even when its customer is NULL.
    Rows without a code are ignored.
    """
    keyed = orders.where(F.col("code").isNotNull())
    order_key = F.struct("_emitted_at", "_row_id")
    payload = F.struct("customer", "orderdate", "_emitted_at")
    g = keyed.groupBy("code").agg(F.max_by(payload, order_key).alias("_v"))
    return g.select("code", "_v.customer", "_v.orderdate", "_v._emitted_at")


def version_history(orders: DataFrame) -> DataFrame:
    """Every version an order has had, and when it held.

    A record starts a version if its customer or order time differs from the
    code's record before it, NULL matching NULL.  Records delivered twice count
    once.  A window holds one order's records.
    """
    records = orders.where("code is not null").dropDuplicates(["_row_id"])
    in_order = Window.partitionBy("code").orderBy("_emitted_at", "_row_id")
    value = F.struct("customer", "orderdate")
    starts = records.withColumn("_before", F.lag(value).over(in_order)).where(~value.eqNullSafe(F.col("_before")))
    return starts.select(
        "code", F.row_number().over(in_order).alias("version"), "customer", "orderdate",
        F.col("_emitted_at").alias("valid_from"), F.lead("_emitted_at").over(in_order).alias("valid_to"),
    ).withColumn("is_current", F.row_number().over(Window.partitionBy("code").orderBy(F.desc("version"))) == 1)


def dedup_records(orders: DataFrame) -> DataFrame:
    """One row per distinct (code, customer, orderdate), NULL matching NULL.

    Payloads that failed to parse all have three NULLs and form one group.
    The kept copy is the earliest emitted, ties going to the smallest row id.
    """
    order_key = F.struct("_emitted_at", "_row_id")
    kept = F.struct("_row_id", "_emitted_at")
    g = orders.groupBy("code", "customer", "orderdate").agg(F.min_by(kept, order_key).alias("_k"))
    return g.select("code", "customer", "orderdate", "_k._row_id", "_k._emitted_at")


def load_stats(parsed: DataFrame) -> DataFrame:
    """Audit of each raw load (the UTC date of ``_emitted_at``).

    ``parsed`` holds the raw columns plus the parsed ``code`` and
    ``orderdate``, which are NULL for payloads that are not JSON objects.  Per load: records, distinct row ids, payloads that are not
    a JSON object with a non-NULL code, and the range of parsed order times;
    the largest is the cursor mark the load leaves for the next.
    """
    g = parsed.groupBy(utc_date("_emitted_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("_row_id").alias("distinct_ids"),
        F.count_if(F.col("code").isNull()).alias("invalid_payloads"),
        F.min("orderdate").alias("min_orderdate"),
        F.max("orderdate").alias("max_orderdate"),
    )
    return g.select(
        "load_date",
        F.col("records").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        F.col("invalid_payloads").cast("bigint"),
        "min_orderdate",
        "max_orderdate",
    )


def merge_snapshot(target: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge an order snapshot into current-version orders, by code.

    One row per code in either side: values from the snapshot when it has the
    code, else from the target, and an action: ``insert`` (snapshot only),
    ``delete`` (target only), ``update`` (both, customer or orderdate differ
    with NULL matching NULL) or ``unchanged``.  Merging the same snapshot into
    the result again gives only ``unchanged`` and ``delete`` rows.

    A full outer join on the unique order code: both sides shuffle once on the
    code and no key is hot.
    """
    t = target.select(
        F.col("code").alias("_t_code"), F.col("customer").alias("_t_customer"),
        F.col("orderdate").alias("_t_orderdate"),
    )
    s = snapshot.select(
        F.col("code").alias("_s_code"), F.col("customer").alias("_s_customer"),
        F.col("orderdate").alias("_s_orderdate"),
    )
    j = t.join(s, t["_t_code"] == s["_s_code"], "full_outer")
    in_s = F.col("_s_code").isNotNull()
    in_t = F.col("_t_code").isNotNull()
    same = F.col("_s_customer").eqNullSafe(F.col("_t_customer")) & F.col("_s_orderdate").eqNullSafe(
        F.col("_t_orderdate")
    )
    action = (
        F.when(in_s & ~in_t, F.lit("insert"))
        .when(in_t & ~in_s, F.lit("delete"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return j.select(
        F.coalesce("_s_code", "_t_code").alias("code"),
        F.when(in_s, F.col("_s_customer")).otherwise(F.col("_t_customer")).alias("customer"),
        F.when(in_s, F.col("_s_orderdate")).otherwise(F.col("_t_orderdate")).alias("orderdate"),
        action.alias("action"),
    )
