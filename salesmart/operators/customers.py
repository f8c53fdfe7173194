"""Which accounts belong to one customer, and how good a customer is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import utc_date
from ..plans.workspace import Scratch
from .components import connected_components


def _contact(column: str) -> F.Column:
    """Contact data as compared: no outer spaces, no letter case, nothing if blank."""
    return F.nullif(F.lower(F.trim(F.col(column))), F.lit(""))


def merge_accounts(customers: DataFrame) -> DataFrame:
    """``code``, ``customer_code`` and ``accounts`` of every account.

    Accounts are one customer's if they share an email, or a name and a phone,
    directly or through others.  Each account is linked to the first one with
    the same contact data only, so a value that very many share costs one link
    each instead of one for every pair.
    """
    scratch = Scratch(customers.sparkSession, "accounts")
    accounts = customers.where("code is not null").select(
        F.col("code").cast("bigint").alias("code"), _contact("Email").alias("email"),
        _contact("Name").alias("name"), _contact("Phone").alias("phone"))
    contact = ["name", "phone", "email"]
    keys = accounts.where("email is not null").select("code", F.lit("").alias("name"), F.lit("").alias("phone"), "email").unionByName(
        accounts.where("name is not null and phone is not null").select("code", "name", "phone", F.lit("").alias("email")))
    first = scratch.store(
        keys.groupBy(*contact).agg(F.min("code").alias("first"), F.max("code").alias("last")).where("first < last").drop("last"), "first")
    links = scratch.store(
        keys.join(first, contact).where("code > first").select(F.col("code").alias("a"), F.col("first").alias("b")), "links")
    roots = connected_components(links)
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
    merged = accounts.select("code").distinct().join(roots.withColumnRenamed("node", "code"), "code", "left").select(
        "code", F.coalesce("root", "code").alias("customer_code"))
    return merged.join(sizes.withColumnRenamed("root", "customer_code"), "customer_code", "left").select(
        "code", "customer_code", F.coalesce("size", F.lit(1)).cast("bigint").alias("accounts"))


def values_at(df: DataFrame, value: str, ties: list[str], places: list[int]) -> list:
    """The values at the given places, from 1, in ascending order.

    One range shuffle sorts the rows; ``ties`` spread rows of equal value over
    partitions.  The driver sees one count per partition and the values asked for.
    """
    order = [value, *ties]
    ordered = Scratch(df.sparkSession, "ordered").store(
        df.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
        .select(value, F.monotonically_increasing_id().alias("_row")), value)
    counts = sorted(map(tuple, ordered.groupBy(F.shiftright("_row", 33)).count().collect()))
    rows = []
    for place in places:
        left = place
        for part, count in counts:
            if left <= count:
                break
            left -= count
        rows.append((part << 33) + left - 1)
    found = {r["_row"]: r[value] for r in ordered.where(F.col("_row").isin(rows)).collect()}
    return [found[row] for row in rows]


def rfm_scores(customers: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for recency, frequency and spending over the customer mart.

    A score is 1 plus the whole part of 5 * worse / all, where ``worse`` counts
    the customers that are strictly worse.  It reaches s + 1 exactly if the
    value lies above the one at place s * all / 5, rounded up, so four values
    of each measure decide all scores and no window over all customers is needed.
    """
    mart = customers.withColumn("_last_day", utc_date("last_order_date"))
    total, latest = mart.agg(F.count("*"), F.max("_last_day")).first()
    places = [-(-s * total // 5) for s in range(1, 5)] if total else []

    def score(value: str) -> F.Column:
        limits = values_at(mart, value, ["customer_name", "customer_email"], places) if places else []
        return sum(((F.col(value) > F.lit(limit)).cast("int") for limit in limits), F.lit(1))

    return mart.select(
        "customer_name", "customer_email", F.datediff(F.lit(latest), "_last_day").cast("bigint").alias("recency_days"),
        "total_orders", "total_revenue", score("_last_day").alias("recency_score"),
        score("total_orders").alias("frequency_score"), score("total_revenue").alias("monetary_score"))
