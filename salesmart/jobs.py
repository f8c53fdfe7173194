"""Named jobs: one ``(spark, source_dir) -> DataFrame`` function per query.

``source_dir`` is a folder of source extracts, one ``<table>.parquet`` per
table.  Jobs that store tables write them under a fresh run folder below the
session's ``spark.checkpoint.dir`` (see ``plans.workspace``) and return what
they stored, read back.  Load times of a landing default to the fixed
``EMITTED_AT`` / ``NORMALIZED_AT`` so that reruns give equal business columns.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import approx as A
from .operators import behaviour as B
from .operators import customers as C
from .operators import demand as D
from .operators import gold as G
from .operators import history as H
from .operators import past_reports as PR
from .operators import price_changes as PC
from .operators import quality as Q
from .operators import reconcile as RC
from .operators import reports as R
from .operators import silver as S
from .operators import unusual_days as UD
from .operators import validation as V
from .operators.lazy import LazyTables
from .plans import activity as AC
from .plans import drift as DR
from .plans import history_sync as HS
from .plans import mart_changes as MC
from .plans import refresh as P
from .plans import sync as SY
from .plans import two_key_storage as TK
from .plans.concurrency import run_level
from .plans.erasure import erase_customers
from .plans.history_sync import start_history
from .plans.layers import CURSOR_PROPERTY, Warehouse
from .plans.profile import profile_warehouse
from .plans.quarantine import quarantine_orders
from .plans.workspace import Scratch, lasting_root, run_warehouse, works_on_stored
from .schemas import BUCKET_KEYS, SORT_KEYS, SOURCE_TABLES
from .sources.envelope import normalize_orders, parsed_orders, to_raw, with_fingerprint, with_parsed_orders
from .sources.extract import extract_since, to_micros
from .sources.payload_fields import field_changes, tolerant_orders
from .sources.snapshot import read_source, read_sources

UTC = timezone.utc
EMITTED_AT = datetime(2027, 1, 1, tzinfo=UTC)
NORMALIZED_AT = datetime(2027, 1, 2, tzinfo=UTC)
# Parameters of the extract jobs.
CURSOR_START = datetime(2026, 6, 30, tzinfo=UTC)
SYNC_EMITTED_AT = datetime(2027, 1, 1, tzinfo=UTC)
CATCH_UP_START = datetime(2022, 1, 1, tzinfo=UTC)
CATCH_UP_BATCH = 100_000
# Customers without an order since then are erased.
ACTIVE_SINCE = datetime(2026, 1, 1, tzinfo=UTC)


# Shared building blocks.

def bronze_view(source: DataFrame, emitted_at: datetime = EMITTED_AT,
                normalized_at: datetime = NORMALIZED_AT) -> DataFrame:
    """A source as landed in bronze, without the JSON round trip.

    Landing is lossless (parsing the raw payload gives the row back), so the
    silver builders see the same values either way; this view only skips the
    writes when a job does not need the bronze tables themselves.
    """
    return source.select(
        "*",
        F.lit(emitted_at).cast("timestamp").alias("_emitted_at"),
        F.lit(normalized_at).cast("timestamp").alias("_normalized_at"),
    )


def _bronze(spark: SparkSession, source_dir: str, names=SOURCE_TABLES) -> LazyTables:
    return LazyTables({n: (lambda t, n=n: bronze_view(read_source(spark, source_dir, n))) for n in names})


def silver_in_memory(spark: SparkSession, source_dir: str) -> LazyTables:
    """The five silver tables over the source extracts, each defined on first use."""
    return S.build_silver(_bronze(spark, source_dir))


def lean_silver(spark: SparkSession, source_dir: str, products: bool = False) -> LazyTables:
    """Silver tables for a job that needs no customer columns of orders.

    With ``products``, the lines carry no product columns either: the job
    groups them by product first and looks the product up afterwards.
    """
    bronze, silver = _bronze(spark, source_dir), silver_in_memory(spark, source_dir)
    lines = (lambda t: S.clean_lines(bronze["tborderdetail"])) if products else (lambda t: silver["silver_order_details"])
    return LazyTables({
        "silver_orders": lambda t: S.clean_orders(bronze["tborders"]),
        "silver_order_details": lines,
        "silver_products": lambda t: silver["silver_products"],
    })


def _publish(wh: Warehouse, layer: str, name: str, df: DataFrame) -> DataFrame:
    return wh.materialize(df, layer, name, sort_by=SORT_KEYS[name], bucket_by=BUCKET_KEYS.get(name, ()))


def _landed(spark: SparkSession, source_dir: str, label: str, names=SOURCE_TABLES) -> Warehouse:
    """A run warehouse with the given sources landed in bronze, unless the session works on what is stored."""
    wh = run_warehouse(spark, label)
    if works_on_stored(spark):
        return wh
    SY.land_sources(wh, read_sources(spark, source_dir, names), EMITTED_AT, NORMALIZED_AT)
    return wh


# Silver.

def _silver_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = run_warehouse(spark, name)
    return _publish(wh, "silver", name, silver_in_memory(spark, source_dir)[name])


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "silver_categories")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "silver_customers")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "silver_products")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "silver_orders")


def silver_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "silver_order_details")


# Gold.

def _mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One mart over the source extracts, with no lookup that it does not use."""
    if name in ("gold_order_summary", "gold_sales_by_customer"):
        silver = silver_in_memory(spark, source_dir)
    else:
        silver = lean_silver(spark, source_dir, products=name != "gold_sales_by_period")
    return G.GOLD_BUILDERS[name](silver)


def gold_in_memory(spark: SparkSession, source_dir: str) -> LazyTables:
    return LazyTables({name: (lambda t, n=name: _mart(spark, source_dir, n)) for name in G.GOLD_BUILDERS})


def _gold_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return _publish(run_warehouse(spark, name), "gold", name, _mart(spark, source_dir, name))


def gold_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "gold_order_summary")


def gold_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "gold_sales_by_product")


def gold_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "gold_sales_by_category")


def gold_sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "gold_sales_by_customer")


def gold_sales_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "gold_sales_by_period")


# Reports and previews.

def report_recent_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.report_recent_orders(_mart(spark, source_dir, "gold_order_summary"))


def report_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.report_top_products(_mart(spark, source_dir, "gold_sales_by_product"))


def report_category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.report_category_share(_mart(spark, source_dir, "gold_sales_by_category"))


def report_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.report_top_customers(_mart(spark, source_dir, "gold_sales_by_customer"))


def report_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.report_monthly_trend(_mart(spark, source_dir, "gold_sales_by_period"))


def preview_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.preview_products(silver_in_memory(spark, source_dir)["silver_products"])


def preview_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    # The first orders are picked before their customers are looked up.
    first = read_source(spark, source_dir, "tborders").where("code is not null").orderBy("code").limit(R.DEFAULT_N)
    return R.preview_orders(S.silver_orders(bronze_view(first), silver_in_memory(spark, source_dir)["silver_customers"]))


def preview_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.preview_order_details(silver_in_memory(spark, source_dir)["silver_order_details"])


def preview_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = normalize_orders(read_source(spark, source_dir, "raw_tborders"), NORMALIZED_AT)
    return R.preview_bronze(bronze, order_by=["code", "customer", "orderdate", "_row_id"])


def entry_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sources -> bronze -> silver -> gold_sales_by_period -> monthly trend."""
    wh = run_warehouse(spark, "entry_monthly_trend")
    P.land_and_build(wh, read_sources(spark, source_dir), EMITTED_AT, NORMALIZED_AT,
                     marts=("gold_sales_by_period",))
    return R.report_monthly_trend(wh.read("gold", "gold_sales_by_period"))


# Checks.

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.not_null(read_source(spark, source_dir, "tborders"), "customer")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.unique(read_source(spark, source_dir, "tbcustomers"), "Email")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.relationships(
        read_source(spark, source_dir, "tborderdetail"), "orders",
        read_source(spark, source_dir, "tborders"), "code",
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.accepted_values(read_source(spark, source_dir, "tbproducts"), "active", [0, 1])


def check_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.verdict(check_relationships(spark, source_dir))


def _stored_silver(spark: SparkSession, source_dir: str, wh: Warehouse) -> dict[str, DataFrame]:
    silver = silver_in_memory(spark, source_dir)
    names = list(silver)
    stored = run_level([(lambda n=n: _publish(wh, "silver", n, silver[n])) for n in names])
    return dict(zip(names, stored))


def _stored_gold(wh: Warehouse, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    names = list(G.GOLD_BUILDERS)
    stored = run_level([(lambda n=n: _publish(wh, "gold", n, G.GOLD_BUILDERS[n](silver))) for n in names])
    return dict(zip(names, stored))


def quality_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = run_warehouse(spark, "quality_silver")
    return Q.quality_silver(_stored_silver(spark, source_dir, wh))


def quality_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = run_warehouse(spark, "quality_gold")
    silver = _stored_silver(spark, source_dir, wh)
    return Q.quality_gold(_stored_gold(wh, silver))


# Refresh jobs.

def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _landed(spark, source_dir, "silver_refresh")
    return P.refresh_silver(wh)


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _landed(spark, source_dir, "gold_refresh")
    if not works_on_stored(spark):
        P.refresh_silver(wh)
    return P.refresh_gold(wh)


def mart_refresh(spark: SparkSession, source_dir: str, mart: str = "gold_sales_by_product") -> DataFrame:
    """Land the sources one mart needs, then rebuild it and its silver tables."""
    wh = _landed(spark, source_dir, "mart_refresh", P.mart_sources(mart))
    return P.refresh_mart(wh, mart)


def build_and_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver, gold, then all checks; raises ``ChecksFailed``, with the report, if any check fails."""
    return P.run_pipeline(_landed(spark, source_dir, "build_and_check"))


def check_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Only the data checks, on silver and gold as the session's lasting warehouse stores them."""
    return P.check_stored(run_warehouse(spark, "check_layers"))


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fully re-land the sources, rebuild silver and gold, run all checks; fails as ``build_and_check`` does."""
    return P.run_pipeline(_landed(spark, source_dir, "daily_refresh"))


def mart_refresh_all_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the sources, then rebuild all marts and each silver table that they need once."""
    return P.refresh_marts(_landed(spark, source_dir, "mart_refresh_all_marts"), G.GOLD_BUILDERS)


def continue_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in only the orders that are new to the session's lasting warehouse, and bring every layer up to date.

    The other sources are landed whole each time: new orders come with new
    lines, and these may name new products and customers.
    """
    now, sources = datetime.now(UTC), read_sources(spark, source_dir)
    others = [name for name in sources if name != "tborders"]
    return P.continue_build(run_warehouse(spark, "continue_build"), sources, now, now, replace=others)


def update_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the kept marts of the session's lasting warehouse up to date; what changed in the order summary."""
    changed = MC.apply_changes(run_warehouse(spark, "update_marts"), silver_in_memory(spark, source_dir),
                               _bronze(spark, source_dir)["tborderdetail"])
    return MC.order_changes(changed)


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the personal data of customers without an order since ``ACTIVE_SINCE`` from every stored layer.

    A lasting warehouse is taken as it stands; otherwise all layers are built first.
    """
    wh = run_warehouse(spark, "customer_erasure")
    if not wh.exists("gold", "gold_sales_by_customer"):
        SY.land_sources(wh, read_sources(spark, source_dir), EMITTED_AT, NORMALIZED_AT)
        P.refresh_silver(wh)
        P.refresh_gold(wh)
    orders = read_source(spark, source_dir, "tborders").where(F.col("orderdate") >= F.lit(ACTIVE_SINCE))
    inactive = wh.read("bronze", "tbcustomers").where("code is not null").select("code").join(
        orders.select(F.col("customer").alias("code")), "code", "left_anti")
    gone = erase_customers(wh, inactive).withColumn("erased", F.lit(True))
    customers = wh.read("silver", "silver_customers").drop("_ingested_at", "_normalized_at")
    return customers.join(gone, "code", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))


def orders_drift_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Make the stored orders equal to the source again; one row per range of codes that differed.

    A warehouse that stores no orders for this yet takes them from the raw
    history, which is what cursor syncs know of them.
    """
    wh = run_warehouse(spark, "orders_drift_repair")
    return DR.repair_orders(wh, raw_latest_orders(spark, source_dir), read_source(spark, source_dir, "tborders"))


def land_changing_orders(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Land raw order records whose fields may have changed; which fields are new or retyped, per load."""
    run_warehouse(spark, "land_changing_orders").materialize(tolerant_orders(raw), "bronze", "tborders_any_type")
    return field_changes(raw)


def customers_active_in_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different customers of the last 30 and 365 days, for every day, from stored daily summaries."""
    wh = run_warehouse(spark, "customers_active_in_period")
    return AC.rolling_activity(AC.store_customer_sketches(wh, silver_in_memory(spark, source_dir)["silver_orders"]))


def order_lines_two_key_storage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order lines for lookups by order and by product; what each file covers."""
    wh = run_warehouse(spark, "order_lines_two_key_storage")
    lines = Scratch(spark, "two-keys").store(silver_in_memory(spark, source_dir)["silver_order_details"], "lines")
    return TK.file_ranges(TK.store_by_two_keys(wh, lines))


def revenue_unusual_days(spark: SparkSession, source_dir: str) -> DataFrame:
    s = lean_silver(spark, source_dir)
    return UD.revenue_unusual_days(s["silver_orders"], s["silver_order_details"])


def layer_table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _landed(spark, source_dir, "layer_table_stats")
    P.refresh_silver(wh)
    return wh.table_stats("silver")


# Bronze.

def source_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "tborders")


def raw_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = run_warehouse(spark, "raw_envelope")
    raw = to_raw(read_source(spark, source_dir, "tbcustomers"), EMITTED_AT)
    return wh.materialize(raw, "bronze", "raw_tbcustomers")


def bronze_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = run_warehouse(spark, "bronze_normalize")
    norm = normalize_orders(read_source(spark, source_dir, "raw_tborders"), NORMALIZED_AT)
    return wh.materialize(norm, "bronze", "tborders")


def row_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_fingerprint(read_source(spark, source_dir, "tbcustomers"))


def full_refresh_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all five sources in bronze; row counts per source."""
    wh = run_warehouse(spark, "full_refresh_sync")
    return SY.full_refresh_sync(wh, read_sources(spark, source_dir), EMITTED_AT, NORMALIZED_AT)


def materialize_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = run_warehouse(spark, "materialize_sorted")
    orders = silver_in_memory(spark, source_dir)["silver_orders"]
    return wh.materialize(orders, " silver ", "silver_orders", sort_by=["code"])


def cursor_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders past the stored mark; the next mark is stored with the extract."""
    wh = run_warehouse(spark, "cursor_extract")
    rows, mark = extract_since(read_source(spark, source_dir, "tborders"), "orderdate", CURSOR_START)
    stored = wh.materialize(rows, "bronze", "tborders_extract", sort_by=["orderdate", "code"])
    wh.set_property("bronze", "tborders_extract", CURSOR_PROPERTY, str(to_micros(mark)))
    return stored


def incremental_sync(spark: SparkSession, source_dir: str, emitted_at: datetime | None = None) -> DataFrame:
    """Append the orders past the raw history's cursor as a new load.

    In a lasting warehouse each run is a load of its own, stamped with the
    current time unless ``emitted_at`` is given, and continues from the cursor
    that the last one stored.
    """
    wh = run_warehouse(spark, "incremental_sync")
    at = emitted_at or (datetime.now(UTC) if lasting_root(spark) else SYNC_EMITTED_AT)
    start_history(wh, read_source(spark, source_dir, "raw_tborders"))
    return HS.incremental_sync(wh, read_source(spark, source_dir, "tborders"), at, at)


def sync_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = run_warehouse(spark, "sync_catch_up")
    return HS.catch_up(wh, read_source(spark, source_dir, "tborders"), CATCH_UP_START, CATCH_UP_BATCH)


# Raw order history.

def _parsed_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return parsed_orders(read_source(spark, source_dir, "raw_tborders"))


def raw_latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.latest_per_code(_parsed_raw_orders(spark, source_dir))


def order_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.version_history(_parsed_raw_orders(spark, source_dir))


def fingerprint_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.dedup_records(_parsed_raw_orders(spark, source_dir))


def sync_load_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_source(spark, source_dir, "raw_tborders")
    return H.load_stats(with_parsed_orders(raw))


def normalize_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable raw order rows normalized; the others stored with a reason."""
    wh = run_warehouse(spark, "normalize_quarantine")
    good, _ = quarantine_orders(wh, read_source(spark, source_dir, "raw_tborders"))
    return good


def orders_upsert_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the orders snapshot into the latest-version order table."""
    wh = run_warehouse(spark, "orders_upsert_merge")
    target = wh.materialize(raw_latest_orders(spark, source_dir), "bronze", "orders_current", sort_by=["code"])
    merged = H.merge_snapshot(target, read_source(spark, source_dir, "tborders"))
    return wh.materialize(merged, "bronze", "orders_current", sort_by=["code"])


def category_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, revenue and growth per category description."""
    s = lean_silver(spark, source_dir, products=True)
    return G.category_monthly_trend(s["silver_orders"], s["silver_order_details"], s["silver_products"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = silver_in_memory(spark, source_dir)
    lines = S.clean_lines(_bronze(spark, source_dir)["tborderdetail"])
    return B.customer_cohort_retention(silver["silver_orders"], lines)


def revenue_at_sale_price(spark: SparkSession, source_dir: str) -> DataFrame:
    s = lean_silver(spark, source_dir, products=True)
    prices = read_source(spark, source_dir, "tbproductprices")
    return B.revenue_at_sale_price(s["silver_orders"], s["silver_order_details"], s["silver_products"], prices)


def revenue_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly revenue report as it stood after each past load."""
    lines = lean_silver(spark, source_dir, products=True)["silver_order_details"]
    prices = read_source(spark, source_dir, "tbproductprices")
    return PR.revenue_as_reported(_parsed_raw_orders(spark, source_dir), lines, prices)


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    s = lean_silver(spark, source_dir, products=True)
    prices = read_source(spark, source_dir, "tbproductprices")
    return PC.price_change_effect(s["silver_orders"], s["silver_order_details"], prices)


def customer_account_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.merge_accounts(read_source(spark, source_dir, "tbcustomers"))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.rfm_scores(gold_sales_by_customer(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    s = lean_silver(spark, source_dir, products=True)
    return D.products_bought_together(s["silver_order_details"], s["silver_products"])


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    s = lean_silver(spark, source_dir, products=True)
    return D.category_demand_forecast(s["silver_orders"], s["silver_order_details"], s["silver_products"])


def warehouse_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the sources, build silver and gold, then profile every column of the three layers."""
    wh = _landed(spark, source_dir, "warehouse_profile")
    P.refresh_silver(wh)
    P.refresh_gold(wh)
    return profile_warehouse(wh)


# Reconciliation, validation and estimates.

def line_value_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = lean_silver(spark, source_dir)
    return RC.line_value_reconciliation(s["silver_orders"], s["silver_order_details"])


def line_value_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    s = lean_silver(spark, source_dir, products=True)
    return RC.line_value_by_product(s["silver_order_details"], s["silver_products"])


def mart_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = run_warehouse(spark, "mart_revenue_reconciliation")
    silver = _stored_silver(spark, source_dir, wh)
    return RC.mart_revenue_reconciliation(_stored_gold(wh, silver))


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.validate_sources(read_sources(spark, source_dir))


def approx_distinct_orders_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    s = lean_silver(spark, source_dir, products=True)
    return A.approx_distinct_orders_by_period(s["silver_orders"], s["silver_order_details"])


def approx_products_sold_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = lean_silver(spark, source_dir, products=True)
    return A.approx_products_sold_by_category(s["silver_order_details"], s["silver_products"])


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = lean_silver(spark, source_dir, products=True)
    return A.heavy_products(s["silver_order_details"], s["silver_products"])
