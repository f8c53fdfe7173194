"""Refresh jobs: land, build and check the layers in a fixed order.

* ``refresh_silver``  - rebuild the five silver tables from stored bronze.
* ``refresh_gold``    - rebuild the five marts from stored silver.
* ``refresh_mart``    - rebuild one mart and exactly the silver tables it needs.
* ``continue_build``  - take in new orders, then rebuild what depends on them.
* ``run_pipeline``    - silver, then gold, then all 48 checks.

Gold reads the stored silver tables rather than recomputing them: Catalyst
shares no work between separate actions, and the stored tables are sorted
and cut the lineage back to bronze.  Every table is replaced whole through
``Warehouse.materialize``, so an interrupted run leaves each table either at
its old or at its new version, never half written.  With ``resume=True`` a
table whose recorded inputs equal the current inputs is kept, so a restarted
build only redoes what is missing or stale and ends with the same tables as
an uninterrupted one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import gold as G
from ..operators import silver as S
from ..operators.quality import GOLD_CHECKS, SILVER_CHECKS, ChecksFailed, run_checks
from ..schemas import BUCKET_KEYS, SORT_KEYS
from .concurrency import run_graph, run_level
from .layers import Warehouse

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

# Build order and inputs of every silver table: (layer, table) pairs.
SILVER_INPUTS: dict[str, tuple[tuple[str, str], ...]] = {
    "silver_categories": ((BRONZE, "tbcategories"),),
    "silver_customers": ((BRONZE, "tbcustomers"),),
    "silver_products": ((BRONZE, "tbproducts"), (SILVER, "silver_categories")),
    "silver_orders": ((BRONZE, "tborders"), (SILVER, "silver_customers")),
    "silver_order_details": ((BRONZE, "tborderdetail"), (SILVER, "silver_products")),
}
SILVER_ORDER = tuple(SILVER_INPUTS)

SILVER_BUILDERS: dict[str, Callable[[Callable[[str, str], DataFrame]], DataFrame]] = {
    "silver_categories": lambda r: S.silver_categories(r(BRONZE, "tbcategories")),
    "silver_customers": lambda r: S.silver_customers(r(BRONZE, "tbcustomers")),
    "silver_products": lambda r: S.silver_products(r(BRONZE, "tbproducts"), r(SILVER, "silver_categories")),
    "silver_orders": lambda r: S.silver_orders(r(BRONZE, "tborders"), r(SILVER, "silver_customers")),
    "silver_order_details": lambda r: S.silver_order_details(
        r(BRONZE, "tborderdetail"), r(SILVER, "silver_products")
    ),
}

GOLD_INPUTS: dict[str, tuple[tuple[str, str], ...]] = {
    name: tuple((SILVER, t) for t in tables) for name, tables in G.GOLD_INPUTS.items()
}
GOLD_ORDER = tuple(GOLD_INPUTS)


def _silver_closure(tables: set[str]) -> list[str]:
    """The given silver tables and every silver table they read, in build order."""
    need = set(tables)
    changed = True
    while changed:
        changed = False
        for t in list(need):
            for layer, dep in SILVER_INPUTS[t]:
                if layer == SILVER and dep not in need:
                    need.add(dep)
                    changed = True
    return [t for t in SILVER_ORDER if t in need]


def _build(wh: Warehouse, layer: str, name: str, inputs, builder, resume: bool) -> bool:
    """Build one table unless resuming and it is fresh; True when rebuilt."""
    if resume and wh.is_fresh(layer, name, inputs):
        return False
    df = builder(wh.read)
    wh.materialize(df, layer, name, sort_by=SORT_KEYS[name], inputs=inputs,
                   bucket_by=BUCKET_KEYS.get(name, ()))
    return True


def _silver_deps(names) -> dict[str, list[str]]:
    return {n: [t for layer, t in SILVER_INPUTS[n] if layer == SILVER] for n in names}


def _build_silver(wh: Warehouse, names, resume: bool) -> None:
    """Build the given silver tables, each as soon as its silver inputs are stored."""
    names = [n for n in SILVER_ORDER if n in set(names)]
    run_graph(
        {n: (lambda n=n: _build(wh, SILVER, n, SILVER_INPUTS[n], SILVER_BUILDERS[n], resume)) for n in names},
        _silver_deps(names),
    )


def refresh_silver(wh: Warehouse, *, resume: bool = False, tables: list[str] | None = None) -> DataFrame:
    """Rebuild silver from stored bronze; returns the silver table stats."""
    _build_silver(wh, tables or SILVER_ORDER, resume)
    return wh.table_stats(SILVER, tables) if tables else wh.table_stats(SILVER, SILVER_ORDER)


def _gold_builder(name: str):
    def build(read):
        silver = {t: read(SILVER, t) for _, t in GOLD_INPUTS[name]}
        return G.GOLD_BUILDERS[name](silver)

    return build


def refresh_gold(wh: Warehouse, *, resume: bool = False, tables: list[str] | None = None) -> DataFrame:
    """Rebuild the marts from stored silver; returns the gold table stats."""
    run_level([
        (lambda n=name: _build(wh, GOLD, n, GOLD_INPUTS[n], _gold_builder(n), resume))
        for name in tables or GOLD_ORDER
    ])
    return wh.table_stats(GOLD, tables) if tables else wh.table_stats(GOLD, GOLD_ORDER)


def mart_sources(mart: str) -> list[str]:
    """The bronze tables a mart needs, through the silver tables it reads."""
    silver = _silver_closure({t for _, t in GOLD_INPUTS[mart]})
    return sorted({t for n in silver for layer, t in SILVER_INPUTS[n] if layer == BRONZE})


def refresh_mart(wh: Warehouse, mart: str) -> DataFrame:
    """Rebuild one mart and the silver tables it depends on, nothing else.

    Returns stats of the rebuilt tables in name order.
    """
    if mart not in GOLD_INPUTS:
        raise LookupError(f"unknown mart {mart!r}")
    silver = _silver_closure({t for _, t in GOLD_INPUTS[mart]})
    _build_silver(wh, silver, False)
    _build(wh, GOLD, mart, GOLD_INPUTS[mart], _gold_builder(mart), False)
    parts = [wh.table_stats(SILVER, silver), wh.table_stats(GOLD, [mart])]
    return parts[0].unionByName(parts[1]).orderBy("name")


def refresh_marts(wh: Warehouse, marts: Iterable[str]) -> DataFrame:
    """Rebuild the named marts and, once each, the silver tables that any of them needs.

    Returns stats of the rebuilt tables in name order.
    """
    marts = sorted(set(marts))
    unknown = [mart for mart in marts if mart not in GOLD_INPUTS]
    if unknown:
        raise LookupError(f"unknown marts {unknown}")
    silver = _silver_closure({t for mart in marts for _, t in GOLD_INPUTS[mart]})
    _build_silver(wh, silver, False)
    stats = refresh_gold(wh, tables=marts)
    return wh.table_stats(SILVER, silver).unionByName(stats).orderBy("name")


def land_and_build(
    wh: Warehouse,
    sources: dict[str, DataFrame],
    emitted_at,
    normalized_at,
    marts: tuple[str, ...] = (),
) -> None:
    """Land the sources, build silver and the given marts as one task graph.

    Each table starts as soon as the tables it reads are stored: silver
    categories can be built while the order lines are still landing, and a
    mart starts when its own silver inputs are ready.
    """
    from .sync import land_source

    tasks, deps = {}, {}
    for name, df in sources.items():
        tasks[f"bronze.{name}"] = (lambda n=name, d=df: land_source(wh, n, d, emitted_at, normalized_at))
    for name in SILVER_ORDER:
        tasks[f"silver.{name}"] = (
            lambda n=name: _build(wh, SILVER, n, SILVER_INPUTS[n], SILVER_BUILDERS[n], False))
        deps[f"silver.{name}"] = [f"{layer}.{t}" for layer, t in SILVER_INPUTS[name]]
    for name in marts:
        tasks[f"gold.{name}"] = (lambda n=name: _build(wh, GOLD, n, GOLD_INPUTS[n], _gold_builder(n), False))
        deps[f"gold.{name}"] = [f"{layer}.{t}" for layer, t in GOLD_INPUTS[name]]
    run_graph(tasks, deps)


def continue_build(
    wh: Warehouse,
    sources: dict[str, DataFrame],
    emitted_at,
    normalized_at,
    replace: Iterable[str] = (),
) -> DataFrame:
    """Take in the orders that are new since the last run on this warehouse, and bring silver and gold up to date.

    The first run lands every source.  Later ones land the other sources again
    only if ``replace`` names them.  Tables whose inputs did not change are
    kept.  Returns the gold table stats.
    """
    from .history_sync import land_new_orders
    from .sync import land_sources

    others = {n: df for n, df in sources.items() if n != "tborders" and (n in replace or not wh.exists(BRONZE, n))}
    if others:
        land_sources(wh, others, emitted_at, normalized_at)
    land_new_orders(wh, sources["tborders"], emitted_at, normalized_at)
    refresh_silver(wh, resume=True)
    return refresh_gold(wh, resume=True)


def check_layers(wh: Warehouse) -> DataFrame:
    """All 48 checks over the stored silver and gold tables, as one report."""
    silver = {t: wh.read(SILVER, t) for t in SILVER_ORDER}
    gold = {t: wh.read(GOLD, t) for t in GOLD_ORDER}
    return run_checks(silver, SILVER_CHECKS).unionByName(run_checks(gold, GOLD_CHECKS))


def check_stored(wh: Warehouse) -> DataFrame:
    """Run all 48 checks on the tables as they are stored, changing none.

    Raises ``ChecksFailed`` with the report if any check fails.
    """
    report = check_layers(wh)
    rows = report.collect()
    report = wh.spark.createDataFrame(rows, report.schema)
    failed = [(r["table_name"], r["column_name"], r["check_name"], r["failures"]) for r in rows if r["failures"]]
    if failed:
        raise ChecksFailed(report, failed)
    return report


def run_pipeline(wh: Warehouse, *, resume: bool = False) -> DataFrame:
    """Build silver, then gold, then run every check on the stored tables.

    A failing build step raises and stops the run before later steps.  Checks
    run after the tables are published and roll nothing back; if any check
    fails, ``ChecksFailed`` is raised with the report attached.  Returns the
    report when every check passes.
    """
    refresh_silver(wh, resume=resume)
    refresh_gold(wh, resume=resume)
    report = check_layers(wh)
    stored = wh.materialize(report, "audit", "check_report", sort_by=("table_name", "column_name", "check_name"))
    failed = [
        (r["table_name"], r["column_name"], r["check_name"], r["failures"])
        for r in stored.where(F.col("failures") > 0).collect()
    ]
    if failed:
        raise ChecksFailed(stored, failed)
    return stored
