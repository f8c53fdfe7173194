"""Tables that take in changes by key, several of them at once.

Each table is stored as change sets: the first holds its first rows, and every
later one only the rows that are new, different or gone.  A reader sees the
newest row of each key.  So an update writes what differs and nothing else,
wherever in the table it lies.  The tables of a group share one number, that of
the last committed change set.  Raising it is the commit: a run that stops
before it changes nothing for readers, and the next one writes its set anew.
After ``MOST_SETS`` change sets, the tables are written whole once, so that
reading them does not become slower with every update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .layers import COMPRESSION, Warehouse, _columns, _quote

CHANGE, GONE = "_change", "_gone"
APPLIED_PROPERTY = "salesmart.applied"
MOST_SETS = 32


def differences(before: DataFrame | None, after: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows that differ between two states of a table: the keys, and ``before`` and ``after`` as structs, NULL if absent.

    Keys are unique and never NULL.  NULL matches NULL in other columns.
    """
    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*after.columns).alias(name))

    if before is None:
        new = packed(after, "after")
        return new.select(*keys, F.lit(None).cast(new.schema["after"].dataType).alias("before"), "after")
    joined = packed(before, "before").join(packed(after, "after"), list(keys), "full_outer")
    return joined.where(~F.col("before").eqNullSafe(F.col("after"))).select(*keys, "before", "after")


class KeptTables:
    """The tables named in ``keys``, each with its key columns, kept in one layer of a warehouse."""

    def __init__(self, wh: Warehouse, layer: str, keys: dict[str, tuple[str, ...]]):
        self.wh, self.layer, self.keys = wh, layer, keys
        self._head = next(iter(keys))
        # The last set that holds whole tables, and the last one committed.
        self.whole, self.applied = map(int, wh.properties(layer, self._head).get(APPLIED_PROPERTY, "1:0").split(":"))

    def read(self, name: str) -> DataFrame | None:
        """The table as of the last commit; None before the first one."""
        if not self.applied or not self.wh.exists(self.layer, name):
            return None
        stored, keys = self.wh.read(self.layer, name), list(self.keys[name])
        stored = stored.where(F.col(CHANGE) <= self.applied)
        columns = [c for c in stored.columns if c not in (CHANGE, GONE)]
        first = stored.where((F.col(CHANGE) == self.whole) & ~F.col(GONE)).select(columns)
        if self.applied == self.whole:
            return first
        later = stored.where(F.col(CHANGE) > self.whole).groupBy(*keys).agg(
            F.max_by(F.struct(*columns, GONE), CHANGE).alias("_newest"))
        return first.join(later, keys, "left_anti").select(columns).unionByName(later.where(f"not _newest.{GONE}").select(
            *(F.col(f"_newest.`{c}`").alias(c) for c in columns)))

    def write(self, name: str, changed: DataFrame) -> None:
        """Write the rows of :func:`differences` as part of the next change set, if there are any."""
        row = F.coalesce("after", "before").alias("_row")
        rows = changed.select(row, F.col("after").isNull().alias(GONE)).select("_row.*", GONE)
        wh, number = self.wh, self.applied + 1
        layer = wh.ensure_layer(self.layer)
        if number > 1 and rows.isEmpty():
            return
        if not wh.exists(layer, name):
            wh.create_partitioned(layer, name, f"{_columns(rows)}, `{CHANGE}` int", CHANGE, f"{wh.root}/{layer}/{name}")
        path = wh.new_version_path(layer, name)
        rows.sortWithinPartitions(*self.keys[name]).write.parquet(path, compression=COMPRESSION)
        ident, part = wh.ident(layer, name), f"PARTITION (`{CHANGE}` = {number})"
        wh.spark.sql(f"ALTER TABLE {ident} DROP IF EXISTS {part}")  # of a run that stopped before its commit
        wh.spark.sql(f"ALTER TABLE {ident} ADD {part} LOCATION '{_quote(path)}'")
        wh.spark.sql(f"REFRESH TABLE {ident}")
        wh.note(layer, name, partition=str(number), partition_path=path)

    def commit(self) -> None:
        """Show the change set to readers."""
        self._commit(self.whole)
        if self.applied - self.whole >= MOST_SETS:
            for name in self.keys:
                self.write(name, differences(None, self.read(name), self.keys[name]))
            self._commit(self.applied + 1)

    def _commit(self, whole: int) -> None:
        self.whole, self.applied = whole, self.applied + 1
        self.wh.set_property(self.layer, self._head, APPLIED_PROPERTY, f"{self.whole}:{self.applied}")
