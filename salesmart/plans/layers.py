"""Layer storage: bronze, silver and gold as catalog databases.

A layer is a database in the session catalog; a stored table is an external
Parquet table in that database.  Every write goes to a fresh version folder
``<root>/<layer>/<table>/<version>``; only when the write has committed is
the table pointed at it (``ALTER TABLE ... SET LOCATION``).  A write that
fails or is interrupted therefore leaves the previous version readable and
complete; the half-written folder is never referenced.  Earlier versions are
left in place for readers still using them.

A lasting warehouse also notes every change of its tables in small files under
``<root>/_tables``.  ``Warehouse.open`` registers the tables from these notes,
so that another process, with an empty catalog, continues where the last one
stopped.  A note is written after the change it tells of has been stored.

Each stored table records, as table properties, the locations of the tables
it was built from.  A resumed build compares them with the current input
locations to tell a fresh table from a stale or missing one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLE_STATS
from .files import Files

ENGINE = "parquet"
# Row ids and fingerprints, random text of few symbols, are half of a stored table.
# Snappy, Spark's default, keeps them at full length.
COMPRESSION = "zstd"
INPUTS_PROPERTY = "salesmart.inputs"
CURSOR_PROPERTY = "salesmart.cursor"
SORT_PROPERTY = "salesmart.sort_by"
BUCKET_PROPERTY = "salesmart.buckets"
NOTES_FOLDER = "_tables"
_NOTE = ("at string, layer string, name string, columns string, path string, partition_column string, "
         "properties map<string, string>, partition string, partition_path string")
DEFAULT_LAYER = "silver"


def layer_name(layer: str | None) -> str:
    """Surrounding blanks removed, no prefix added; empty means silver."""
    name = (layer or "").strip()
    return name or DEFAULT_LAYER


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _bucket_text(bucketing) -> str:
    if bucketing is None:
        return ""
    n, keys, sort_by = bucketing
    return f"{n}:{','.join(keys)}:{','.join(sort_by)}"


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _plain(path: str) -> str:
    """A location without a local-file scheme or trailing slash, for comparing."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
            break
    return path.rstrip("/")


@dataclass(frozen=True)
class Warehouse:
    """Layers stored under one root folder and registered in the catalog.

    A layer's database is named ``prefix`` plus the layer, and belongs to one
    root: a warehouse never touches tables stored under another.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    # Bucket count of bucketed tables; the session's shuffle partitions when None.
    buckets: int | None = None
    # Whether other processes continue this warehouse.
    lasting: bool = False
    # Folders of table versions that this object has written.
    written: set = field(default_factory=set, compare=False, repr=False)
    _layers: set = field(default_factory=set, compare=False, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "", buckets: int | None = None) -> Warehouse:
        """The lasting warehouse under ``root``, with all its tables as the last run on it left them."""
        wh = cls(spark, root.rstrip("/"), prefix, buckets, lasting=True)
        notes = f"{wh.root}/{NOTES_FOLDER}"
        if Files(spark).exists(notes):
            tables: dict[tuple[str, str], dict] = {}
            for note in spark.read.schema(_NOTE).json(notes).orderBy("at").collect():
                table = tables.setdefault((note["layer"], note["name"]), {})
                if note["columns"] is not None:
                    table.clear()
                    table |= note.asDict() | {"partitions": {}, "properties": {}}
                table["properties"] |= note["properties"] or {}
                if note["partition"] is not None:
                    table["partitions"][note["partition"]] = note["partition_path"]
            for (layer, name), table in tables.items():
                wh._restore(layer, name, table)
        return wh

    def _restore(self, layer: str, name: str, table: dict) -> None:
        self.ensure_layer(layer)
        ident, part = self.ident(layer, name), table["partition_column"]
        # The entry is external, so dropping it deletes no data.
        self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
        self._create(ident, table["columns"], f"{self.root}/{table['path']}", f" PARTITIONED BY (`{part}`)" if part else "",
                     table["properties"].get(BUCKET_PROPERTY))
        places = [f"PARTITION (`{part}` = '{_quote(value)}') LOCATION '{_quote(f'{self.root}/{path}')}'"
                  for value, path in table["partitions"].items()]
        for start in range(0, len(places), 1000):
            self.spark.sql(f"ALTER TABLE {ident} ADD {' '.join(places[start:start + 1000])}")
        self._set_properties(ident, table["properties"])

    def note(self, layer: str, name: str, **change) -> None:
        """Note a change of a table for later processes; paths are kept relative to the root."""
        if self.lasting:
            for key in ("path", "partition_path"):
                if key in change:
                    change[key] = _plain(change[key]).removeprefix(_plain(self.root) + "/")
            at = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + f"-{uuid.uuid4().hex[:8]}"
            text = json.dumps({"at": at, "layer": layer_name(layer), "name": name, **change})
            Files(self.spark).write(f"{self.root}/{NOTES_FOLDER}/{at}.json", text)

    def _set_properties(self, ident: str, properties: dict[str, str]) -> None:
        if properties:
            settings = ", ".join(f"'{_quote(k)}' = '{_quote(v)}'" for k, v in properties.items())
            self.spark.sql(f"ALTER TABLE {ident} SET TBLPROPERTIES ({settings})")

    def set_property(self, layer: str | None, name: str, key: str, value: str) -> None:
        self._set_properties(self.ident(layer, name), {key: value})
        self.note(layer_name(layer), name, properties={key: value})

    # Layers and tables.

    def ensure_layer(self, layer: str | None) -> str:
        layer = layer_name(layer)
        if layer not in self._layers:
            path, database = f"{self.root}/{layer}", self.prefix + layer
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_quote(path)}'")
            owner = self.spark.catalog.getDatabase(database).locationUri
            if _plain(owner) != _plain(path):
                raise ValueError(f"database {database!r} belongs to {owner!r}; give the warehouse another prefix")
            self._layers.add(layer)
        return layer

    def ident(self, layer: str | None, name: str) -> str:
        """The table's full name in the catalog, quoted."""
        return f"`{self.prefix}{layer_name(layer)}`.`{name}`"

    def registered(self, layer: str | None, name: str) -> bool:
        """True when the catalog has the table, whoever stored it."""
        return self.spark.catalog.tableExists(self.ident(layer, name))

    def exists(self, layer: str | None, name: str) -> bool:
        """True when the catalog has the table stored under this warehouse."""
        if not self.registered(layer, name):
            return False
        loc = self._location(layer_name(layer), name)
        root = _plain(self.root)
        return loc is not None and (_plain(loc) == root or _plain(loc).startswith(root + "/"))

    def read(self, layer: str | None, name: str) -> DataFrame:
        """A stored table by layer and name; an unknown one raises."""
        layer = layer_name(layer)
        if not self.spark.catalog.databaseExists(self.prefix + layer):
            raise LookupError(f"unknown layer {layer!r}")
        if not self.exists(layer, name):
            raise LookupError(f"unknown table {name!r} in layer {layer!r}")
        return self.spark.table(self.ident(layer, name))

    def _location(self, layer: str, name: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.ident(layer, name)}").where(
            F.col("col_name") == "Location"
        ).collect()
        return rows[0]["data_type"] if rows else None

    def location(self, layer: str | None, name: str) -> str | None:
        layer = layer_name(layer)
        if not self.exists(layer, name):
            return None
        return self._location(layer, name)

    def properties(self, layer: str | None, name: str) -> dict[str, str]:
        layer = layer_name(layer)
        if not self.exists(layer, name):
            return {}
        return self._entry_properties(layer, name)

    def _entry_properties(self, layer: str, name: str) -> dict[str, str]:
        """Properties of the catalog entry, whoever stored the table."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.ident(layer, name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def inputs_signature(self, inputs: Iterable[tuple[str, str]]) -> str:
        """The current locations of the given (layer, table) inputs.

        A table that grows by loads stays where it is; its cursor tells its versions apart.
        """
        parts = []
        for layer, name in sorted(inputs):
            cursor = self.properties(layer, name).get(CURSOR_PROPERTY)
            parts.append(f"{layer_name(layer)}.{name}={self.location(layer, name)}" + (f"#{cursor}" if cursor else ""))
        return ";".join(parts)

    def is_fresh(self, layer: str | None, name: str, inputs: Iterable[tuple[str, str]]) -> bool:
        """True when the table exists and was built from the current inputs."""
        if not self.exists(layer, name):
            return False
        stored = self.properties(layer, name).get(INPUTS_PROPERTY)
        return stored is not None and stored == self.inputs_signature(inputs)

    # Writing.

    def new_version_path(self, layer: str, name: str) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        return f"{self.root}/{layer}/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def materialize(
        self,
        df: DataFrame,
        layer: str | None,
        name: str,
        sort_by: Sequence[str] = (),
        inputs: Iterable[tuple[str, str]] | None = None,
        cluster: bool = False,
        bucket_by: Sequence[str] = (),
    ) -> DataFrame:
        """Store ``df`` as ``layer.name``, replacing any older version whole.

        With ``sort_by``, rows are sorted by the keys within each output file
        (a local, spillable sort: no shuffle), so Parquet min/max statistics
        of each row group are tight.  ``cluster=True`` range partitions on the
        keys first, so that files also cover disjoint key ranges; that costs a
        sampling pass and a full shuffle, worth it only for tables that are
        read with selective key filters.

        With ``bucket_by``, the table is stored hash-bucketed on those keys (one
        file per bucket, sorted within by ``sort_by``).  Tables bucketed on
        their join key with the same bucket count join and aggregate on it
        without any shuffle; the shuffle is paid once, here, instead of by
        every reader.  Returns the stored table, read back.
        """
        layer = self.ensure_layer(layer)
        signature = self.inputs_signature(inputs) if inputs is not None else None
        path = self.new_version_path(layer, name)
        self.written.add(path)
        bucketing = None
        if bucket_by:
            n = self.bucket_count()
            bucketing = (n, tuple(bucket_by), tuple(sort_by))
            self._write_bucketed(df, layer, name, path, bucketing)
        else:
            out = df
            if sort_by:
                keys = [F.col(k) for k in sort_by]
                out = df.repartitionByRange(*keys) if cluster else df
                out = out.sortWithinPartitions(*keys)
            out.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._point_to(layer, name, path, df, bucketing)
        props = {SORT_PROPERTY: ",".join(sort_by), BUCKET_PROPERTY: _bucket_text(bucketing)}
        if signature is not None:
            props[INPUTS_PROPERTY] = signature
        else:
            # A version built without recorded inputs must not inherit the
            # previous version's: a resumed build would take it for fresh.
            self.spark.sql(f"ALTER TABLE {self.ident(layer, name)} UNSET TBLPROPERTIES IF EXISTS ('{INPUTS_PROPERTY}')")
        self._set_properties(self.ident(layer, name), props)
        self.note(layer, name, columns=_columns(df), path=path, properties=props)
        return self.spark.table(self.ident(layer, name))

    def register(self, layer: str | None, name: str, path: str) -> DataFrame:
        """Make the Parquet folder at ``path`` the table ``layer.name``.

        Used for folders other writers maintain, such as a streaming file
        sink; its commit log is honoured by every read of the table.
        """
        layer = self.ensure_layer(layer)
        found = self.spark.read.parquet(path)
        self._point_to(layer, name, path, found)
        self.note(layer, name, columns=_columns(found), path=path)
        return self.spark.table(self.ident(layer, name))

    def bucket_count(self) -> int:
        return self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _write_bucketed(self, df: DataFrame, layer: str, name: str, path: str, bucketing) -> None:
        """Write bucket files through a staging catalog entry, then drop the entry.

        The entry is external (it has a path), so dropping it keeps the files.
        """
        n, keys, sort_by = bucketing
        staging = f"{name}__staging_{uuid.uuid4().hex[:8]}"
        writer = (df.repartition(n, *[F.col(k) for k in keys]).write.format(ENGINE)
                  .option("path", path).option("compression", COMPRESSION).bucketBy(n, *keys))
        if sort_by:
            writer = writer.sortBy(*sort_by)
        writer.saveAsTable(self.ident(layer, staging))
        self.spark.sql(f"DROP TABLE {self.ident(layer, staging)}")

    def _point_to(self, layer: str, name: str, path: str, df: DataFrame, bucketing=None) -> None:
        ident = self.ident(layer, name)
        if self.registered(layer, name):
            current = self.spark.table(ident).schema
            same_schema = [(f.name, f.dataType) for f in current.fields] == [
                (f.name, f.dataType) for f in df.schema.fields
            ]
            same_layout = self._entry_properties(layer, name).get(BUCKET_PROPERTY, "") == _bucket_text(bucketing)
            if same_schema and same_layout:
                # Setting the location also drops cached file listings.
                self.spark.sql(f"ALTER TABLE {ident} SET LOCATION '{_quote(path)}'")
                return
            # A changed schema or layout cannot be swapped in place:
            # re-register.  The entry is external, so dropping it deletes no data.
            self.spark.sql(f"DROP TABLE {ident}")
        self._create(ident, _columns(df), path, buckets=_bucket_text(bucketing))

    def _create(self, ident: str, columns: str, path: str, partitioned: str = "", buckets: str | None = None) -> None:
        if buckets:
            n, keys, sort_by = buckets.split(":")
            partitioned += f" CLUSTERED BY ({keys})" + (f" SORTED BY ({sort_by})" if sort_by else "") + f" INTO {n} BUCKETS"
        self.spark.sql(f"CREATE TABLE {ident} ({columns}) USING {ENGINE}{partitioned} LOCATION '{_quote(path)}'")

    def create_partitioned(self, layer: str | None, name: str, columns: str, part: str, path: str) -> None:
        """Register an empty table that grows by partitions; ``columns`` includes ``part``."""
        self._create(self.ident(layer, name), columns, path, f" PARTITIONED BY (`{part}`)")
        self.note(layer_name(layer), name, columns=columns, path=path, partition_column=part)

    # Listing.

    def table_names(self, layer: str | None) -> list[str]:
        layer = layer_name(layer)
        if not self.spark.catalog.databaseExists(self.prefix + layer):
            raise LookupError(f"unknown layer {layer!r}")
        tables = self.spark.catalog.listTables(self.prefix + layer)
        return sorted(t.name for t in tables if not t.isTemporary and self.exists(layer, t.name))

    def table_stats(self, layer: str | None, names: Iterable[str] | None = None) -> DataFrame:
        """``name, engine, total_rows`` per table of a layer, in name order.

        Counting a Parquet table reads only row-group metadata.
        """
        layer = layer_name(layer)
        names = sorted(names) if names is not None else self.table_names(layer)
        parts = [
            self.read(layer, n).agg(F.count(F.lit(1)).alias("total_rows")).select(
                F.lit(n).alias("name"), F.lit(ENGINE).alias("engine"), F.col("total_rows").cast("bigint")
            )
            for n in names
        ]
        if not parts:
            return self.spark.createDataFrame([], TABLE_STATS)
        stats = parts[0]
        for p in parts[1:]:
            stats = stats.unionByName(p)
        return stats.orderBy("name")
