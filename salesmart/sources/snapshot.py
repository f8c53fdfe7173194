"""Reading source tables as they stand.

A source snapshot is every row of an operational table, with its own column
names and types: nothing is filtered, trimmed, defaulted or deduplicated.
Two readers are provided: Parquet extracts in a folder (one ``<table>.parquet``
per table) and a partitioned JDBC read straight from the database.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..schemas import RAW_SCHEMA, SOURCE_SCHEMAS, SOURCE_TABLES, nullable

# Extract tables and the schemas their files are read with.
DECLARED = {**{n: nullable(s) for n, s in SOURCE_SCHEMAS.items()}, "raw_tborders": RAW_SCHEMA}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """All rows of one extracted source table, columns and types unchanged.

    Tables with a declared schema are read with it: no footer is opened on
    the driver to infer it, and an extract whose types drifted fails the
    read instead of flowing on.  Other tables are read with the schema the
    files carry.  The Parquet reader splits the files into parallel reads;
    the multiset of rows does not depend on how many.
    """
    declared = DECLARED.get(name)
    reader = spark.read.schema(declared) if declared is not None else spark.read
    return reader.parquet(source_path(source_dir, name))


def read_sources(
    spark: SparkSession, source_dir: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    return {n: read_source(spark, source_dir, n) for n in names}


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """All rows of a database table, read by ``num_partitions`` parallel queries.

    With a numeric ``partition_column`` the key range is split into strides;
    rows outside ``[lower_bound, upper_bound)`` still land in the first or last
    stride, and NULL keys in the first, so the union is the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC read needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a source's declared columns in declared order, cast to their types."""
    schema = SOURCE_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
