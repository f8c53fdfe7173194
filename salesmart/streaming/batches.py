"""Exactly-once micro-batch output with ``foreachBatch``.

A micro-batch may run more than once (a restart replays the last batch that
the checkpoint had not yet marked done).  Each batch's output is written into
a fresh folder and committed by registering it as partition ``_batch = N`` of
a bronze table; a batch whose partition is already registered is skipped.
So every batch lands exactly once, whatever happens between the write and the
checkpoint commit, and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..plans import history_sync as HS
from ..plans.layers import Warehouse

BATCH_COLUMN = "_batch"
_STATE = "spark.sql.streaming.stateStore."
_ROCKSDB = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Every partition has a store of its own, and each would reserve megabytes for its logs.
    f"{_STATE}rocksdb.allowFAllocate": "false",
}


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Streams started inside keep their state on disk instead of in memory."""
    before = {name: spark.conf.get(name, None) for name in _ROCKSDB}
    for name, value in _ROCKSDB.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def batch_table(wh: Warehouse, name: str, columns_ddl: str) -> None:
    HS.partitioned_table(wh, name, columns_ddl, BATCH_COLUMN)


def committed(wh: Warehouse, name: str) -> set[str]:
    return HS.partitions(wh, name)


def commit_batch(wh: Warehouse, name: str, batch_id: int, df: DataFrame) -> bool:
    """Write and register one batch's rows; False when it was already committed."""
    if str(batch_id) in committed(wh, name):
        return False
    HS.write_partition(wh, name, BATCH_COLUMN, str(batch_id), df)
    return True


def run_to_end(stream_writer_start: Callable[[], object]) -> None:
    """Start a query that processes all available input, and wait for it."""
    query = stream_writer_start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
