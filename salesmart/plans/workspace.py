"""Where jobs keep the tables, checkpoints and state they write.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``;
it is read from the session, never invented on a cluster.  Only a local-mode
session without that setting (a laptop or a test) gets a private temporary
folder, which is then also set as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from .layers import Warehouse

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.salesmart.warehouse"
STORED_CONF = "spark.salesmart.stored"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a shared folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="salesmart-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/salesmart/{label}-{uuid.uuid4().hex[:12]}"


def lasting_root(spark: SparkSession) -> str | None:
    """The root of the warehouse that jobs share between runs, if the session names one."""
    return spark.conf.get(WAREHOUSE_CONF, None) or None


def works_on_stored(spark: SparkSession) -> bool:
    """Whether jobs take the lasting warehouse's tables as they are instead of landing the sources again."""
    return lasting_root(spark) is not None and spark.conf.get(STORED_CONF, "false") == "true"


def run_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """The session's lasting warehouse, or else one of this run's own.

    A run's own warehouse has a fresh folder and databases that no other run
    writes to, so what a job returned stays as it was.
    """
    root = lasting_root(spark)
    if root:
        return Warehouse.open(spark, root)
    folder = run_folder(spark, label)
    return Warehouse(spark, folder, prefix=f"run_{folder.rsplit('-', 1)[1]}_")


class Scratch:
    """A fresh folder for one run in the shared checkpoint location.

    ``store`` writes a result there and reads it back.  That cuts its lineage
    and lets a lost executor's successors read it again.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = run_folder(spark, label)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
