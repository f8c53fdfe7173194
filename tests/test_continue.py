"""A warehouse that later runs continue from its stored cursor."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import functions as F

from helpers import rows
from salesmart import jobs
from salesmart.plans.refresh import continue_build
from salesmart.plans.workspace import run_warehouse
from salesmart.sources.snapshot import read_sources

ROOT = Path(__file__).resolve().parents[1]

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def test_job_lands_the_lines_of_new_orders(spark, small, tmp_path, monkeypatch):
    """Each extract holds what its source had by then: the first one lacks the lines of later orders."""
    sources = read_sources(spark, small)
    early = sources["tborders"].where(F.col("orderdate") <= F.lit(datetime(2026, 6, 30, tzinfo=timezone.utc)))
    lines = sources["tborderdetail"].join(early.select(F.col("code").alias("orders")), "orders", "left_semi")
    for name, table in {**sources, "tborders": early, "tborderdetail": lines.select(sources["tborderdetail"].columns)}.items():
        table.write.parquet(f"{tmp_path}/early/{name}.parquet")
    wh, extracts = run_warehouse(spark, "test-continue-job"), [f"{tmp_path}/early", small]
    stored = []
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "run_warehouse", lambda *_: wh)
        for extract in extracts:
            jobs.continue_build(spark, extract)
            stored.append(rows(wh.read("gold", "gold_sales_by_period")))
    assert stored == [rows(jobs.gold_sales_by_period(spark, extract)) for extract in extracts]


def test_separate_processes_continue_one_root(small, tmp_path):
    """Each run starts with an empty catalog; only the root outlives it."""
    env = os.environ | {"PYTHONPATH": str(ROOT)}
    script = ("import sys\nfrom pyspark.sql import SparkSession\nfrom salesmart import jobs\n"
              "from salesmart.plans.workspace import run_warehouse\n"
              "spark = (SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
              ".config('spark.sql.shuffle.partitions', '2').config('spark.salesmart.warehouse', sys.argv[2]).getOrCreate())\n"
              "print('appended', jobs.incremental_sync(spark, sys.argv[1]).count())\n"
              "jobs.continue_build(spark, sys.argv[1])\nwh = run_warehouse(spark, 'x')\n"
              "print('landed', wh.read('bronze', 'tborders').select('_load').distinct().count(), wh.read('bronze', 'tborders').count())\n"
              "print('months', sorted(map(tuple, wh.read('gold', 'gold_sales_by_period').collect())))\n")
    told = []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", script, small, str(tmp_path / "root")], env=env, cwd=tmp_path,
                              capture_output=True, text=True, timeout=600)
        assert done.returncode == 0, done.stderr[-3000:]
        told.append(dict(re.findall(r"^(appended|landed|months) (.*)$", done.stdout, re.M)))
    assert int(told[0]["appended"]) > 0 == int(told[1]["appended"])
    assert told[0]["landed"] == told[1]["landed"] and told[0]["landed"].startswith("1 ")
    assert told[0]["months"] == told[1]["months"]
