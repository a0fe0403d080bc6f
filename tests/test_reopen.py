"""Warehouses that outlive a driver, and tables that lose no rows between runs."""

import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from larder.plans.models import run_warehouse
from larder.plans.refresh import RAW, STG, GroceryWarehouse
from larder.plans.staging import stage
from larder.storage import BRONZE, SILVER, Warehouse
from tests.test_pipeline import load


def test_append_after_a_partition_was_rewritten(spark):
    gw = GroceryWarehouse(run_warehouse(spark, "append"))
    gw.append_raw(load(spark, "2025-01-10", [("a", "2025-01-01 10:00:00", 1.0, 1), ("b", "2025-01-01 10:00:00", 1.0, 1)]))
    gw.wh.replace_partitions(BRONZE, RAW, gw.raw().where("transaction_id = 'a'"), "ingestion_date")
    gw.append_raw(load(spark, "2025-01-10", [("c", "2025-01-01 11:00:00", 1.0, 1)]))
    gw.append_raw(load(spark, "2025-01-11", [("d", "2025-01-01 11:00:00", 1.0, 1)]))
    assert sorted(r[0] for r in gw.raw().select("transaction_id").collect()) == ["a", "c", "d"]


def test_the_same_extract_is_appended_once(spark):
    gw = GroceryWarehouse(run_warehouse(spark, "once"))
    extract = load(spark, "2025-01-10", [("a", "2025-01-01 10:00:00", 1.0, 1)]).drop("_ingested_at", "_source_file", "ingestion_date")
    for _ in range(2):
        gw.ingest(extract, "grocery_transactions", "2025-01-10 03:00:00")
    assert gw.raw().count() == 1


def test_dimensions_cover_days_staged_without_a_summary(spark):
    gw = GroceryWarehouse(run_warehouse(spark, "summaries"))
    gw.append_raw(load(spark, "2025-01-10", [("a", "2025-01-01 10:00:00", 1.0, 1)]).withColumn("store_name", F.lit("old store")))
    gw.wh.replace(BRONZE, STG, stage(gw.raw()), partition_col="ingestion_date")
    gw.append_raw(load(spark, "2025-01-11", [("b", "2025-01-02 10:00:00", 1.0, 1)]))
    gw.run("2025-01-11 03:00:00", steps=("staging", "dimensions"))
    assert {r.store_name for r in gw.dimension("dim_stores").collect()} == {"Old Store", "North Market"}


def test_history_continues_in_a_new_driver(spark, tiny, tmp_path):
    root = str(tmp_path / "warehouse")
    env = os.environ | {
        "PYTHONPATH": str(Path(__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--master local[4] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 pyspark-shell",
    }
    for day in ("2025-04-01", "2025-04-02"):
        subprocess.run(
            [sys.executable, "-m", "larder.cli", "refresh", "--tables", tiny, "--warehouse", root,
             "--prefix", "nightly_", "--at", f"{day} 03:00:00"],
            check=True, env=env, cwd=tmp_path,
        )
    wh = Warehouse(spark, root, prefix="nightly_")
    wh.reopen()
    assert wh.read(BRONZE, RAW).select("ingestion_date").distinct().count() == 2
    starts = wh.read(SILVER, "scd_customers").select(F.to_date("dbt_valid_from").cast("string")).distinct().collect()
    assert "2025-04-01" in {r[0] for r in starts}
    assert GroceryWarehouse(wh).mart().count() > 0
