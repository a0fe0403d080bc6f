"""Plans and batches that must not grow faster than the tables, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from larder.plans import fact as fct
from larder.plans.models import FEW_DAYS, run_warehouse, stg_transactions
from larder.plans.raw_audit import raw_retry_cleanup, retried_loads
from larder.plans.refresh import GroceryWarehouse
from larder.plans.reports import unbacked_rows
from larder.plans.staging import stage
from larder.storage import Warehouse
from tests.test_pipeline import load


def test_loads_are_compared_without_a_shuffle_by_load(spark):
    found = retried_loads(load(spark, "2025-01-10", [("a", "2025-01-01 10:00:00", 1.0, 1)]))
    assert found.collect() == []
    assert found._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") == 2


def test_lines_are_shuffled_before_one_is_chosen_for_each_key(spark):
    lines = stage(load(spark, "2025-01-10", [("a", "2025-01-01 10:00:00", 1.0, 1)]))
    plan = fct.one_per_key(fct.accepted(lines))._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange", 1)[1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle


def test_kept_lines_of_a_day_with_a_repeated_load_are_rewritten_in_place(spark, tmp_path, monkeypatch):
    lines = [("a", "2025-01-01 10:00:00", 1.0, 1), ("b", "2025-01-02 10:00:00", 2.0, 1)]
    first, other = load(spark, "2025-01-10", lines), load(spark, "2025-01-11", lines[:1])
    again = first.withColumn("_ingested_at", F.col("_ingested_at") + F.expr("INTERVAL 5 MINUTES"))
    first.union(again).union(other).write.parquet(f"{tmp_path}/raw_grocery_transactions.parquet")

    def moved(*_):
        raise AssertionError("rows were shuffled to their partitions")

    monkeypatch.setattr(Warehouse, "_layout", moved)
    kept = raw_retry_cleanup(spark, str(tmp_path))
    assert sorted(kept.collect()) == sorted(first.union(other).collect())


def test_rows_of_a_given_day_are_appended_to_its_partition(spark):
    gw = GroceryWarehouse(run_warehouse(spark, "append"))
    batch = load(spark, "2025-01-10", [("a", "2025-01-01 10:00:00", 1.0, 1)])
    gw.append_raw(batch, "2025-01-10")
    gw.append_raw(batch, "2025-01-10")
    assert gw.raw().select("ingestion_date").distinct().collect() == [(dt.date(2025, 1, 10),)]
    assert gw.raw().count() == 2


def test_a_few_load_days_are_staged_without_a_shuffle(spark, tmp_path, monkeypatch):
    line, layout, moved = [("a", "2025-01-01 10:00:00", 1.0, 1)], Warehouse._layout, []
    monkeypatch.setattr(Warehouse, "_layout", staticmethod(lambda *a, **k: moved.append(1) or layout(*a, **k)))
    for days in (2, FEW_DAYS + 1):
        raw = load(spark, "2025-01-10", line).withColumn("ingestion_date", F.explode(F.expr(f"sequence(ingestion_date, ingestion_date + {days - 1})")))
        raw.write.parquet(f"{tmp_path}/{days}/raw_grocery_transactions.parquet")
        staged = stg_transactions(spark, f"{tmp_path}/{days}")
        assert sorted(staged.collect()) == sorted(stage(raw).collect())
        assert bool(moved) == (days > FEW_DAYS)


def test_source_lines_are_shuffled_once_to_meet_the_fact(spark):
    lines = stage(load(spark, "2025-01-10", [("a", "2025-01-01 10:00:00", 1.0, 1)]))
    fact = fct.fact_rows(lines)
    found = unbacked_rows(fact, lines.union(lines))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert found.collect() == []
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
