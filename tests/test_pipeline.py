"""The stateful refresh: partition-scoped merges, restarts, history and views."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.plans import fact as fct
from larder.plans import pipeline_jobs
from larder.plans.models import run_warehouse
from larder.plans.refresh import GroceryWarehouse, RefreshStopped
from larder.plans.staging import RAW_COLUMNS
from larder.storage import SILVER

RAW_DDL = (
    "transaction_id string, customer_id long, store_name string, transaction_date string, "
    "aisle string, product_name string, quantity double, unit_price double, total_amount double, "
    "discount_amount double, final_amount double, loyalty_points long, _ingested_at timestamp, "
    "_source_file string, ingestion_date date"
)


def load(spark, day, lines):
    """Made-up raw rows of one load on ``day`` (lines: id, sale time, amount, points)."""
    at = dt.datetime.fromisoformat(f"{day} 02:00:00")
    rows = [(i, 7, "north market", t, "dairy", "milk", 1.0, a, a, 0.0, a, p, at,
             "postgres_table:grocery_transactions", at.date()) for i, t, a, p in lines]
    return spark.createDataFrame(rows, RAW_DDL).select(*RAW_COLUMNS)


def partition_locations(wh, table):
    """The folder that readers take each partition from."""
    folders = {f.rsplit("/", 1)[0] for f in wh.read(SILVER, table).inputFiles()}
    return {f.rsplit("=", 1)[1]: f for f in folders}


@pytest.fixture()
def gw(spark):
    return GroceryWarehouse(run_warehouse(spark, "test"))


def test_merge_rewrites_only_touched_days(spark, gw):
    gw.append_raw(load(spark, "2025-01-10", [
        ("a", "2025-01-01 10:00:00", 1.0, 1), ("b", "2025-01-02 10:00:00", 2.0, 2),
        ("c", None, 3.0, 3)]))
    gw.run("2025-01-10 03:00:00", steps=("staging", "fact"))
    before = partition_locations(gw.wh, "fact_grocery_transactions")
    assert set(before) == {"2025-01-01", "2025-01-02", "__HIVE_DEFAULT_PARTITION__"}
    gw.append_raw(load(spark, "2025-01-11", [("b", "2025-01-02 10:00:00", 2.5, 9)]))
    gw.run("2025-01-11 03:00:00", steps=("staging", "fact"))
    after = partition_locations(gw.wh, "fact_grocery_transactions")
    assert after["2025-01-01"] == before["2025-01-01"]
    assert after["__HIVE_DEFAULT_PARTITION__"] == before["__HIVE_DEFAULT_PARTITION__"]
    assert after["2025-01-02"] != before["2025-01-02"]
    rows = {r.transaction_date: (r.loyalty_points, r.ingestion_date) for r in gw.fact().collect()}
    assert rows[dt.datetime(2025, 1, 2, 10)] == (9, dt.date(2025, 1, 11))
    assert rows[dt.datetime(2025, 1, 1, 10)] == (1, dt.date(2025, 1, 10))
    assert gw.fact().count() == 3


def test_same_day_reload_waits_for_the_next_day(spark, gw):
    gw.append_raw(load(spark, "2025-01-10", [("a", "2025-01-01 10:00:00", 1.0, 1)]))
    gw.run("2025-01-10 03:00:00", steps=("staging", "fact"))
    gw.append_raw(load(spark, "2025-01-10", [("a", "2025-01-01 10:00:00", 1.0, 5)]))
    gw.run("2025-01-10 04:00:00", steps=("staging", "fact"))
    assert [r.loyalty_points for r in gw.fact().collect()] == [1]


def test_empty_fact_counts_as_a_first_run(spark, gw):
    gw.append_raw(load(spark, "2025-01-10", [("a", "2025-01-01 10:00:00", -1.0, 1)]))
    gw.run("2025-01-10 03:00:00", steps=("staging", "fact"))
    assert gw.fact().count() == 0
    gw.append_raw(load(spark, "2025-01-11", [("b", "2025-01-02 10:00:00", 1.0, 1)]))
    gw.run("2025-01-11 03:00:00", steps=("staging", "fact"))
    assert gw.fact().count() == 1


def test_a_stopped_run_resumes_without_repeating_steps(spark, gw):
    extract = load(spark, "2025-01-10", [("a", "2025-01-01 10:00:00", 1.0, 1)]).drop(
        "_ingested_at", "_source_file", "ingestion_date")
    with pytest.raises(RefreshStopped):
        gw.run("2025-01-10 02:00:00", extract=extract, stop_before="history")
    assert gw.raw().count() == 1 and gw.history() is None
    gw.run("2025-01-10 02:00:00", extract=extract)
    assert gw.raw().count() == 1
    assert gw.history().count() == 1 and gw.mart().count() == 1


def test_restart_ends_where_an_uninterrupted_run_ends(spark, tiny):
    restarted = pipeline_jobs.refresh_restart_after_stop(spark, tiny).first().asDict()
    gw = pipeline_jobs._after_existing_loads(spark, tiny, "plain")
    from larder.sources.tables import read_table

    gw.run(pipeline_jobs.NEXT_RUN_AT, extract=read_table(spark, tiny, "grocery_transactions"))
    assert restarted == pipeline_jobs._sizes(gw)


def test_replay_sizes_and_catalog_agree(spark, tiny):
    sizes = pipeline_jobs.daily_refresh_replay(spark, tiny).orderBy("run_day").collect()
    last = sizes[-1]
    catalog = {(r.namespace, r.table_name): (r.kind, r.rows)
               for r in pipeline_jobs.layer_catalog(spark, tiny).collect()}
    assert catalog[("bronze_transactions", "raw_grocery_transactions")] == ("append", last.raw_rows)
    assert catalog[("silver_transactions", "fact_grocery_transactions")] == ("incremental", last.fact_rows)
    assert catalog[("silver_transactions", "scd_customers")] == ("snapshot", last.history_rows)
    assert catalog[("gold_transactions", "mart_sales_summary")] == ("view", last.mart_rows)
    assert len(catalog) == 8
    assert [s.raw_rows for s in sizes] == sorted(s.raw_rows for s in sizes)


def test_retry_cleanup_rewrites_only_the_retried_day(spark, tiny):
    from larder.plans import raw_audit
    from larder.sources.tables import read_table

    raw = read_table(spark, tiny, "raw_grocery_transactions")
    cleaned = raw_audit.raw_retry_cleanup(spark, tiny)
    retried = raw_audit.retried_load_detection(spark, tiny).collect()
    removed = sum(r.rows for r in retried)
    assert cleaned.count() == raw.count() - removed
    untouched = [r[0] for r in raw.select("ingestion_date").distinct().collect()
                 if r[0] not in {x.ingestion_date for x in retried}]
    for day in untouched:
        a = raw.where(F.col("ingestion_date") == day)
        b = cleaned.where(F.col("ingestion_date") == day)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
