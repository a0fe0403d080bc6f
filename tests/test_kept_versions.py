"""Kept versions, late and half-written loads, documents and source copies, on made-up rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from larder.functions import title_case
from larder.plans.load_history import backfill, history_gaps
from larder.plans.models import run_warehouse
from larder.plans.refresh import FACT, RAW, GroceryWarehouse
from larder.plans.staging import stage_tolerant
from larder.sources.changes import SourceCopy
from larder.storage import BRONZE, SILVER
from larder.storage.warehouse import MissingFiles, Warehouse
from tests.test_pipeline import load

STEPS = ("staging", "dimensions", "fact")


def _points(fact):
    return {str(r.transaction_date): (r.loyalty_points, r.ingestion_date.day) for r in fact.collect()}


def test_versions_late_loads_and_a_failed_publish(spark, monkeypatch):
    gw = GroceryWarehouse(run_warehouse(spark, "kept"))
    a, b, c = (f"2025-01-0{k} 10:00:00" for k in (1, 2, 3))
    for day, lines in (("2025-01-10", [("a", a, 1.0, 1), ("b", b, 1.0, 1)]), ("2025-01-12", [("a", a, 1.0, 5)])):
        gw.append_raw(load(spark, day, lines))
        gw.run(f"{day} 03:00:00", steps=STEPS)
    first, last = {a: (1, 10), b: (1, 10)}, {a: (5, 12), b: (1, 10)}
    assert _points(gw.fact()) == last
    assert _points(gw.fact_as_of(dt.date(2025, 1, 11))) == first and gw.fact_as_of(dt.date(2025, 1, 9)) is None

    late, day = load(spark, "2025-01-11", [("a", a, 1.0, 3), ("b", b, 1.0, 3), ("c", c, 1.0, 3)]), dt.date(2025, 1, 11)
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "_show", lambda *args: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            gw.wh.replace_partitions(SILVER, FACT, gw.wh.read(SILVER, FACT).withColumn("quantity", F.lit(0).cast("long")), "transaction_day")
    assert _points(gw.fact()) == last
    assert backfill(gw, late, day) == 2
    assert _points(gw.fact()) == {a: (5, 12), b: (3, 11), c: (3, 11)}
    assert gw.backfill_fact(day) == 0 and _points(gw.fact_as_of(day)) == first


def test_a_half_written_load_is_completed(spark):
    gw = GroceryWarehouse(run_warehouse(spark, "half"))
    lines = [("a", "2025-01-01 10:00:00", 1.0, 1), ("b", "2025-01-02 10:00:00", 1.0, 1)]
    extract = load(spark, "2025-01-10", lines).drop("_ingested_at", "_source_file", "ingestion_date")
    gw.append_raw(load(spark, "2025-01-10", lines[:1]))  # another load of that day
    gw.ingest(extract.limit(1), "grocery_transactions", "2025-01-10 03:00:00")
    assert gw.ingest(extract, "grocery_transactions", "2025-01-10 03:00:00") == 2
    assert gw.ingest(extract, "grocery_transactions", "2025-01-10 03:00:00") == 0
    assert sorted(r[0] for r in gw.raw().select("transaction_id").collect()) == ["a", "a", "b"]


def test_a_lost_table_stops_the_new_start(spark):
    wh = run_warehouse(spark, "lost")
    wh.append(BRONZE, RAW, load(spark, "2025-01-10", [("a", None, 1.0, 1)]), partition_col="ingestion_date")
    wh.replace_partitions(BRONZE, RAW, load(spark, "2025-01-10", [("b", None, 1.0, 1)]), "ingestion_date", kind="append")
    wh.forget()
    assert Warehouse(spark, wh.root, wh.prefix).reopen() == [(BRONZE, RAW)]
    assert [r[0] for r in wh.read(BRONZE, RAW).select("transaction_id").collect()] == ["b"]
    wh.forget()
    again = Warehouse(spark, wh.root, wh.prefix)
    again._lost = lambda folders: list(folders)  # as if the files were gone
    with pytest.raises(MissingFiles):
        again.reopen()


def test_source_copy_takes_new_changed_and_returning_lines(spark):
    copy = SourceCopy(run_warehouse(spark, "copy"), "lines", "line", "changed")

    def run(at, rows):
        days = [(k, v, dt.datetime(2025, 1, d)) for k, v, d in rows]
        return copy.run(spark.createDataFrame(days, "line long, value string, changed timestamp"), f"2025-02-0{at} 00:00:00")

    assert run(1, [(1, "a", 1), (2, "b", 1), (2, "b", 1), (3_000_000, "c", 2)]) == 3
    assert run(2, [(1, "a2", 3), (2, "b", 1), (2, "b", 1)]) == 1
    assert run(3, [(1, "a2", 3), (2, "b", 1), (2, "b", 1), (3_000_000, "c", 2)]) == 1
    assert run(3, [(1, "a2", 3), (2, "b", 1), (2, "b", 1), (3_000_000, "c", 2)]) == 0
    got = sorted((r.line, r.value, r.extracted_at.day) for r in copy.rows().collect())
    assert got == [(1, "a2", 2), (2, "b", 1), (2, "b", 1), (3_000_000, "c", 3)] and copy.log().count() == 6


def test_history_gaps(spark):
    at = [dt.datetime(2025, 1, d) for d in (1, 2, 5, 9)]
    versions = [("a", 1, at[0], at[1]), ("a", 1, at[3], None), ("b", 1, at[0], at[1]), ("b", 2, at[1], None), ("c", 1, at[0], at[2])]
    history = spark.createDataFrame(versions, "customer_id string, loyalty_points long, dbt_valid_from timestamp, dbt_valid_to timestamp")
    gaps = history_gaps(history, spark.createDataFrame([(a,) for a in at], "at timestamp")).collect()
    assert [tuple(g) for g in gaps] == [("a", at[1], at[3], 7, 2, 1, 1)]


def test_unreadable_times_are_set_aside(spark):
    rows = load(spark, "2025-01-10", [("a", "2025-02", 1.0, 1), ("b", "12:30", 1.0, 1), ("c", "2025-02-01", 1.0, 1)])
    good, bad = stage_tolerant(rows)
    assert good.count() == 1 and {r.transaction_id for r in bad.collect()} == {"a", "b"}


def test_titles_of_letters_with_an_iota(spark):
    words = spark.createDataFrame([("ᾳb",), ("ᾼb",), ("ᾀB",)], "w string")
    assert [r[0] for r in words.select(title_case("w")).collect()] == ["ᾼb", "ᾼb", "ᾈb"]
