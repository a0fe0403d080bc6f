"""Seed JSON parsing, quarantine, schema checks and the ingest jobs."""

import math
from larder.sources.ingest import ingest_metadata, schema_diff
from larder.sources.ranges import ranged_extract
from larder.sources.tables import read_table

# Made-up seed lines for the test, each with one kind of dirt.
LINES = [
    '{"transaction_id": "INIT-1", "customer_id": 10000123.0, "store_name": "caf\\u00e9 x", '
    '"transaction_date": "03/02/2025 14:05", "quantity": 1.0, "unit_price": "3.74", '
    '"discount_amount": NaN, "loyalty_points": 7, "promo_code": "X"}',
    '  {"transaction_id": "INIT-2", "customer_id": "10000123", "unit_price": 2.5, "total_amount": "abc"}  ',
    '{"transaction_id": "INIT-3", "customer_id": 12345678901234567, "loyalty_points": 2.5}',
    '{"transaction_id": "INIT-4", "store_name": "tru',
    "   ",
    "",
    "[1, 2]",
    '{"transaction_id": "INIT-5"} trailing',
    "{}",
]


def test_schema_diff_statuses(spark):
    a = spark.createDataFrame([], "x long, y string, z double").schema
    b = spark.createDataFrame([], "x long, y long, w date").schema
    assert schema_diff(a, b) == [("x", "bigint", "bigint", "same"), ("y", "string", "bigint", "retyped"),
                                 ("z", "double", None, "added"), ("w", None, "date", "missing")]


def test_ingest_metadata_adds_the_load_day_only_when_asked(spark):
    df = spark.createDataFrame([(1,)], "a long")
    assert ingest_metadata(df, "t", "2025-04-01 02:00:00", "ingestion_date").columns == [
        "a", "_ingested_at", "_source_file", "ingestion_date"]
    assert ingest_metadata(df, "t", "2025-04-01 02:00:00", None).columns == [
        "a", "_ingested_at", "_source_file"]


def test_ranged_extract_is_the_whole_table(spark, tiny):
    src = read_table(spark, tiny, "grocery_transactions")
    for parts in (1, 3, 8):
        out = ranged_extract(src, "customer_id", parts)
        assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
