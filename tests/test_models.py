"""The edge-case load (NULL names, ties, a NULL date, over-discounts) end to end."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators.quality import declarations_from, run_checks
from larder.plans import dimensions as dims
from larder.plans import fact as fct
from larder.plans.mart import mart_sales_summary
from larder.plans.staging import RAW_COLUMNS, stage
from larder.sources.tables import CHECK_DECLARATIONS, read_table

# Made-up till lines for the test: one load holding every edge case.
EDGE_LINES = [
    (2824, "corner-shop EAST", "2025-01-02 10:00:00", "produce", "onions", 2.0, 1.00, 2.00, 1.00, 1.00, 377),
    (2824, "Corner-Shop East", "2025-01-02 18:00:00", "Produce", "ONIONS", 1.0, 1.01, 1.01, 0.00, 1.01, 450),
    (1001, "north market", "2025-01-03 09:00:00", "canned goods", "onions", 1.0, 2.00, 2.00, 2.00, 0.00, 10),
    (1001, "north market", "2025-01-04 09:00:00", "canned goods", "onions", 1.0, 4.00, 4.00, 5.00, -1.00, 20),
    (1002, None, "2025-01-03 09:00:00", "dairy", "milk", 1.0, 3.00, 3.00, 0.00, 3.00, 30),
    (None, "north market", "2025-01-03 10:00:00", "dairy", "milk", 1.0, 3.00, 3.00, 0.00, 3.00, 40),
    (1003, "north market", "2025-01-03 11:00:00", None, "onions", 1.0, 5.00, 5.00, 0.00, 5.00, 50),
    (1003, "north market", None, "dairy", "milk", 2.0, 3.00, 6.00, 0.00, 6.00, 60),
    (1004, "harbor grocer", "2025-01-03 12:00:00", "dairy", None, 1.0, 9.00, 9.00, 0.00, 9.00, 70),
]
RAW_DDL = (
    "transaction_id string, customer_id long, store_name string, transaction_date string, "
    "aisle string, product_name string, quantity double, unit_price double, total_amount double, "
    "discount_amount double, final_amount double, loyalty_points long, _ingested_at timestamp, "
    "_source_file string, ingestion_date date"
)


@pytest.fixture(scope="module")
def staged(spark):
    at = dt.datetime(2025, 1, 5, 2, 0)
    rows = [(f"TXN-{i}", *line, at, "postgres_table:grocery_transactions", at.date())
            for i, line in enumerate(EDGE_LINES, 1)]
    raw = spark.createDataFrame(rows, RAW_DDL).select(*RAW_COLUMNS)
    return stage(raw).cache()


def test_staging_keeps_every_row_typed(spark, staged):
    assert staged.count() == 9
    types = dict(staged.dtypes)
    assert types["customer_id"] == "string" and types["quantity"] == "bigint"
    assert types["unit_price"] == "decimal(38,9)" and types["transaction_date"] == "timestamp"


def test_customers_take_latest_points(staged):
    got = {r.customer_id: r.loyalty_points for r in dims.dim_customers(staged).collect()}
    assert got == {"2824": 450, "1001": 20, "1002": 30, "1003": 50, "1004": 70, None: 40}


def test_stores_are_title_cased_and_distinct(staged):
    got = sorted(r.store_name for r in dims.dim_stores(staged).collect())
    assert got == ["Corner-Shop East", "Harbor Grocer", "North Market"]


def test_products_mean_price_rounds_half_away(staged):
    got = {(r.product_name, r.aisle): r.avg_unit_price for r in dims.dim_products(staged).collect()}
    assert got == {
        ("Onions", "Produce"): Decimal("1.01"),
        ("Onions", "Canned Goods"): Decimal("3.00"),
        ("Onions", None): Decimal("5.00"),
        ("Milk", "Dairy"): Decimal("3.00"),
    }


def test_fact_keeps_accepted_lines_only(staged):
    points = sorted(r.loyalty_points for r in fct.fact_rows(staged).collect())
    assert points == [10, 60, 377, 450]
    reasons = {r.loyalty_points: r.reason for r in fct.rejected(staged).collect()}
    assert reasons == {20: "negative_amount", 30: "null_store", 40: "null_customer",
                       50: "null_product_or_aisle", 70: "null_product_or_aisle"}


def test_derived_keys_equal_lookup_joins(staged):
    derived = fct.fact_rows(staged)
    joined = fct.resolve_by_lookup(fct.accepted(staged), dims.dim_customers(staged),
                                   dims.dim_stores(staged), dims.dim_products(staged))
    assert derived.exceptAll(joined).count() == 0 and joined.exceptAll(derived).count() == 0


def test_mart_rows_and_order(staged):
    mart = mart_sales_summary(fct.fact_rows(staged), dims.dim_stores(staged), dims.dim_products(staged))
    got = [tuple(r) for r in mart.collect()]
    D = Decimal
    assert got == [
        ("North Market", "Onions", "Canned Goods", dt.date(2025, 1, 3), 1, 1, D("2.00"), D("2.00"),
         D("0.00"), D("0.00"), 10),
        ("Corner-Shop East", "Onions", "Produce", dt.date(2025, 1, 2), 2, 3, D("3.01"), D("1.00"),
         D("2.01"), D("1.01"), 827),
        ("North Market", "Milk", "Dairy", None, 1, 2, D("6.00"), D("0.00"), D("6.00"), D("6.00"), 60),
    ]


def test_declared_checks(spark, staged, tiny):
    models = {
        "stg_grocery_transactions": staged,
        "dim_customers": dims.dim_customers(staged),
        "dim_stores": dims.dim_stores(staged),
        "dim_products": dims.dim_products(staged),
        "fact_grocery_transactions": fct.fact_rows(staged),
    }
    checks = declarations_from(read_table(spark, tiny, CHECK_DECLARATIONS))
    report = run_checks(spark, checks, models)
    failing = sorted((r.model, r.column_name) for r in report.where("status = 'fail'").collect())
    assert failing == [("dim_customers", "customer_id"), ("dim_products", "aisle"),
                       ("fact_grocery_transactions", "transaction_date"),
                       ("stg_grocery_transactions", "customer_id")]
    assert report.where("status = 'error'").count() == 1
    assert report.where("status = 'pass'").count() == 17
    assert report.where(F.col("status") == "fail").agg(F.sum("failures")).first()[0] == 4
