"""Silver dimensions built from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import exact_mean, round_cents, surrogate_key, title_case
from larder.operators.latest import greatest_first, pick_greatest


def latest_points(staged: DataFrame) -> DataFrame:
    """Per customer_id (NULL included): the loyalty points of its latest line.

    Latest is the greatest transaction_date with NULL lowest; ties go to the
    greatest loyalty_points, NULL lowest.
    """
    return pick_greatest(
        staged.select("customer_id", "transaction_date", "loyalty_points"),
        ["customer_id"],
        greatest_first("transaction_date", "loyalty_points"),
        keep=["loyalty_points"],
    )


def dim_customers(staged: DataFrame) -> DataFrame:
    """One row per distinct customer_id, including one for NULL."""
    latest = latest_points(staged)
    return latest.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "loyalty_points",
    )


def dim_stores(staged: DataFrame) -> DataFrame:
    """Distinct title-cased, non-NULL store names with their key.

    Raw spellings are deduplicated first so title casing runs once per
    spelling, not once per line.
    """
    spellings = staged.where(F.col("store_name").isNotNull()).select("store_name").distinct()
    names = spellings.select(title_case("store_name").alias("store_name")).distinct()
    return names.select(surrogate_key("store_name").alias("store_key"), "store_name")


def dim_products(staged: DataFrame) -> DataFrame:
    """Title-cased (product, aisle) pairs with their mean unit price.

    Sums and counts are first taken per raw spelling pair, so the title
    casing runs on the reduced rows; the mean is rounded once at the end.
    """
    per_spelling = (
        staged.where(F.col("product_name").isNotNull())
        .groupBy("product_name", "aisle")
        .agg(F.sum("unit_price").alias("s"), F.count("unit_price").alias("n"))
    )
    titled = per_spelling.select(
        title_case("product_name").alias("product_name"),
        title_case("aisle").alias("aisle"),
        "s",
        "n",
    )
    pairs = titled.groupBy("product_name", "aisle").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n")
    )
    return pairs.select(
        surrogate_key("product_name", "aisle").alias("product_key"),
        "product_name",
        "aisle",
        round_cents(exact_mean("s", "n")).alias("avg_unit_price"),
    )


# -- dimensions from per-load-day summaries ---------------------------------
#
# Each dimension is an aggregate that can be taken per load day and then
# combined: the latest row per customer (a maximum), the distinct store
# spellings (a union), and price sums and counts per product spelling.
# Keeping one summary per load day lets a daily run summarise only the days
# it staged and re-combine the small summaries, instead of rescanning every
# staged row; a re-staged day replaces its own summary, so nothing is
# counted twice.

_RANK = ["transaction_date", "loyalty_points"]


def day_summaries(staged: DataFrame) -> dict[str, DataFrame]:
    """Per load day: customer latest rows, store spellings, product sums."""
    customers = pick_greatest(
        staged.select("ingestion_date", "customer_id", *_RANK),
        ["ingestion_date", "customer_id"],
        greatest_first(*_RANK),
        keep=_RANK,
    )
    stores = staged.where(F.col("store_name").isNotNull()).select(
        "ingestion_date", "store_name").distinct()
    products = (
        staged.where(F.col("product_name").isNotNull())
        .groupBy("ingestion_date", "product_name", "aisle")
        .agg(F.sum("unit_price").alias("s"), F.count("unit_price").alias("n"))
    )
    return {"customers": customers, "stores": stores, "products": products}


def dimensions_from_summaries(summaries: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three dimensions re-combined from per-day summaries."""
    latest = pick_greatest(summaries["customers"], ["customer_id"], greatest_first(*_RANK),
                           keep=["loyalty_points"])
    customers = latest.select(surrogate_key("customer_id").alias("customer_key"), "customer_id",
                              "loyalty_points")
    spellings = summaries["stores"].select("store_name").distinct()
    named = spellings.select(title_case("store_name").alias("store_name"))
    stores = named.distinct().select(surrogate_key("store_name").alias("store_key"), "store_name")
    sums = summaries["products"].groupBy("product_name", "aisle").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"))
    titled = sums.select(title_case("product_name").alias("product_name"),
                         title_case("aisle").alias("aisle"), "s", "n")
    pairs = titled.groupBy("product_name", "aisle").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    products = pairs.select(
        surrogate_key("product_name", "aisle").alias("product_key"), "product_name", "aisle",
        round_cents(exact_mean("s", "n")).alias("avg_unit_price"),
    )
    return {"dim_customers": customers, "dim_stores": stores, "dim_products": products}
