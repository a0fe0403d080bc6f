"""Bronze staging: the raw append log with every business column typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import money, nearest_long, try_utc_instant, utc_instant

BUSINESS_COLUMNS = [
    "transaction_id", "customer_id", "store_name", "transaction_date", "aisle",
    "product_name", "quantity", "unit_price", "total_amount", "discount_amount",
    "final_amount", "loyalty_points",
]
LOAD_COLUMNS = ["_ingested_at", "_source_file", "ingestion_date"]
RAW_COLUMNS = BUSINESS_COLUMNS + LOAD_COLUMNS
AMOUNTS = ["unit_price", "total_amount", "discount_amount", "final_amount"]

STAGED_COLUMNS = [
    "customer_id", "store_name", "transaction_date", "aisle", "product_name",
    "quantity", "unit_price", "total_amount", "discount_amount", "final_amount",
    "loyalty_points", "_ingested_at", "ingestion_date",
]


def staged_columns(raw: DataFrame, instant=utc_instant) -> list:
    return [
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("store_name").cast("string").alias("store_name"),
        instant(F.col("transaction_date")).alias("transaction_date"),
        F.col("aisle").cast("string").alias("aisle"),
        F.col("product_name").cast("string").alias("product_name"),
        nearest_long("quantity").alias("quantity"),
        *[money(c).alias(c) for c in AMOUNTS],
        F.col("loyalty_points").cast("long").alias("loyalty_points"),
        F.col("_ingested_at").cast("timestamp").alias("_ingested_at"),
        F.col("ingestion_date").cast("date").alias("ingestion_date"),
    ]


def stage(raw: DataFrame) -> DataFrame:
    """Type every raw row: one staged row per raw row, nothing filtered.

    The line id and the source label are not carried; a malformed sale time
    or a NaN amount fails the query rather than turning into NULL.
    """
    return raw.select(*staged_columns(raw))


def stage_tolerant(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage, setting aside rows that cannot be typed instead of failing.

    Returns (staged, quarantined); quarantined rows keep the raw columns and
    gain ``reason``: 'unreadable_transaction_date' or 'nan_amount'.
    """
    bad_date = F.col("transaction_date").isNotNull() & try_utc_instant("transaction_date").isNull()
    nan = F.lit(False)
    for c in ["quantity", *AMOUNTS]:
        nan = nan | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    reason = F.when(bad_date, "unreadable_transaction_date").when(nan, "nan_amount")
    tagged = raw.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return stage(good), bad
