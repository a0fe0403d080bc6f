"""Approximate reports: cheap enough to run over every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import MONEY, title_case
from larder.plans.models import staged
from larder.plans.reports import named_fact

# HyperLogLog++ relative standard deviation for distinct customers.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Share of lines that makes a heavy hitter, and the counters of the sketch.
HEAVY_SHARE = 0.01
SKETCH_COUNTERS = 10_000


def approx_distinct_customers_by_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers and exact lines per store and day."""
    f = named_fact(spark, tables_dir).where(F.col("day").isNotNull())
    return f.groupBy("store_name", "day").agg(
        F.approx_count_distinct("customer_key", DISTINCT_RSD).alias("customers_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_final_amount_quantiles_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile line value per store."""
    f = named_fact(spark, tables_dir)
    q = F.percentile_approx("final_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    s = f.groupBy("store_name").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return s.select(
        "store_name", "lines",
        *[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def heavy_hitters(names: DataFrame, column: str) -> DataFrame:
    """(column, lines_estimate) for the values that make up at least ``HEAVY_SHARE`` of those that are not null.

    Spark's frequent-items sketch never estimates below the true count, so no
    heavy value is missed.
    """
    top = F.expr(f"approx_top_k(`{column}`, {int(1.2 / HEAVY_SHARE)}, {SKETCH_COUNTERS})")
    found = names.where(F.col(column).isNotNull()).agg(F.count(column).alias("lines"), top.alias("top")).select("lines", F.explode("top").alias("top"))
    return found.where(F.col("top.count") >= HEAVY_SHARE * F.col("lines")).select(
        F.col("top.item").alias(column), F.col("top.count").alias("lines_estimate")
    )


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least one percent of the latest load day's lines, in one pass over these."""
    s = staged(spark, tables_dir)
    latest = s.agg(F.max("ingestion_date")).first()[0]
    names = s.where(F.col("ingestion_date") == F.lit(latest))
    return heavy_hitters(names.select(title_case("product_name").alias("product_name")), "product_name")
