"""Gold mart: daily sales KPIs by store, product and aisle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import exact_mean, round_cents, utc_day
from larder.operators.joins import lookup

MART_COLUMNS = [
    "store_name", "product_name", "product_aisle", "transaction_date",
    "total_transactions", "total_items_sold", "total_revenue", "total_discount",
    "net_revenue", "avg_basket_value", "total_loyalty_pts",
]


def mart_sales_summary(fact: DataFrame, dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Seven KPIs per (store, product, aisle, UTC day), newest day first."""
    groups = daily_groups(fact, dim_stores, dim_products)
    return groups.orderBy(F.desc_nulls_last("transaction_date"), F.desc_nulls_last("net_revenue"))


def daily_groups(fact: DataFrame, dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """The rows of the mart in no order, as they are stored.

    Facts are aggregated on their surrogate keys first and only the reduced
    groups meet the dimensions, so the joins see one row per group instead
    of one per line. A key names exactly one dimension row, so grouping by
    key and then by name gives the same groups as joining first.
    """
    groups = fact.groupBy(
        "store_key", "product_key", utc_day("transaction_date").alias("transaction_date")
    ).agg(
        F.count("transaction_key").alias("total_transactions"),
        F.sum("quantity").alias("total_items_sold"),
        F.sum("total_amount").alias("_revenue"),
        F.sum("discount_amount").alias("_discount"),
        F.sum("final_amount").alias("_net"),
        F.count("final_amount").alias("_n"),
        F.sum("loyalty_points").alias("total_loyalty_pts"),
    )
    stores = dim_stores.select("store_key", "store_name")
    products = dim_products.select(
        "product_key", "product_name", F.col("aisle").alias("product_aisle")
    )
    joined = lookup(lookup(groups, stores, "store_key"), products, "product_key")
    return joined.select(
        "store_name",
        "product_name",
        "product_aisle",
        "transaction_date",
        "total_transactions",
        "total_items_sold",
        round_cents("_revenue").alias("total_revenue"),
        round_cents("_discount").alias("total_discount"),
        round_cents("_net").alias("net_revenue"),
        round_cents(exact_mean("_net", "_n")).alias("avg_basket_value"),
        "total_loyalty_pts",
    )


MART_VIEW_SQL = """
WITH g AS (
  SELECT store_key, product_key, to_date(transaction_date) AS transaction_date,
         count(transaction_key) AS total_transactions,
         sum(quantity) AS total_items_sold,
         sum(total_amount) AS revenue,
         sum(discount_amount) AS discount,
         sum(final_amount) AS net,
         count(final_amount) AS n,
         sum(loyalty_points) AS total_loyalty_pts
  FROM {fact}
  GROUP BY store_key, product_key, to_date(transaction_date)
)
SELECT s.store_name, p.product_name, p.aisle AS product_aisle, g.transaction_date,
       g.total_transactions, g.total_items_sold,
       cast(round(g.revenue, 2) AS decimal(38,2)) AS total_revenue,
       cast(round(g.discount, 2) AS decimal(38,2)) AS total_discount,
       cast(round(g.net, 2) AS decimal(38,2)) AS net_revenue,
       cast(round(CASE WHEN g.n > 0 THEN cast(g.net AS decimal(38,18))
                       / cast(g.n AS decimal(20,0)) END, 2) AS decimal(38,2)) AS avg_basket_value,
       g.total_loyalty_pts
FROM g
JOIN {stores} s ON g.store_key = s.store_key
JOIN {products} p ON g.product_key = p.product_key
ORDER BY transaction_date DESC NULLS LAST, net_revenue DESC NULLS LAST
"""
