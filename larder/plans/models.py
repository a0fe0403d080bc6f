"""Jobs for the core models: staging, dimensions, fact and mart.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that the warehouse materialises write their
table under a run folder of their own and return it read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import title_case
from larder.plans import dimensions as dims
from larder.plans import fact as fct
from larder.plans import sql_parts as _q
from larder.plans.mart import MART_VIEW_SQL
from larder.plans.staging import STAGED_COLUMNS, stage
from larder.session import new_run_folder, prepare_session
from larder.sources.tables import RAW_GROCERY_TRANSACTIONS, read_table
from larder.storage import BRONZE, GOLD, SILVER, Warehouse


def run_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse of its own for one job run, in the shared folder."""
    prepare_session(spark)
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, new_run_folder(spark, label), prefix=f"{label}_{tag}_")


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(read_table(spark, tables_dir, RAW_GROCERY_TRANSACTIONS))


#: Up to so many load days are staged one after another, each with a scan of its own.
FEW_DAYS = 8


def write_staging(wh: Warehouse, rows: DataFrame) -> None:
    """Replace staging, partitioned by load day.

    Where all rows come from a few load days, they go straight to their day;
    more days are shuffled by day, so that none is scattered over many files.
    """
    days = [r[0] for r in rows.select("ingestion_date").distinct().limit(FEW_DAYS + 1).collect()]
    few = 0 < len(days) <= FEW_DAYS and None not in days
    wh.replace(BRONZE, "stg_grocery_transactions", rows, partition_col="ingestion_date",
               only=[d.isoformat() for d in days] if few else None)


def stg_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging of every raw row, written partitioned by load day."""
    wh = run_warehouse(spark, "stg")
    write_staging(wh, staged(spark, tables_dir))
    return wh.read(BRONZE, "stg_grocery_transactions").select(*STAGED_COLUMNS)


def title_case_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct store, aisle and product spelling with its title case."""
    raw = read_table(spark, tables_dir, RAW_GROCERY_TRANSACTIONS)
    kinds = [("store", "store_name"), ("aisle", "aisle"), ("product", "product_name")]
    spellings = raw.select(
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), F.col(c).alias("raw_value")) for k, c in kinds
        ])).alias("v")
    ).select("v.kind", "v.raw_value").where(F.col("raw_value").isNotNull()).distinct()
    return spellings.select("kind", "raw_value", title_case("raw_value").alias("title_value"))


def _replace_dimension(spark, tables_dir, table, build) -> DataFrame:
    wh = run_warehouse(spark, "dim")
    wh.replace(SILVER, table, build(staged(spark, tables_dir)))
    return wh.read(SILVER, table)


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest loyalty points per customer id, keyed by a surrogate key."""
    return _replace_dimension(spark, tables_dir, "dim_customers", dims.dim_customers)


def dim_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct title-cased store names with a surrogate key."""
    return _replace_dimension(spark, tables_dir, "dim_stores", dims.dim_stores)


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-cased product and aisle pairs with their mean unit price."""
    return _replace_dimension(spark, tables_dir, "dim_products", dims.dim_products)


def write_fact(wh: Warehouse, fact: DataFrame, table: str = "fact_grocery_transactions"):
    """Replace a fact table: daily partitions, clustered by store and product."""
    wh.replace(SILVER, table, fct.with_partition_day(fact), partition_col=fct.PARTITION_DAY,
               cluster_by=fct.CLUSTER_BY, kind="incremental", digests=fct.KEY_COLUMNS)


def fact_first_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First build of the fact from all staged rows, duplicates kept."""
    wh = run_warehouse(spark, "fact")
    s = staged(spark, tables_dir)
    write_fact(wh, fct.fact_rows(s, fct.lookup_titles(s, wh.scratch("titles"))))
    return wh.read(SILVER, "fact_grocery_transactions").select(*fct.FACT_COLUMNS)


def fact_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines the fact build drops, with the first reason, quarantined."""
    wh = run_warehouse(spark, "reject")
    wh.replace(SILVER, "fact_rejected_lines", fct.rejected(staged(spark, tables_dir)))
    return wh.read(SILVER, "fact_rejected_lines")


def fact_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys shared by several first-build rows, and how many versions."""
    s = staged(spark, tables_dir)
    rows = fct.fact_rows(s, fct.lookup_titles(s, new_run_folder(spark, "titles")))
    version = F.struct(
        "quantity", "unit_price", "total_amount", "discount_amount", "final_amount",
        "loyalty_points", "ingestion_date",
    )
    return (
        rows.groupBy("transaction_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(version).alias("distinct_versions"),
            F.count_distinct("ingestion_date").alias("loads"),
        )
        .where(F.col("rows") >= 2)
    )


TARGET_CUTOFF = "2025-03-30"


def high_water_mark(target: DataFrame | None):
    """The target's latest load date, or None for an absent or empty target."""
    if target is None:
        return None
    return target.agg(F.max("ingestion_date")).first()[0]


def incremental_batch(staged_rows: DataFrame, target: DataFrame | None) -> DataFrame:
    """Staged rows loaded strictly after the target's latest load date.

    An absent or empty target selects everything. The mark is one scalar,
    so the filter is a literal comparison that prunes load-day partitions.
    """
    mark = high_water_mark(target)
    if mark is None:
        return staged_rows
    return staged_rows.where(F.col("ingestion_date") > F.lit(mark))


def incremental_batch_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows an incremental run must process against a fact built up to a cutoff."""
    s = staged(spark, tables_dir)
    # Only the target's latest load date matters, which the keys do not change.
    target = fct.accepted(s.where(F.col("ingestion_date") <= F.lit(TARGET_CUTOFF).cast("date")))
    return incremental_batch(s, target).select(*STAGED_COLUMNS)


def fact_merge_duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing keys that one incremental batch holds several rows for."""
    s = staged(spark, tables_dir)
    titles = fct.lookup_titles(s, new_run_folder(spark, "titles"))
    target = fct.fact_rows(s.where(F.col("ingestion_date") <= F.lit(TARGET_CUTOFF).cast("date")), titles)
    batch = fct.fact_rows(incremental_batch(s, target), titles)
    version = F.struct(*[c for c in fct.FACT_COLUMNS if c != "transaction_key"])
    per_key = batch.groupBy("transaction_key").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_distinct(version).alias("distinct_versions"),
    ).where(F.col("batch_rows") >= 2)
    in_target = target.groupBy("transaction_key").agg(F.count(F.lit(1)).alias("target_rows"))
    return per_key.join(in_target, "transaction_key", "inner")


def publish_mart_view(wh: Warehouse) -> None:
    wh.create_view(
        GOLD,
        "mart_sales_summary",
        MART_VIEW_SQL.format(
            fact=wh.name(SILVER, "fact_grocery_transactions"),
            stores=wh.name(SILVER, "dim_stores"),
            products=wh.name(SILVER, "dim_products"),
        ),
    )


def mart_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart over the current fact, published as a view."""
    wh = run_warehouse(spark, "mart")
    s = staged(spark, tables_dir)
    write_fact(wh, fct.current_fact(s, titles=fct.lookup_titles(s, wh.scratch("titles"))))
    wh.replace(SILVER, "dim_stores", dims.dim_stores(s))
    wh.replace(SILVER, "dim_products", dims.dim_products(s))
    publish_mart_view(wh)
    return wh.read(GOLD, "mart_sales_summary")


__all__ = [
    "dim_customers", "dim_products", "dim_stores", "fact_first_build", "fact_key_collisions",
    "fact_merge_duplicate_conflicts", "fact_rejected_lines", "incremental_batch_selection",
    "mart_sales_summary", "stg_transactions", "title_case_names",
]


# Reference SQL (DuckDB) stating what each query returns; tests compare.

STG_TRANSACTIONS_SQL = _q.with_ctes(_q.STAGED) + "SELECT * FROM staged"

TITLE_CASE_NAMES_SQL = f"""
SELECT kind, raw_value, {_q.title_sql('raw_value')} AS title_value FROM (
  SELECT DISTINCT 'store' AS kind, store_name AS raw_value FROM raw_grocery_transactions
  WHERE store_name IS NOT NULL
  UNION SELECT DISTINCT 'aisle', aisle FROM raw_grocery_transactions WHERE aisle IS NOT NULL
  UNION SELECT DISTINCT 'product', product_name FROM raw_grocery_transactions
  WHERE product_name IS NOT NULL)
"""

DIM_CUSTOMERS_SQL = _q.with_ctes(_q.STAGED, _q.DIM_CUSTOMERS) + "SELECT * FROM dim_customers"
DIM_STORES_SQL = _q.with_ctes(_q.STAGED, _q.DIM_STORES) + "SELECT * FROM dim_stores"
DIM_PRODUCTS_SQL = _q.with_ctes(_q.STAGED, _q.DIM_PRODUCTS) + "SELECT * FROM dim_products"
FACT_FIRST_BUILD_SQL = _q.with_ctes(*_q.MODEL_CTES) + f"SELECT {_q.FACT_COLUMNS_SQL} FROM fact_rows"

FACT_REJECTED_LINES_SQL = _q.with_ctes(_q.STAGED) + """
SELECT * FROM (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'null_customer'
                 WHEN store_name IS NULL THEN 'null_store'
                 WHEN product_name IS NULL OR aisle IS NULL THEN 'null_product_or_aisle'
                 WHEN final_amount IS NULL OR final_amount < 0 THEN 'negative_amount' END AS reason
  FROM staged) WHERE reason IS NOT NULL
"""

FACT_KEY_COLLISIONS_SQL = _q.with_ctes(*_q.MODEL_CTES) + """
SELECT transaction_key, count(*) AS rows,
       count(DISTINCT (quantity, unit_price, total_amount, discount_amount, final_amount,
                       loyalty_points, ingestion_date)) AS distinct_versions,
       count(DISTINCT ingestion_date) AS loads
FROM fact_rows GROUP BY transaction_key HAVING count(*) >= 2
"""

INCREMENTAL_BATCH_SELECTION_SQL = _q.with_ctes(*_q.MODEL_CTES) + f"""
SELECT * FROM staged WHERE ingestion_date > coalesce(
  (SELECT max(ingestion_date) FROM fact_rows WHERE ingestion_date <= DATE '{TARGET_CUTOFF}'),
  DATE '0001-01-01')
"""

FACT_MERGE_DUPLICATE_CONFLICTS_SQL = _q.with_ctes(*_q.MODEL_CTES) + f"""
, target AS (SELECT * FROM fact_rows WHERE ingestion_date <= DATE '{TARGET_CUTOFF}'),
batch AS (SELECT * FROM fact_rows
          WHERE ingestion_date > (SELECT max(ingestion_date) FROM target))
SELECT b.transaction_key, b.batch_rows, b.distinct_versions, t.target_rows FROM (
  SELECT transaction_key, count(*) AS batch_rows,
         count(DISTINCT (customer_key, store_key, product_key, transaction_date, quantity,
                         unit_price, total_amount, discount_amount, final_amount, loyalty_points,
                         ingestion_date)) AS distinct_versions
  FROM batch GROUP BY transaction_key HAVING count(*) >= 2) b
JOIN (SELECT transaction_key, count(*) AS target_rows FROM target GROUP BY transaction_key) t
  USING (transaction_key)
"""

MART_FROM_CURRENT_FACT = """
SELECT s.store_name, p.product_name, p.aisle AS product_aisle,
       CAST(f.transaction_date AS DATE) AS transaction_date,
       count(f.transaction_key) AS total_transactions,
       CAST(sum(f.quantity) AS BIGINT) AS total_items_sold,
       {revenue} AS total_revenue, {discount} AS total_discount, {net} AS net_revenue,
       {mean} AS avg_basket_value,
       CAST(sum(f.loyalty_points) AS BIGINT) AS total_loyalty_pts
FROM current_fact f
JOIN dim_stores s ON f.store_key = s.store_key
JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2, 3, 4
ORDER BY transaction_date DESC NULLS LAST, net_revenue DESC NULLS LAST
""".format(
    revenue=_q.cents_sql("sum(f.total_amount)"),
    discount=_q.cents_sql("sum(f.discount_amount)"),
    net=_q.cents_sql("sum(f.final_amount)"),
    mean=_q.cents_mean_sql("f.final_amount"),
)

MART_SALES_SUMMARY_SQL = _q.with_ctes(*_q.MODEL_CTES, _q.CURRENT_FACT) + MART_FROM_CURRENT_FACT
