"""Building blocks of the reference SQL (DuckDB dialect) kept beside each query.

The reference SQL restates what a query returns in plain SQL over the input
tables, registered as views under their own names; tests compare each
Spark query with it. These helpers spell out the shared definitions once.
"""

from __future__ import annotations

from larder.functions.keys import NULL_PART
from larder.functions.text import TOKEN_PATTERN


def title_sql(expr: str) -> str:
    """Title case: capitalise every token's first character, lower the rest.

    DuckDB upper-cases the sharp s to a capital sharp s, which the simple
    case mapping does not do, so it is kept as it is.
    """
    return (
        f"CASE WHEN ({expr}) IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({expr}, '{TOKEN_PATTERN}'), "
        "lambda t: CASE WHEN t[1] = 'ß' THEN t[1] ELSE upper(t[1]) END || lower(t[2:])), '') END"
    )


def key_sql(*parts: str) -> str:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL as a marker."""
    texts = ", ".join(f"coalesce(CAST({p} AS VARCHAR), '{NULL_PART}')" for p in parts)
    return f"md5(concat_ws('-', {texts}))"


def instant_text_sql(ts: str) -> str:
    """'YYYY-MM-DD HH:MM:SS[.fff|.ffffff]+00' for a UTC timestamp."""
    us = f"(epoch_us({ts}) % 1000000)"
    return (
        f"CASE WHEN {ts} IS NULL THEN NULL ELSE strftime({ts}, '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN {us} = 0 THEN '' WHEN {us} % 1000 = 0 "
        f"THEN '.' || lpad(CAST({us} // 1000 AS VARCHAR), 3, '0') "
        f"ELSE '.' || lpad(CAST({us} AS VARCHAR), 6, '0') END || '+00' END"
    )


def cents_mean_sql(col: str) -> str:
    """Mean of a nine-place decimal column rounded half away to cents, exactly."""
    nanos = f"sum(CAST({col} * 1000000000 AS HUGEINT))"
    n = f"count({col})"
    cents = (
        f"sign({nanos}) * ((2 * abs({nanos}) + {n} * 10000000) // (2 * {n} * 10000000))"
    )
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END"


def money_sql(col: str) -> str:
    return f"CAST({col} AS DECIMAL(38,9))"


def cents_sql(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(38,2))"


def instant_sql(text: str) -> str:
    return f"CAST({text} AS TIMESTAMP)"


def staged_cte(source: str = "raw_grocery_transactions") -> str:
    """Staging over a raw table (or a CTE of the same columns)."""
    return f"""staged AS (
  SELECT CAST(customer_id AS VARCHAR) AS customer_id, store_name,
         {instant_sql('transaction_date')} AS transaction_date, aisle, product_name,
         CAST(round(quantity) AS BIGINT) AS quantity,
         {money_sql('unit_price')} AS unit_price, {money_sql('total_amount')} AS total_amount,
         {money_sql('discount_amount')} AS discount_amount, {money_sql('final_amount')} AS final_amount,
         loyalty_points, timezone('UTC', _ingested_at) AS _ingested_at, ingestion_date
  FROM {source}
)"""


STAGED = staged_cte()

DIM_CUSTOMERS = f"""dim_customers AS (
  SELECT {key_sql('customer_id')} AS customer_key, customer_id, loyalty_points FROM (
    SELECT customer_id, loyalty_points, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY transaction_date DESC NULLS LAST, loyalty_points DESC NULLS LAST) AS rn
    FROM staged) WHERE rn = 1
)"""

DIM_STORES = f"""dim_stores AS (
  SELECT {key_sql('store_name')} AS store_key, store_name FROM (
    SELECT DISTINCT {title_sql('store_name')} AS store_name FROM staged WHERE store_name IS NOT NULL)
)"""

DIM_PRODUCTS = f"""dim_products AS (
  SELECT {key_sql('product_name', 'aisle')} AS product_key, product_name, aisle,
         avg_unit_price FROM (
    SELECT {title_sql('product_name')} AS product_name, {title_sql('aisle')} AS aisle,
           {cents_mean_sql('unit_price')} AS avg_unit_price
    FROM staged WHERE product_name IS NOT NULL GROUP BY 1, 2)
)"""

FACT_COLUMNS_SQL = (
    "transaction_key, customer_key, store_key, product_key, transaction_date, quantity, "
    "unit_price, total_amount, discount_amount, final_amount, loyalty_points, ingestion_date"
)

# Every accepted staged line, keys resolved by joining the dimensions.
FACT_ROWS = f"""fact_rows AS (
  SELECT {key_sql('s.customer_id', 's.store_name', instant_text_sql('s.transaction_date'),
                   's.product_name', 's.aisle')} AS transaction_key,
         c.customer_key, st.store_key, p.product_key, s.transaction_date, s.quantity,
         s.unit_price, s.total_amount, s.discount_amount, s.final_amount, s.loyalty_points,
         s.ingestion_date
  FROM staged s
  JOIN dim_customers c ON s.customer_id = c.customer_id
  JOIN dim_stores st ON {title_sql('s.store_name')} = st.store_name
  JOIN dim_products p ON {title_sql('s.product_name')} = p.product_name
                     AND {title_sql('s.aisle')} = p.aisle
  WHERE s.final_amount >= 0
)"""

# One row per key: the greatest in candidate order.
CURRENT_FACT = f"""current_fact AS (
  SELECT {FACT_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_key ORDER BY
      ingestion_date DESC NULLS LAST, final_amount DESC NULLS LAST, total_amount DESC NULLS LAST,
      discount_amount DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST,
      loyalty_points DESC NULLS LAST) AS rn
    FROM fact_rows) WHERE rn = 1
)"""

NAMED_FACT = """named_fact AS (
  SELECT f.*, s.store_name, p.product_name, p.aisle, c.customer_id,
         CAST(f.transaction_date AS DATE) AS day
  FROM current_fact f
  JOIN dim_stores s ON f.store_key = s.store_key
  JOIN dim_products p ON f.product_key = p.product_key
  JOIN dim_customers c ON f.customer_key = c.customer_key
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


MODEL_CTES = (STAGED, DIM_CUSTOMERS, DIM_STORES, DIM_PRODUCTS, FACT_ROWS)
MODELS_AFTER_STAGING = (DIM_CUSTOMERS, DIM_STORES, DIM_PRODUCTS, FACT_ROWS)
CURRENT_CTES = MODEL_CTES + (CURRENT_FACT, NAMED_FACT)
