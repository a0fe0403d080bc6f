"""The declared data tests of the warehouse models, run as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.quality import (
    declarations_from, relationship_violations, run_checks, unique_violations,
)
from larder.plans import dimensions as dims
from larder.plans import fact as fct
from larder.plans import sql_parts as _q
from larder.plans.models import run_warehouse, staged, write_fact, write_staging
from larder.plans.staging import STAGED_COLUMNS
from larder.sources.tables import CHECK_DECLARATIONS, read_table
from larder.storage import BRONZE, SILVER


def models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The models the declarations name, built and stored once, read back.

    Checks read stored tables, as they would after a refresh, so each model
    is computed once however many checks it has.
    """
    wh = run_warehouse(spark, "checks")
    write_staging(wh, staged(spark, tables_dir))
    s = wh.read(BRONZE, "stg_grocery_transactions")
    for name, build in (("dim_customers", dims.dim_customers), ("dim_stores", dims.dim_stores),
                        ("dim_products", dims.dim_products)):
        wh.replace(SILVER, name, build(s))
    titles = fct.lookup_titles(s, wh.scratch("titles"))
    write_fact(wh, fct.current_fact(s, titles=titles))
    out = {
        "stg_grocery_transactions": wh.read(BRONZE, "stg_grocery_transactions").select(
            *STAGED_COLUMNS),
        "fact_grocery_transactions": wh.read(SILVER, "fact_grocery_transactions").select(
            *fct.FACT_COLUMNS),
    }
    for name in ("dim_customers", "dim_stores", "dim_products"):
        out[name] = wh.read(SILVER, name)
    return out


def _declarations(spark, tables_dir):
    return declarations_from(read_table(spark, tables_dir, CHECK_DECLARATIONS))


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report row per declared test; failing tests never stop the run."""
    built = models(spark, tables_dir)
    report = run_checks(spark, _declarations(spark, tables_dir), built)
    wh = run_warehouse(spark, "checkreport")
    wh.replace(SILVER, "check_results", report, kind="table")
    return wh.read(SILVER, "check_results")


def check_unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value breaking a declared uniqueness test, with its count."""
    m = models(spark, tables_dir)
    parts = []
    for c in _declarations(spark, tables_dir):
        if c.test != "unique" or c.model not in m or c.column_name not in m[c.model].columns:
            continue
        v = unique_violations(m[c.model], c.column_name)
        parts.append(v.select(F.lit(c.check_no).cast("long").alias("check_no"),
                              F.col(c.column_name).cast("string").alias("value"), "occurrences"))
    return _union(spark, parts, "check_no long, value string, occurrences long")


def check_relationship_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child key values that point to no parent row, per declared relationship."""
    m = models(spark, tables_dir)
    parts = []
    for c in _declarations(spark, tables_dir):
        if c.test != "relationships" or c.model not in m or c.to_model not in m:
            continue
        if c.column_name not in m[c.model].columns or c.to_field not in m[c.to_model].columns:
            continue
        orphans = relationship_violations(m[c.model], c.column_name, m[c.to_model], c.to_field)
        parts.append(orphans.groupBy(F.col(c.column_name).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(c.check_no).cast("long").alias("check_no"), "value", "rows"))
    return _union(spark, parts, "check_no long, value string, rows long")


def _union(spark, parts, schema):
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the violation listings; tests compare. The
# declared unique and relationship tests are those of the check table.
_MODELS = _q.with_ctes(*_q.MODEL_CTES, _q.CURRENT_FACT)

CHECK_UNIQUE_VIOLATIONS_SQL = _MODELS + """
, decl AS (SELECT check_no, model, column_name FROM check_declarations WHERE test = 'unique'),
vals AS (
  SELECT 'dim_customers' AS model, 'customer_key' AS col, customer_key AS value FROM dim_customers
  UNION ALL SELECT 'dim_customers', 'customer_id', customer_id FROM dim_customers
  UNION ALL SELECT 'dim_products', 'product_key', product_key FROM dim_products
  UNION ALL SELECT 'dim_stores', 'store_key', store_key FROM dim_stores
  UNION ALL SELECT 'fact_grocery_transactions', 'transaction_key', transaction_key FROM current_fact)
SELECT d.check_no, v.value, count(*) AS occurrences
FROM decl d JOIN vals v ON v.model = d.model AND v.col = d.column_name
WHERE v.value IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_RELATIONSHIP_ORPHANS_SQL = _MODELS + """
, decl AS (SELECT check_no, column_name, to_model FROM check_declarations
           WHERE test = 'relationships' AND model = 'fact_grocery_transactions'),
child AS (
  SELECT 'customer_key' AS col, customer_key AS value FROM current_fact
  UNION ALL SELECT 'store_key', store_key FROM current_fact
  UNION ALL SELECT 'product_key', product_key FROM current_fact),
parent AS (
  SELECT 'dim_customers' AS model, customer_key AS value FROM dim_customers
  UNION ALL SELECT 'dim_stores', store_key FROM dim_stores
  UNION ALL SELECT 'dim_products', product_key FROM dim_products)
SELECT d.check_no, c.value, count(*) AS rows
FROM decl d JOIN child c ON c.col = d.column_name
WHERE c.value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM parent p WHERE p.model = d.to_model AND p.value = c.value)
GROUP BY 1, 2
"""

# Child and parent columns of the same name across the fact and the dimensions.
_RELATIONSHIP_CANDIDATES = {
    ("fact_grocery_transactions", k, dim, k)
    for k, dim in (("customer_key", "dim_customers"), ("store_key", "dim_stores"),
                   ("product_key", "dim_products"))
}


# Every model column the checks could name, in the warehouse's own terms.
_MODEL_COLUMNS = {
    "stg_grocery_transactions": ("staged", STAGED_COLUMNS),
    "dim_customers": ("dim_customers", ["customer_key", "customer_id", "loyalty_points"]),
    "dim_stores": ("dim_stores", ["store_key", "store_name"]),
    "dim_products": ("dim_products", ["product_key", "product_name", "aisle", "avg_unit_price"]),
    "fact_grocery_transactions": ("current_fact", fct.FACT_COLUMNS),
}


def _check_suite_sql() -> str:
    counts = []
    for model, (cte, cols) in _MODEL_COLUMNS.items():
        for c in cols:
            counts.append(f"SELECT '{model}' AS model, '{c}' AS column_name, 'not_null' AS test, "
                          f"NULL AS to_model, NULL AS to_field, count(*) FILTER (WHERE {c} IS NULL) AS failures "
                          f"FROM {cte}")
            counts.append(f"SELECT '{model}', '{c}', 'unique', NULL, NULL, count(*) FROM "
                          f"(SELECT {c} FROM {cte} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
            for parent, (pcte, pcols) in _MODEL_COLUMNS.items():
                for pc in pcols:
                    counts.append(
                        f"SELECT '{model}', '{c}', 'relationships', '{parent}', '{pc}', count(*) FROM {cte} ch "
                        f"WHERE ch.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pcte} p WHERE p.{pc} = ch.{c})"
                    ) if (model, c, parent, pc) in _RELATIONSHIP_CANDIDATES else None
    body = "\nUNION ALL ".join(x for x in counts if x)
    return _MODELS + f"""
, results AS ({body})
SELECT d.check_no, d.model, d.column_name, d.test, r.failures,
       CASE WHEN r.failures IS NULL THEN 'error' WHEN r.failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM check_declarations d LEFT JOIN results r
  ON r.model = d.model AND r.column_name = d.column_name AND r.test = d.test
 AND (d.test <> 'relationships' OR (r.to_model = d.to_model AND r.to_field = d.to_field))
"""


CHECK_SUITE_SQL = _check_suite_sql()
