"""Jobs that run the stateful pipeline over the load history of raw.

Each job starts an empty warehouse in a run folder of its own, replays the
loads found in the raw table (one refresh per load day, at 03:00 UTC) and
reports on the state the refreshes leave behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans import dimensions as dims
from larder.plans import models
from larder.plans import sql_parts as _q
from larder.plans.refresh import (
    MART, GroceryWarehouse, RefreshStopped, load_days, open_refresh_warehouse, replay,
)
from larder.plans.staging import stage
from larder.sources.tables import GROCERY_TRANSACTIONS, RAW_GROCERY_TRANSACTIONS, read_table
from larder.storage import GOLD, Warehouse

# The scheduled run that follows the existing loads.
NEXT_RUN_AT = "2025-04-01 02:00:00"
# The instant at which history is looked up.
AS_OF = "2025-03-31 00:00:00"


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, RAW_GROCERY_TRANSACTIONS)


def fact_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after one keyed merge per load day."""
    gw = open_refresh_warehouse(spark, "merge")
    replay(gw, _raw(spark, tables_dir), steps=("ingest", "staging", "fact"))
    return gw.fact()


def stg_incremental_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging built one load day at a time, touching only new partitions."""
    gw = open_refresh_warehouse(spark, "stginc")
    replay(gw, _raw(spark, tables_dir), steps=("ingest", "staging"))
    return gw.staged()


def history_after_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    gw = open_refresh_warehouse(spark, "scd")
    replay(gw, _raw(spark, tables_dir), steps=("ingest", "staging", "dimensions", "history"))
    return gw.history()


def scd_customers_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 loyalty history over the daily refreshes of dim_customers."""
    return history_after_replay(spark, tables_dir)


def points_as_of(history: DataFrame, instant: str) -> DataFrame:
    """Each customer's version whose half-open interval holds ``instant``."""
    t = F.lit(instant).cast("timestamp")
    return history.where(
        (F.col("dbt_valid_from") <= t) & (F.col("dbt_valid_to").isNull() | (t < F.col("dbt_valid_to")))
    ).select("customer_id", "loyalty_points", F.col("dbt_valid_from").alias("valid_from"))


def customer_points_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty points per customer as the history recorded them at an instant."""
    return points_as_of(history_after_replay(spark, tables_dir), AS_OF)


def change_log(history: DataFrame) -> DataFrame:
    """One row per version that follows an earlier version of its customer."""
    v = history.select("customer_id", "loyalty_points", "dbt_valid_from", "dbt_valid_to")
    ends = v.where(F.col("dbt_valid_to").isNotNull()).select(
        F.col("customer_id").alias("_cid"),
        F.col("dbt_valid_to").alias("_end"),
        F.col("loyalty_points").alias("old_points"),
    )
    first = v.groupBy("customer_id").agg(F.min("dbt_valid_from").alias("_first"))
    later = v.join(first, "customer_id").where(F.col("dbt_valid_from") > F.col("_first"))
    j = later.join(
        ends, (later["customer_id"] == ends["_cid"]) & (later["dbt_valid_from"] == ends["_end"]), "left"
    )
    return j.select(
        "customer_id",
        F.col("dbt_valid_from").alias("changed_at"),
        "old_points",
        F.col("loyalty_points").alias("new_points"),
        F.col("_end").isNull().alias("was_deleted"),
    )


def scd_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable log of loyalty point changes from the type 2 history."""
    return change_log(history_after_replay(spark, tables_dir))


def scd_hard_delete_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History where each load's own customers are the source of its run."""
    raw = _raw(spark, tables_dir)
    gw = open_refresh_warehouse(spark, "scdload")
    loads = (
        raw.select(
            "ingestion_date", "_ingested_at",
            F.date_format("_ingested_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("_at"),
        )
        .distinct()
        .orderBy("_ingested_at")
        .collect()
    )
    for load in loads:
        rows = raw.where(
            (F.col("ingestion_date") == F.lit(load[0])) & (F.col("_ingested_at") == F.lit(load[2]).cast("timestamp"))
        )
        gw.snapshot(load[2], source=dims.latest_points(stage(rows)))
    return gw.history()


def _sizes(gw: GroceryWarehouse) -> dict:
    history = gw.history()
    h = history.agg(F.count(F.lit(1)), F.count_if(F.col("dbt_valid_to").isNull())).first() if history is not None else (0, 0)
    return {
        "raw_rows": gw.raw().count(),
        "fact_rows": gw.fact().count() if gw.fact() is not None else 0,
        "history_rows": int(h[0]),
        "open_history_rows": int(h[1]),
        "mart_rows": gw.mart().count() if gw.wh.exists(GOLD, MART) else 0,
    }


SIZE_FIELDS = ["raw_rows", "fact_rows", "history_rows", "open_history_rows", "mart_rows"]


def daily_refresh_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse's size after each daily refresh of the load history."""
    gw = open_refresh_warehouse(spark, "replay")
    out = []
    replay(gw, _raw(spark, tables_dir), after_run=lambda d: out.append((d, _sizes(gw))))
    schema = T.StructType(
        [T.StructField("run_day", T.DateType())] + [T.StructField(f, T.LongType()) for f in SIZE_FIELDS]
    )
    return spark.createDataFrame([(d, *[s[f] for f in SIZE_FIELDS]) for d, s in out], schema)


def _after_existing_loads(spark, tables_dir, label) -> GroceryWarehouse:
    gw = open_refresh_warehouse(spark, label)
    replay(gw, _raw(spark, tables_dir))
    return gw


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run after the existing loads; returns the published mart."""
    gw = _after_existing_loads(spark, tables_dir, "daily")
    gw.run(NEXT_RUN_AT, extract=read_table(spark, tables_dir, GROCERY_TRANSACTIONS))
    return gw.mart()


def refresh_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped before its history step, restarted; sizes afterwards."""
    gw = _after_existing_loads(spark, tables_dir, "restart")
    extract = read_table(spark, tables_dir, GROCERY_TRANSACTIONS)
    try:
        gw.run(NEXT_RUN_AT, extract=extract, stop_before="history")
    except RefreshStopped:
        pass
    gw.run(NEXT_RUN_AT, extract=extract)
    s = _sizes(gw)
    schema = T.StructType([T.StructField(f, T.LongType()) for f in SIZE_FIELDS])
    return spark.createDataFrame([tuple(s[f] for f in SIZE_FIELDS)], schema)


def layer_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object a full replay leaves in the catalog, with its row count."""
    gw = _after_existing_loads(spark, tables_dir, "catalog")
    rows = []
    for layer, table, kind in gw.wh.objects():
        if kind is None:
            continue
        df = gw.wh.read(layer, table)
        rows.append((layer, table, kind, df.count()))
    schema = "namespace string, table_name string, kind string, rows long"
    return spark.createDataFrame(rows, schema)


LAST_DAY_BEFORE_RESTART = dt.date(2025, 3, 30)


def _object_rows(gw: GroceryWarehouse) -> dict:
    return {(layer, table): (kind, gw.wh.read(layer, table).count())
            for layer, table, kind in gw.wh.objects() if kind is not None}


def reopen_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every table as a new start recovers them from the warehouse folder, and after its runs.

    After the first runs the catalog forgets the warehouse, as it does when it
    ends with its driver; the later runs know only the folder.
    """
    raw = _raw(spark, tables_dir)
    days = load_days(raw)
    gw = open_refresh_warehouse(spark, "reopen")
    replay(gw, raw, days=[d for d in days if d <= LAST_DAY_BEFORE_RESTART], after_run=lambda d: gw.wh.save_catalog())
    gw.wh.forget()
    again = GroceryWarehouse(Warehouse(spark, gw.wh.root, gw.wh.prefix))
    again.wh.reopen()
    found = _object_rows(again)
    replay(again, raw, days=[d for d in days if d > LAST_DAY_BEFORE_RESTART])
    rows = [(*name, kind, found.get(name, (kind, 0))[1], n) for name, (kind, n) in _object_rows(again).items()]
    return spark.createDataFrame(rows, "namespace string, table_name string, kind string, rows_found long, rows long")


def mart_view_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart view, created after the first run, read after the last one."""
    gw = open_refresh_warehouse(spark, "fresh")
    state = {"first": True}

    def publish_once(_day):
        if state["first"]:
            gw.publish_mart()
            state["first"] = False

    replay(gw, _raw(spark, tables_dir), steps=("ingest", "staging", "dimensions", "fact"),
           after_run=publish_once)
    return gw.mart()



# Reference SQL (DuckDB) stating what each job leaves; tests compare.
_RUNS = """runs AS (
  SELECT d, CAST(d AS TIMESTAMP) + INTERVAL 3 HOUR AS t,
         row_number() OVER (ORDER BY d) AS k FROM (
    SELECT DISTINCT ingestion_date AS d FROM raw_grocery_transactions))"""

# The customer dimension (NULL id left out) as each daily run sees it.
_RUN_SOURCES = """run_sources AS (
  SELECT k, t, customer_id, loyalty_points FROM (
    SELECT r.k, r.t, s.customer_id, s.loyalty_points, row_number() OVER (
      PARTITION BY r.k, s.customer_id
      ORDER BY s.transaction_date DESC NULLS LAST, s.loyalty_points DESC NULLS LAST) AS rn
    FROM runs r JOIN staged s ON s.ingestion_date <= r.d
    WHERE s.customer_id IS NOT NULL) WHERE rn = 1)"""


def _versions_sql(runs_cte: str, sources_cte: str) -> str:
    """Type 2 versions from per-run sources: a version opens when a key is
    present and was absent, or held another value, in the run before."""
    return f"""{runs_cte},
{sources_cte},
marked AS (
  SELECT s.*, CASE WHEN p.customer_id IS NULL THEN 1
                   WHEN p.loyalty_points IS DISTINCT FROM s.loyalty_points THEN 1 ELSE 0 END AS opens
  FROM run_sources s LEFT JOIN run_sources p ON p.customer_id = s.customer_id AND p.k = s.k - 1),
grouped AS (
  SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY k) AS g FROM marked),
spans AS (
  SELECT customer_id, g, any_value(loyalty_points) AS loyalty_points, min(k) AS first_k,
         max(k) AS last_k, min(t) AS valid_from
  FROM grouped GROUP BY customer_id, g)
SELECT sp.customer_id, sp.loyalty_points,
       md5(sp.customer_id || '|' || {_q.instant_text_sql('sp.valid_from')}) AS dbt_scd_id,
       sp.valid_from AS dbt_updated_at, sp.valid_from AS dbt_valid_from, nr.t AS dbt_valid_to
FROM spans sp LEFT JOIN runs nr ON nr.k = sp.last_k + 1
"""


SCD_CUSTOMERS_SNAPSHOT_SQL = _q.with_ctes(_q.STAGED) + ", " + _versions_sql(_RUNS, _RUN_SOURCES)

CUSTOMER_POINTS_AS_OF_SQL = f"""
SELECT customer_id, loyalty_points, dbt_valid_from AS valid_from FROM ({SCD_CUSTOMERS_SNAPSHOT_SQL})
WHERE dbt_valid_from <= TIMESTAMP '{AS_OF}'
  AND (dbt_valid_to IS NULL OR TIMESTAMP '{AS_OF}' < dbt_valid_to)
"""

SCD_CHANGE_LOG_SQL = f"""
WITH h AS ({SCD_CUSTOMERS_SNAPSHOT_SQL})
SELECT v.customer_id, v.dbt_valid_from AS changed_at, o.loyalty_points AS old_points,
       v.loyalty_points AS new_points, o.customer_id IS NULL AS was_deleted
FROM h v LEFT JOIN h o ON o.customer_id = v.customer_id AND o.dbt_valid_to = v.dbt_valid_from
WHERE v.dbt_valid_from > (SELECT min(dbt_valid_from) FROM h f WHERE f.customer_id = v.customer_id)
"""

_LOAD_RUNS = """runs AS (
  SELECT ingestion_date, a, timezone('UTC', a) AS t, row_number() OVER (ORDER BY a) AS k FROM (
    SELECT DISTINCT ingestion_date, _ingested_at AS a FROM raw_grocery_transactions))"""

_LOAD_SOURCES = """run_sources AS (
  SELECT k, t, customer_id, loyalty_points FROM (
    SELECT r.k, r.t, s.customer_id, s.loyalty_points, row_number() OVER (
      PARTITION BY r.k, s.customer_id
      ORDER BY s.transaction_date DESC NULLS LAST, s.loyalty_points DESC NULLS LAST) AS rn
    FROM runs r JOIN staged s ON s.ingestion_date = r.ingestion_date
     AND s._ingested_at = timezone('UTC', r.a)
    WHERE s.customer_id IS NOT NULL) WHERE rn = 1)"""

SCD_HARD_DELETE_REPLAY_SQL = _q.with_ctes(_q.STAGED) + ", " + _versions_sql(_LOAD_RUNS, _LOAD_SOURCES)

FACT_INCREMENTAL_MERGE_SQL = (
    _q.with_ctes(*_q.MODEL_CTES, _q.CURRENT_FACT) + f"SELECT {_q.FACT_COLUMNS_SQL} FROM current_fact"
)

STG_INCREMENTAL_APPEND_SQL = _q.with_ctes(_q.STAGED) + "SELECT * FROM staged"

# The raw table after the scheduled run appends the source extract.
_RAW_AFTER_RUN = f"""raw_after_run AS (
  SELECT * FROM raw_grocery_transactions
  UNION ALL
  SELECT *, CAST('{NEXT_RUN_AT}+00' AS TIMESTAMPTZ), 'postgres_table:grocery_transactions',
         DATE '{NEXT_RUN_AT[:10]}'
  FROM grocery_transactions)"""

DAILY_REFRESH_SQL = (
    _q.with_ctes(_RAW_AFTER_RUN, _q.staged_cte("raw_after_run"), *_q.MODELS_AFTER_STAGING,
                 _q.CURRENT_FACT)
    + models.MART_FROM_CURRENT_FACT
)

# Sizes of the warehouse after each daily run of the replay.
_SIZES_PER_RUN = """
, staged_runs AS (SELECT r.k, r.d, s.* FROM runs r JOIN staged s ON s.ingestion_date <= r.d),
accepted_runs AS (SELECT * FROM staged_runs WHERE customer_id IS NOT NULL AND store_name IS NOT NULL
                  AND product_name IS NOT NULL AND aisle IS NOT NULL AND final_amount >= 0),
fact_runs AS (SELECT k, count(DISTINCT {key}) AS fact_rows FROM accepted_runs GROUP BY k),
mart_runs AS (SELECT k, count(DISTINCT ({store}, {product}, {aisle}, CAST(transaction_date AS DATE)))
                AS mart_rows FROM accepted_runs GROUP BY k),
history AS (WITH {history}),
history_runs AS (SELECT r.k, count(*) AS history_rows,
                        count(*) FILTER (WHERE h.dbt_valid_to IS NULL OR h.dbt_valid_to > r.t) AS open_history_rows
                 FROM runs r JOIN history h ON h.dbt_valid_from <= r.t GROUP BY r.k),
raw_runs AS (SELECT r.k, count(*) AS raw_rows FROM runs r JOIN {raw} w
             ON w.ingestion_date <= r.d GROUP BY r.k)
"""


def _replay_sizes_sql(raw: str = "raw_grocery_transactions", runs: str = _RUNS, before=()) -> str:
    history = _versions_sql(runs, _RUN_SOURCES)
    sizes = _SIZES_PER_RUN.format(
        key=_q.key_sql("customer_id", "store_name", _q.instant_text_sql("transaction_date"),
                       "product_name", "aisle"),
        store=_q.title_sql("store_name"), product=_q.title_sql("product_name"),
        aisle=_q.title_sql("aisle"), history=history, raw=raw,
    )
    return _q.with_ctes(*before, _q.staged_cte(raw), runs) + sizes


DAILY_REFRESH_REPLAY_SQL = _replay_sizes_sql() + """
SELECT r.d AS run_day, rr.raw_rows, coalesce(f.fact_rows, 0) AS fact_rows,
       coalesce(h.history_rows, 0) AS history_rows, coalesce(h.open_history_rows, 0) AS open_history_rows,
       coalesce(m.mart_rows, 0) AS mart_rows
FROM runs r JOIN raw_runs rr USING (k) LEFT JOIN fact_runs f USING (k)
LEFT JOIN history_runs h USING (k) LEFT JOIN mart_runs m USING (k)
"""

LAYER_CATALOG_SQL = _replay_sizes_sql() + """
, last AS (SELECT max(k) AS k FROM runs)
SELECT * FROM (VALUES ('bronze_transactions', 'raw_grocery_transactions', 'append')) t(namespace, table_name, kind),
     (SELECT raw_rows AS rows FROM raw_runs JOIN last USING (k))
UNION ALL SELECT 'bronze_transactions', 'stg_grocery_transactions', 'table', count(*) FROM staged
UNION ALL SELECT 'silver_transactions', 'dim_customers', 'table',
                 count(*) FROM (SELECT DISTINCT customer_id FROM staged)
UNION ALL SELECT 'silver_transactions', 'dim_stores', 'table', count(DISTINCT {store}) FROM staged
UNION ALL SELECT 'silver_transactions', 'dim_products', 'table',
                 count(*) FROM (SELECT DISTINCT {product}, {aisle} FROM staged WHERE product_name IS NOT NULL)
UNION ALL SELECT 'silver_transactions', 'fact_grocery_transactions', 'incremental', fact_rows
          FROM fact_runs JOIN last USING (k)
UNION ALL SELECT 'silver_transactions', 'scd_customers', 'snapshot', history_rows
          FROM history_runs JOIN last USING (k)
UNION ALL SELECT 'gold_transactions', 'mart_sales_summary', 'view', mart_rows FROM mart_runs JOIN last USING (k)
""".format(store=_q.title_sql("store_name"), product=_q.title_sql("product_name"),
           aisle=_q.title_sql("aisle"))

# The daily runs of the existing loads, then the scheduled run at NEXT_RUN_AT.
_RUNS_WITH_NEXT = f"""runs AS (
  SELECT d, t, row_number() OVER (ORDER BY t) AS k FROM (
    SELECT DISTINCT ingestion_date AS d, CAST(ingestion_date AS TIMESTAMP) + INTERVAL 3 HOUR AS t
    FROM raw_grocery_transactions
    UNION ALL SELECT DATE '{NEXT_RUN_AT[:10]}', TIMESTAMP '{NEXT_RUN_AT}'))"""

REFRESH_RESTART_AFTER_STOP_SQL = _replay_sizes_sql(
    raw="raw_after_run", runs=_RUNS_WITH_NEXT, before=(_RAW_AFTER_RUN,)
) + """
, last AS (SELECT max(k) AS k FROM runs)
SELECT rr.raw_rows, f.fact_rows, h.history_rows, h.open_history_rows, m.mart_rows
FROM last JOIN raw_runs rr USING (k) JOIN fact_runs f USING (k) JOIN history_runs h USING (k)
JOIN mart_runs m USING (k)
"""
