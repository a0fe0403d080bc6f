"""Jobs over a region's daily loads: kept fact versions, late loads and gaps in the loyalty history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans import dimensions as dims
from larder.plans import fact as fct
from larder.plans import sql_parts as _q
from larder.plans.models import run_warehouse
from larder.plans.refresh import GroceryWarehouse, load_days, open_refresh_warehouse, replay
from larder.plans.reports import MEASURES
from larder.plans.staging import BUSINESS_COLUMNS, RAW_COLUMNS, stage
from larder.sources.changes import SourceCopy
from larder.sources.tables import RAW_REGION_TRANSACTIONS, read_table

AS_OF_LOAD_DAY = dt.date(2025, 3, 27)
MISSED_LOAD_DAY = dt.date(2025, 3, 27)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_REGION_TRANSACTIONS)


def with_later_corrections(earlier: DataFrame, latest: DataFrame) -> DataFrame:
    """Fact rows with ``corrected_later``: whether ``latest`` holds other measures under their key.

    A newer load day alone is no correction.
    """
    now = latest.select(F.col("transaction_key").alias("_key"), F.struct(*MEASURES).alias("_now"))
    corrected = F.col("_key").isNotNull() & ~F.struct(*MEASURES).eqNullSafe(F.col("_now"))
    return earlier.join(now, F.col("transaction_key") == F.col("_key"), "left").select(
        *earlier.columns, corrected.alias("corrected_later"))


def fact_as_of_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged fact as it stood after a load day, marking rows that were corrected later."""
    gw = open_refresh_warehouse(spark, "asof")
    replay(gw, _raw(spark, tables_dir).select(*RAW_COLUMNS), steps=("ingest", "staging", "fact"))
    latest = gw.fact()
    if latest is None:  # nothing was ever loaded
        latest = fct.current_fact(stage(_raw(spark, tables_dir)))
    earlier = gw.fact_as_of(AS_OF_LOAD_DAY)
    return with_later_corrections(latest.limit(0) if earlier is None else earlier, latest)


def backfill(gw: GroceryWarehouse, load: DataFrame, load_day: dt.date) -> int:
    """Take a load that arrived late into raw, staging, dimensions and fact; returns the touched days."""
    gw.append_raw(load)
    gw.restage()
    gw.rebuild_dimensions()
    return gw.backfill_fact(load_day)


def backfill_missed_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after one load day was merged behind all newer ones."""
    raw = _raw(spark, tables_dir).select(*RAW_COLUMNS)
    gw = open_refresh_warehouse(spark, "backfill")
    days = load_days(raw)
    replay(gw, raw, steps=("ingest", "staging", "dimensions", "fact"), days=[d for d in days if d != MISSED_LOAD_DAY])
    if MISSED_LOAD_DAY in days:
        backfill(gw, raw.where(F.col("ingestion_date") == F.lit(MISSED_LOAD_DAY)), MISSED_LOAD_DAY)
    return gw.fact()


def history_gaps(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Gaps between the versions of a customer, with the loads that each one missed.

    ``loads`` has one row per load (``at``). Versions open and close at loads, so
    the loads in a gap are the difference of two places in the list of loads.
    """
    numbered = loads.select("at", F.row_number().over(Window.orderBy("at")).alias("number"))  # one row per load
    following = Window.partitionBy("customer_id").orderBy("dbt_valid_from")
    gaps = history.select(
        "customer_id", F.col("dbt_valid_to").alias("closed_at"), F.col("loyalty_points").alias("points_before"),
        F.lead("dbt_valid_from").over(following).alias("reopened_at"),
        F.lead("loyalty_points").over(following).alias("points_after"),
    ).where(F.col("reopened_at") > F.col("closed_at"))
    closing = numbered.select(F.col("at").alias("closed_at"), F.col("number").alias("first"))
    opening = numbered.select(F.col("at").alias("reopened_at"), F.col("number").alias("next"))
    return gaps.join(closing, "closed_at").join(opening, "reopened_at").select(
        "customer_id", "closed_at", "reopened_at",
        F.datediff(F.to_date("reopened_at"), F.to_date("closed_at")).alias("gap_days"),
        (F.col("next") - F.col("first")).cast("long").alias("missed_loads"), "points_before", "points_after",
    )


def _stamps(raw: DataFrame) -> list[str]:
    """The run instants of all loads, in order (a short list)."""
    at = F.date_format("_ingested_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at")
    return [r[0] for r in raw.select(at).distinct().orderBy("at").collect()]


def incremental_source_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the region's lines, kept by taking only new and changed ones from each load."""
    raw = _raw(spark, tables_dir)
    copy = SourceCopy(run_warehouse(spark, "copy"), "region_transactions", "line_no", "updated_at")
    for at in _stamps(raw):
        source = raw.where(F.col("_ingested_at") == F.lit(at).cast("timestamp"))
        copy.run(source.select("line_no", *BUSINESS_COLUMNS, "updated_at"), at)
    return copy.rows()


def customer_points_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose loyalty history closes and reopens because loads lacked them."""
    raw = _raw(spark, tables_dir)
    gw = open_refresh_warehouse(spark, "gaps")
    loads = raw.select(F.col("_ingested_at").alias("at")).distinct()
    for at in _stamps(raw):
        load = raw.where(F.col("_ingested_at") == F.lit(at).cast("timestamp"))
        gw.snapshot(at, source=dims.latest_points(stage(load)))
    return history_gaps(gw.history(), loads)


# Reference SQL (DuckDB) stating what each job returns; tests compare.
_STAGED = _q.staged_cte(RAW_REGION_TRANSACTIONS)

BACKFILL_MISSED_LOAD_DAY_SQL = (
    _q.with_ctes(_STAGED, *_q.MODELS_AFTER_STAGING, _q.CURRENT_FACT) + f"SELECT {_q.FACT_COLUMNS_SQL} FROM current_fact"
)

FACT_AS_OF_LOAD_SQL = _q.with_ctes(
    _STAGED, *_q.MODELS_AFTER_STAGING, _q.CURRENT_FACT,
    _q.CURRENT_FACT.replace("current_fact", "earlier_fact").replace(
        "FROM fact_rows", f"FROM fact_rows WHERE ingestion_date <= DATE '{AS_OF_LOAD_DAY}'"),
) + f"""
SELECT e.*, c.transaction_key IS NOT NULL AND
       ({", ".join(f"e.{m}" for m in MEASURES)}) IS DISTINCT FROM ({", ".join(f"c.{m}" for m in MEASURES)}) AS corrected_later
FROM earlier_fact e LEFT JOIN current_fact c USING (transaction_key)
"""

# A line is taken by a run if the run before lacked it or it changed after all earlier change times.
INCREMENTAL_SOURCE_EXTRACT_SQL = f"""
WITH runs AS (
  SELECT "at", row_number() OVER (ORDER BY "at") AS k, max(latest) OVER (
    ORDER BY "at" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM (SELECT _ingested_at AS "at", max(updated_at) AS latest FROM raw_region_transactions GROUP BY 1)),
lines AS (
  SELECT k, mark, "at", line_no, max(updated_at) AS latest
  FROM raw_region_transactions JOIN runs ON _ingested_at = "at" GROUP BY ALL),
taken AS (
  SELECT l.line_no, max(l."at") AS "at" FROM lines l LEFT JOIN lines p ON p.line_no = l.line_no AND p.k = l.k - 1
  WHERE p.line_no IS NULL OR l.latest > l.mark GROUP BY 1)
SELECT r.line_no, {", ".join(f"r.{c}" for c in BUSINESS_COLUMNS)}, r.updated_at, t."at" AS extracted_at
FROM raw_region_transactions r JOIN taken t ON r.line_no = t.line_no AND r._ingested_at = t."at"
WHERE r.line_no IN (SELECT line_no FROM lines WHERE k = (SELECT max(k) FROM runs))
"""

CUSTOMER_POINTS_HISTORY_GAPS_SQL = f"""
WITH {_STAGED},
loads AS (SELECT "at", row_number() OVER (ORDER BY "at") AS k FROM (SELECT DISTINCT _ingested_at AS "at" FROM staged)),
present AS (
  SELECT k, "at", customer_id, loyalty_points FROM (
    SELECT l.k, l."at", s.customer_id, s.loyalty_points, row_number() OVER (
      PARTITION BY l.k, s.customer_id
      ORDER BY s.transaction_date DESC NULLS LAST, s.loyalty_points DESC NULLS LAST) AS rn
    FROM loads l JOIN staged s ON s._ingested_at = l."at" WHERE s.customer_id IS NOT NULL) WHERE rn = 1),
following AS (
  SELECT *, lead(k) OVER w AS next_k, lead("at") OVER w AS next_at, lead(loyalty_points) OVER w AS next_points
  FROM present WINDOW w AS (PARTITION BY customer_id ORDER BY k))
SELECT f.customer_id, c."at" AS closed_at, f.next_at AS reopened_at,
       CAST(date_diff('day', CAST(c."at" AS DATE), CAST(f.next_at AS DATE)) AS INTEGER) AS gap_days,
       f.next_k - f.k - 1 AS missed_loads, f.loyalty_points AS points_before, f.next_points AS points_after
FROM following f JOIN loads c ON c.k = f.k + 1 WHERE f.next_k > f.k + 1
"""
