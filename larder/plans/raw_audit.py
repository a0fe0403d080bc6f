"""Audits of the append-only raw table: loads, retries, lateness, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import exact_double_sum, try_utc_instant, utc_day
from larder.operators.multiset import content_fingerprint, tuple_counts
from larder.plans import sql_parts as _q
from larder.plans.models import run_warehouse
from larder.plans.refresh import RAW, GroceryWarehouse
from larder.plans.staging import BUSINESS_COLUMNS, RAW_COLUMNS
from larder.sources.json_records import TEXT_FIELDS, WHOLE_FIELDS
from larder.sources.tables import GROCERY_TRANSACTIONS, RAW_GROCERY_TRANSACTIONS, read_table
from larder.storage import BRONZE

LOAD = ["ingestion_date", "_ingested_at"]


def _raw(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, RAW_GROCERY_TRANSACTIONS)


def raw_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, distinct line ids, NULL customers and sale-time span per load."""
    r = _raw(spark, tables_dir)
    t = try_utc_instant("transaction_date")
    return r.groupBy(*LOAD).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("distinct_transaction_ids"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_rows"),
        F.min(t).alias("min_transaction_time"),
        F.max(t).alias("max_transaction_time"),
    )


def retried_loads(raw: DataFrame) -> DataFrame:
    """Loads that repeat an earlier load of the same day row for row.

    Loads are first matched on (day, row count, sum of row hashes); only
    loads whose digests agree are compared tuple by tuple, exactly.
    """
    digests = raw.groupBy(*LOAD).agg(
        F.count(F.lit(1)).alias("rows"), content_fingerprint(BUSINESS_COLUMNS).alias("_fp")
    )
    e = digests.select(
        "ingestion_date", F.col("_ingested_at").alias("_e_at"), F.col("rows").alias("_e_rows"),
        F.col("_fp").alias("_e_fp"),
    )
    pairs = digests.join(e, "ingestion_date").where(
        (F.col("_e_at") < F.col("_ingested_at"))
        & (F.col("_e_rows") == F.col("rows"))
        & (F.col("_e_fp") == F.col("_fp"))
    ).select("ingestion_date", "_ingested_at", "_e_at", "rows")
    # Exact check of each candidate pair: both loads' tuples counted side by side.
    # The pairs are broadcast, one row for two equal loads of a day: a shuffle by
    # load would bring all lines of a load to one task.
    paired = F.broadcast(pairs.select("ingestion_date", "_ingested_at", "_e_at"))
    later = raw.join(paired, LOAD)
    earlier = raw.withColumnRenamed("_ingested_at", "_e_at").join(paired, ["ingestion_date", "_e_at"])
    key = ["ingestion_date", "_ingested_at", "_e_at"]
    counts = tuple_counts(later.select(*key, *BUSINESS_COLUMNS), earlier.select(*key, *BUSINESS_COLUMNS),
                          key + BUSINESS_COLUMNS)
    differing = counts.where(F.col("l") != F.col("r")).select(*key).distinct()
    twins = pairs.join(differing, key, "left_anti")
    return twins.groupBy(*LOAD).agg(
        F.min("_e_at").alias("repeats_ingested_at"), F.first("rows").alias("rows")
    )


def retried_load_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads repeating an earlier load of the same day row for row."""
    return retried_loads(_raw(spark, tables_dir))


def raw_retry_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw without retried duplicate loads; only affected days are rewritten."""
    raw = _raw(spark, tables_dir)
    gw = GroceryWarehouse(run_warehouse(spark, "cleanup"))
    gw.append_raw(raw)
    stored = gw.raw()
    # Stored, as the days and the rewrite both need it: one row for each removed load.
    found = gw.wh.scratch("retried-loads")
    retried_loads(stored).select(*LOAD).write.parquet(found)
    removed = spark.read.parquet(found)
    days = [r[0] for r in removed.select("ingestion_date").distinct().collect()]
    if days:
        affected = stored.where(F.col("ingestion_date").isin(days))
        kept = affected.join(F.broadcast(removed), LOAD, "left_anti").select(*RAW_COLUMNS)
        gw.wh.replace_partitions(BRONZE, RAW, kept, partition_col="ingestion_date", kind="append",
                                 only=[d.isoformat() for d in days])
    return gw.raw().select(*RAW_COLUMNS)


def source_raw_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest raw load against the current source, as bags of tuples."""
    raw = _raw(spark, tables_dir)
    latest = raw.agg(F.max("_ingested_at")).first()[0]
    load = raw.where(F.col("_ingested_at") == F.lit(latest))
    c = tuple_counts(read_table(spark, tables_dir, GROCERY_TRANSACTIONS), load, BUSINESS_COLUMNS)
    totals = c.agg(
        F.sum(F.least("l", "r")).alias("both"),
        F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))).alias("source_only"),
        F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))).alias("raw_only"),
    )
    return totals.select(
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("status"), F.coalesce(F.col(s), F.lit(0)).cast("long").alias("rows"))
            for s in ("both", "source_only", "raw_only")
        ])).alias("x")
    ).select("x.status", "x.rows")


def _lines(raw: DataFrame) -> DataFrame:
    """Distinct business tuples with the first day they were loaded.

    Few lines of one part of raw are equal, so grouping there first would only
    fill the memory with them: the lines are shuffled before they are grouped.
    """
    return raw.repartition(*TEXT_FIELDS, *WHOLE_FIELDS).groupBy(*BUSINESS_COLUMNS).agg(F.min("ingestion_date").alias("first_load_day"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per first load day and lateness band, with their net amount."""
    lines = _lines(_raw(spark, tables_dir)).where(F.col("transaction_date").isNotNull())
    lag = F.datediff("first_load_day", utc_day(try_utc_instant("transaction_date")))
    band = (
        F.when(lag <= 1, "0-1").when(lag <= 7, "2-7").when(lag <= 30, "8-30").otherwise("31+")
    )
    return lines.groupBy("first_load_day", band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"), exact_double_sum("final_amount").alias("net")
    )


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and longest text per load day and column."""
    r = _raw(spark, tables_dir)
    text = {f.name for f in r.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in RAW_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.count_distinct(c).alias(f"d_{c}"))
        aggs.append((F.max(F.length(c)) if c in text else F.lit(None).cast("int")).alias(f"m_{c}"))
    per_day = r.groupBy("ingestion_date").agg(*aggs)
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n_{c}").cast("long").alias("nulls"),
            F.col(f"d_{c}").cast("long").alias("distinct_values"),
            F.col(f"m_{c}").cast("long").alias("max_length"),
        )
        for c in RAW_COLUMNS
    ])
    return per_day.select("ingestion_date", F.col("_rows").alias("rows"), F.explode(cells).alias("x")).select(
        "ingestion_date", "x.column_name", "rows", "x.nulls", "x.distinct_values", "x.max_length"
    )


def corrected_lines_between_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line ids added, removed or changed between the first and last load day."""
    raw = _raw(spark, tables_dir)
    days = raw.agg(F.min("ingestion_date"), F.max("ingestion_date")).first()

    def first_load_of(day):
        rows = raw.where(F.col("ingestion_date") == F.lit(day))
        at = rows.agg(F.min("_ingested_at")).first()[0]
        return rows.where(F.col("_ingested_at") == F.lit(at))

    a = first_load_of(days[0]).where(F.col("transaction_id").isNotNull())
    b = first_load_of(days[1]).where(F.col("transaction_id").isNotNull())
    c = tuple_counts(a, b, BUSINESS_COLUMNS)
    per_id = c.groupBy("transaction_id").agg(
        F.sum("l").alias("rows_a"),
        F.sum("r").alias("rows_b"),
        F.count_if((F.col("l") > 0) != (F.col("r") > 0)).alias("_diff"),
    )
    status = (
        F.when(F.col("rows_a") == 0, "added").when(F.col("rows_b") == 0, "removed")
        .when(F.col("_diff") > 0, "changed")
    )
    return per_id.select("transaction_id", status.alias("status"), "rows_a", "rows_b").where(
        F.col("status").isNotNull()
    )


def raw_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row of each line id's latest load; deleted ids keep their last."""
    r = _raw(spark, tables_dir).where(F.col("transaction_id").isNotNull())
    latest = r.groupBy("transaction_id").agg(
        F.max(F.struct("ingestion_date", "_ingested_at")).alias("_l")
    ).select("transaction_id", F.col("_l.ingestion_date").alias("ingestion_date"),
             F.col("_l._ingested_at").alias("_ingested_at"))
    return r.join(latest, ["transaction_id", *LOAD], "left_semi").select(*RAW_COLUMNS)


def customer_latest_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose latest lines tie on the time but differ in points."""
    from larder.plans.models import staged

    s = staged(spark, tables_dir).where(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    per_value = s.groupBy("customer_id", "transaction_date", "loyalty_points").agg(
        F.count(F.lit(1)).alias("n")
    )
    latest = per_value.groupBy("customer_id").agg(F.max("transaction_date").alias("transaction_date"))
    at_latest = per_value.join(latest, ["customer_id", "transaction_date"], "left_semi")
    out = at_latest.groupBy("customer_id").agg(
        F.max("transaction_date").alias("latest_date"),
        F.sum("n").alias("tied_rows"),
        (F.count_distinct("loyalty_points") + F.max(F.col("loyalty_points").isNull().cast("int")))
        .alias("distinct_points"),
        F.max("loyalty_points").alias("chosen_points"),
    )
    return out.where(F.col("distinct_points") >= 2).select(
        "customer_id", "latest_date", F.col("tied_rows").cast("long"),
        F.col("distinct_points").cast("long"), "chosen_points",
    )



# Reference SQL (DuckDB) stating what each audit returns; tests compare.
_BUSINESS = ", ".join(BUSINESS_COLUMNS)
_RAW = ", ".join(RAW_COLUMNS)
_AT = "timezone('UTC', _ingested_at)"

RAW_LOAD_SUMMARY_SQL = f"""
SELECT ingestion_date, {_AT} AS _ingested_at, count(*) AS rows,
       count(DISTINCT transaction_id) AS distinct_transaction_ids,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_rows,
       min(try_cast(transaction_date AS TIMESTAMP)) AS min_transaction_time,
       max(try_cast(transaction_date AS TIMESTAMP)) AS max_transaction_time
FROM raw_grocery_transactions GROUP BY 1, 2
"""

# Each load's bag of business tuples, with copies counted.
_LOAD_BAGS = f"""bags AS (
  SELECT ingestion_date, _ingested_at, {_BUSINESS}, count(*) AS copies
  FROM raw_grocery_transactions GROUP BY ALL),
loads AS (SELECT ingestion_date, _ingested_at, count(*) AS rows FROM raw_grocery_transactions
          GROUP BY 1, 2),
pairs AS (
  SELECT l.ingestion_date, l._ingested_at, e._ingested_at AS e_at, l.rows
  FROM loads l JOIN loads e ON l.ingestion_date = e.ingestion_date
   AND e._ingested_at < l._ingested_at AND e.rows = l.rows),
mismatched AS (
  SELECT DISTINCT p.ingestion_date, p._ingested_at, p.e_at
  FROM pairs p JOIN bags b ON b.ingestion_date = p.ingestion_date AND b._ingested_at = p._ingested_at
  WHERE NOT EXISTS (
    SELECT 1 FROM bags e WHERE e.ingestion_date = p.ingestion_date AND e._ingested_at = p.e_at
      AND e.copies = b.copies AND {' AND '.join(f'e.{c} IS NOT DISTINCT FROM b.{c}' for c in BUSINESS_COLUMNS)})),
twins AS (
  SELECT p.* FROM pairs p WHERE NOT EXISTS (
    SELECT 1 FROM mismatched m WHERE m.ingestion_date = p.ingestion_date
      AND m._ingested_at = p._ingested_at AND m.e_at = p.e_at))"""

RETRIED_LOAD_DETECTION_SQL = f"""
WITH {_LOAD_BAGS}
SELECT ingestion_date, timezone('UTC', _ingested_at) AS _ingested_at,
       timezone('UTC', min(e_at)) AS repeats_ingested_at, min(rows) AS rows
FROM twins GROUP BY ingestion_date, _ingested_at
"""

RAW_RETRY_CLEANUP_SQL = f"""
WITH {_LOAD_BAGS}
SELECT {', '.join(c if c != '_ingested_at' else _AT + ' AS _ingested_at' for c in RAW_COLUMNS)}
FROM raw_grocery_transactions r WHERE NOT EXISTS (
  SELECT 1 FROM twins t WHERE t.ingestion_date = r.ingestion_date AND t._ingested_at = r._ingested_at)
"""

SOURCE_RAW_RECONCILIATION_SQL = f"""
WITH s AS (SELECT {_BUSINESS}, count(*) AS n FROM grocery_transactions GROUP BY ALL),
r AS (SELECT {_BUSINESS}, count(*) AS n FROM raw_grocery_transactions
      WHERE _ingested_at = (SELECT max(_ingested_at) FROM raw_grocery_transactions) GROUP BY ALL),
j AS (SELECT coalesce(s.n, 0) AS sn, coalesce(r.n, 0) AS rn FROM s FULL OUTER JOIN r ON
      {' AND '.join(f's.{c} IS NOT DISTINCT FROM r.{c}' for c in BUSINESS_COLUMNS)})
SELECT 'both' AS status, CAST(coalesce(sum(least(sn, rn)), 0) AS BIGINT) AS rows FROM j
UNION ALL SELECT 'source_only', CAST(coalesce(sum(greatest(sn - rn, 0)), 0) AS BIGINT) FROM j
UNION ALL SELECT 'raw_only', CAST(coalesce(sum(greatest(rn - sn, 0)), 0) AS BIGINT) FROM j
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT first_load_day,
       CASE WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS band,
       count(*) AS lines, CAST(sum(CAST(final_amount AS DECIMAL(38,9))) AS DOUBLE) AS net
FROM (SELECT *, first_load_day - CAST(CAST(transaction_date AS TIMESTAMP) AS DATE) AS lag FROM (
        SELECT {_BUSINESS}, min(ingestion_date) AS first_load_day
        FROM raw_grocery_transactions GROUP BY ALL) WHERE transaction_date IS NOT NULL)
GROUP BY 1, 2
"""

RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT ingestion_date, '{c}' AS column_name, count(*) AS rows,
        count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_values,
        {"CAST(max(length(" + c + ")) AS BIGINT)" if c in ("transaction_id", "store_name", "transaction_date", "aisle", "product_name", "_source_file") else "CAST(NULL AS BIGINT)"} AS max_length
        FROM raw_grocery_transactions GROUP BY ingestion_date"""
    for c in RAW_COLUMNS
)

CORRECTED_LINES_BETWEEN_LOADS_SQL = f"""
WITH a AS (SELECT * FROM raw_grocery_transactions WHERE transaction_id IS NOT NULL AND
           ingestion_date = (SELECT min(ingestion_date) FROM raw_grocery_transactions) AND
           _ingested_at = (SELECT min(_ingested_at) FROM raw_grocery_transactions
                           WHERE ingestion_date = (SELECT min(ingestion_date) FROM raw_grocery_transactions))),
b AS (SELECT * FROM raw_grocery_transactions WHERE transaction_id IS NOT NULL AND
      ingestion_date = (SELECT max(ingestion_date) FROM raw_grocery_transactions) AND
      _ingested_at = (SELECT min(_ingested_at) FROM raw_grocery_transactions
                      WHERE ingestion_date = (SELECT max(ingestion_date) FROM raw_grocery_transactions))),
ta AS (SELECT DISTINCT {_BUSINESS} FROM a), tb AS (SELECT DISTINCT {_BUSINESS} FROM b),
ids AS (SELECT transaction_id FROM a UNION SELECT transaction_id FROM b),
diff AS (SELECT transaction_id FROM (SELECT * FROM ta EXCEPT SELECT * FROM tb)
         UNION SELECT transaction_id FROM (SELECT * FROM tb EXCEPT SELECT * FROM ta))
SELECT i.transaction_id,
       CASE WHEN ra.n IS NULL THEN 'added' WHEN rb.n IS NULL THEN 'removed' ELSE 'changed' END AS status,
       coalesce(ra.n, 0) AS rows_a, coalesce(rb.n, 0) AS rows_b
FROM ids i
LEFT JOIN (SELECT transaction_id, count(*) AS n FROM a GROUP BY 1) ra USING (transaction_id)
LEFT JOIN (SELECT transaction_id, count(*) AS n FROM b GROUP BY 1) rb USING (transaction_id)
WHERE i.transaction_id IN (SELECT transaction_id FROM diff)
"""

RAW_LATEST_STATE_SQL = f"""
SELECT {', '.join(c if c != '_ingested_at' else _AT + ' AS _ingested_at' for c in RAW_COLUMNS)} FROM (
  SELECT *, max((ingestion_date, _ingested_at)) OVER (PARTITION BY transaction_id) AS latest
  FROM raw_grocery_transactions WHERE transaction_id IS NOT NULL)
WHERE (ingestion_date, _ingested_at) = latest
"""

CUSTOMER_LATEST_TIES_SQL = _q.with_ctes(_q.STAGED) + """
, latest AS (
  SELECT customer_id, transaction_date, loyalty_points FROM staged s
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_date =
    (SELECT max(transaction_date) FROM staged t WHERE t.customer_id = s.customer_id))
SELECT customer_id, max(transaction_date) AS latest_date, count(*) AS tied_rows,
       count(DISTINCT loyalty_points) + max(CASE WHEN loyalty_points IS NULL THEN 1 ELSE 0 END)
         AS distinct_points,
       max(loyalty_points) AS chosen_points
FROM latest GROUP BY customer_id
HAVING count(DISTINCT loyalty_points) + max(CASE WHEN loyalty_points IS NULL THEN 1 ELSE 0 END) >= 2
"""
