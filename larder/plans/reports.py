"""Sales reports over the current fact and the source lines.

The current fact is the one daily keyed merges converge to (see
``fact.current_fact``); it carries its title-cased store, product and aisle
names, which are exactly the dimension rows its surrogate keys point to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import CENTS, MONEY, squeeze_spaces, title_case, try_utc_instant, utc_day
from larder.operators.ranking import equal_groups, global_positions
from larder.plans import fact as fct
from larder.plans import sql_parts as _q
from larder.plans.models import run_warehouse, staged, write_fact
from larder.plans.staging import stage
from larder.session import new_run_folder
from larder.sources.ingest import ingest_metadata
from larder.storage import SILVER
from larder.sources.tables import GROCERY_TRANSACTIONS, read_table

REPORT_DATE = "2025-04-01"


def named_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current fact with store_name, product_name, aisle and customer_id."""
    s = staged(spark, tables_dir)
    titles = fct.lookup_titles(s, new_run_folder(spark, "titles"))
    f = fct.current_fact(s, keep_names=True, titles=titles)
    return f.withColumnsRenamed(
        {"store_name_t": "store_name", "product_name_t": "product_name", "aisle_t": "aisle",
         "customer_id_t": "customer_id"}
    ).withColumn("day", utc_day("transaction_date"))


def _cents(c: str) -> F.Column:
    return F.sum(c).cast(CENTS)


def daily_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units, net revenue and distinct customers per store and day."""
    return named_fact(spark, tables_dir).groupBy("store_name", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        _cents("final_amount").alias("net_revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def top_products_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten (product, aisle) pairs of each store with the most net revenue."""
    pairs = named_fact(spark, tables_dir).groupBy("store_name", "product_name", "aisle").agg(
        F.sum("final_amount").alias("_net"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("store_name").orderBy(
        F.desc("_net"), F.asc("product_name"), F.asc("aisle")
    )
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
    return ranked.select(
        "store_name", F.col("rank").cast("int"), "product_name", "aisle",
        F.col("_net").cast(CENTS).alias("net_revenue"), "lines",
    )


# Many shoppers share this card, so what it bought together says nothing about a customer.
HOUSE_ACCOUNT = "9999999"
#: Products of one customer that meet in one task; a larger basket is spread over several.
BASKET_SLICE = 1_000


def companions(purchases: DataFrame, most: int = 5) -> DataFrame:
    """For every product, the products that most of its buyers also bought.

    ``purchases`` has customer_id and product_name. Each pair is counted once
    per customer, before the shuffle where possible, and then serves both of its
    products. A basket of many products is cut into slices that meet the whole
    basket separately, so no task has to pair all of it.
    """
    bought = purchases.select("customer_id", "product_name").distinct()
    buyers = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("buyers"))
    slices = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / BASKET_SLICE).cast("int").alias("slices"))
    sliced = bought.join(slices, "customer_id")
    left = sliced.select("customer_id", F.pmod(F.xxhash64("product_name"), "slices").cast("int").alias("slice"), "product_name")
    right = sliced.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("product_name").alias("companion"))
    pairs = (
        left.join(right, ["customer_id", "slice"]).where(F.col("product_name") < F.col("companion"))
        .groupBy("product_name", "companion").agg(F.count(F.lit(1)).alias("customers_both"))
    )
    both_ways = F.array(F.struct("product_name", "companion"), F.struct(F.col("companion").alias("product_name"), F.col("product_name").alias("companion")))
    pairs = pairs.select(F.explode(both_ways).alias("p"), "customers_both").select("p.*", "customers_both")
    best = Window.partitionBy("product_name").orderBy(F.desc("customers_both"), "companion")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    everyone = bought.agg(F.count_distinct("customer_id")).scalar()
    own = buyers.withColumnRenamed("buyers", "customers")
    other = buyers.select(F.col("product_name").alias("companion"), "buyers")
    lift = F.col("customers_both") * everyone.cast("double") / (F.col("customers") * F.col("buyers"))
    return ranked.join(own, "product_name").join(other, "companion").select(
        "product_name", F.col("rank").cast("int").alias("rank"), "companion", "customers_both", "customers", lift.alias("lift"))


def customers_also_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, the five products that most of its buyers also bought."""
    return companions(named_fact(spark, tables_dir).where(F.col("customer_id") != HOUSE_ACCOUNT))


# Measures in which a fact row must equal a source line to be backed by it.
MEASURES = ["quantity", "unit_price", "total_amount", "discount_amount", "final_amount", "loyalty_points"]


def unbacked_rows(fact: DataFrame, source: DataFrame) -> DataFrame:
    """Fact rows that no source line backs, with the first status that applies.

    ``fact`` has one row per key; ``source`` holds staged lines. 'deleted': no
    line has the key; 'rejected': lines have it, but none the fact would accept;
    'changed': no accepted line has the same measures. Equal lines are reduced
    to one before they meet the fact, so a key that repeats often stays small;
    they are shuffled by their key, which serves the join as well.
    """
    named = F.lit(True)
    for column in fct.NAME_COLUMNS:
        named = named & F.col(column).isNotNull()
    accepted = named & F.coalesce(F.col("final_amount") >= 0, F.lit(False))
    lines = fct.with_keys(source, keep_names=True).select(
        F.col("transaction_key").alias("line_key"), accepted.alias("accepted"), F.struct(*MEASURES).alias("line")).repartition("line_key").distinct()
    same = F.col("accepted") & F.col("line").eqNullSafe(F.struct(*MEASURES))
    shown = ["transaction_key", "transaction_date", "final_amount", "ingestion_date"]
    found = fact.join(lines, F.col("transaction_key") == F.col("line_key"), "left").groupBy(*shown).agg(
        F.count("line_key").alias("lines"), F.max("accepted").alias("accepted"), F.max(same).alias("same"))
    status = F.when(F.col("lines") == 0, "deleted").when(~F.col("accepted"), "rejected").when(~F.col("same"), "changed")
    return found.withColumn("status", status).where("status IS NOT NULL").select(
        "transaction_key", "status", "transaction_date", "final_amount", "ingestion_date")


def fact_source_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows that no longer match the source, which merges neither delete nor take back."""
    source = ingest_metadata(read_table(spark, tables_dir, GROCERY_TRANSACTIONS), GROCERY_TRANSACTIONS,
                             f"{REPORT_DATE} 02:00:00", "ingestion_date")
    return unbacked_rows(named_fact(spark, tables_dir).select(*fct.FACT_COLUMNS), stage(source))


def store_aisle_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue and lines per store and aisle, per store, and in total."""
    r = named_fact(spark, tables_dir).rollup("store_name", "aisle").agg(
        F.sum("final_amount").alias("_net"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "aisle").when(F.col("_g") == 1, "store").otherwise("total")
    return r.select(
        level.alias("level"), "store_name", "aisle",
        F.col("_net").cast(CENTS).alias("net_revenue"), "lines",
    )


def lifetime(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _cents("final_amount").alias("net_spend"),
        F.sum("loyalty_points").alias("points"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.count_distinct("store_name").alias("stores"),
    )


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, net spend, points, first and last purchase and stores per customer."""
    return lifetime(named_fact(spark, tables_dir))


def weekly_store_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly net revenue per store with the change from the week before."""
    f = named_fact(spark, tables_dir).where(F.col("day").isNotNull())
    weekly = f.groupBy(
        "store_name", F.date_trunc("week", F.col("day")).cast("date").alias("week_start")
    ).agg(_cents("final_amount").alias("net_revenue"))
    prev = weekly.select(
        F.col("store_name").alias("_s"),
        F.date_add("week_start", 7).alias("_w"),
        F.col("net_revenue").alias("prev_net_revenue"),
    )
    j = weekly.join(
        prev, (weekly["store_name"] == prev["_s"]) & (weekly["week_start"] == prev["_w"]), "left"
    )
    return j.select(
        "store_name", "week_start", "net_revenue", "prev_net_revenue",
        (F.col("net_revenue") - F.col("prev_net_revenue")).cast(CENTS).alias("change"),
    )


def running_net_revenue_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's net revenue per day and cumulated up to that day."""
    f = named_fact(spark, tables_dir).where(F.col("day").isNotNull())
    daily = f.groupBy("store_name", "day").agg(_cents("final_amount").alias("day_net"))
    w = Window.partitionBy("store_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_net", F.sum("day_net").over(w).cast(CENTS))


def aisle_share_of_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aisle's share of its store's net revenue."""
    a = named_fact(spark, tables_dir).groupBy("store_name", "aisle").agg(
        F.sum("final_amount").alias("_net")
    )
    total = F.sum("_net").over(Window.partitionBy("store_name"))
    share = F.when(total != 0, F.col("_net").cast("double") / total.cast("double"))
    return a.select("store_name", "aisle", F.col("_net").cast(CENTS).alias("net_revenue"),
                    share.alias("share"))


def discount_rate_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounts given relative to gross revenue, per store."""
    s = named_fact(spark, tables_dir).groupBy("store_name").agg(
        F.sum("total_amount").alias("_gross"),
        F.sum("discount_amount").alias("_discount"),
        F.count_if(F.col("discount_amount") > 0).alias("discounted_lines"),
    )
    rate = F.when(F.col("_gross") != 0, F.col("_discount").cast("double") / F.col("_gross").cast("double"))
    return s.select(
        "store_name", F.col("_gross").cast(CENTS).alias("gross"),
        F.col("_discount").cast(CENTS).alias("discount"), "discounted_lines", rate.alias("rate"),
    )


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and net revenue per store and UTC hour, with the hour's share."""
    f = named_fact(spark, tables_dir).where(F.col("transaction_date").isNotNull())
    h = f.groupBy("store_name", F.hour("transaction_date").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), _cents("final_amount").alias("net_revenue")
    )
    store_lines = F.sum("lines").over(Window.partitionBy("store_name"))
    return h.withColumn("share", F.col("lines").cast("double") / store_lines.cast("double"))


def customer_first_purchase_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts by first purchase and their active members per month."""
    f = named_fact(spark, tables_dir).where(F.col("transaction_date").isNotNull())
    months = f.select(
        "customer_id", F.trunc(F.col("day"), "month").alias("activity_month")
    ).distinct()
    cohort = months.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(cohort, "customer_id").groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", "active_customers", "cohort_size"
    )


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend scores 1 to 5 in five near-equal groups."""
    wh = run_warehouse(spark, "rfm")
    base = lifetime(named_fact(spark, tables_dir)).where(F.col("last_purchase").isNotNull())
    base = base.select(
        "customer_id",
        F.datediff(F.lit(REPORT_DATE).cast("date"), utc_day("last_purchase")).cast("int")
        .alias("recency_days"),
        F.col("lines").alias("frequency"),
        F.col("net_spend").alias("monetary"),
    )
    # Stored once: the count and the sorts below would each build the fact again.
    stored = wh.scratch("customers")
    base.write.parquet(stored)
    base = spark.read.parquet(stored)
    total = base.count()
    scored = base
    for score, order in (
        ("r_score", [F.desc("recency_days"), F.asc("customer_id")]),
        ("f_score", [F.asc("frequency"), F.asc("customer_id")]),
        ("m_score", [F.asc("monetary"), F.asc("customer_id")]),
    ):
        scored = global_positions(scored, order, wh.scratch(score))
        scored = scored.withColumn(score, equal_groups(F.col("_pos"), F.lit(total), 5)).drop("_pos")
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def _source(spark, tables_dir):
    return read_table(spark, tables_dir, GROCERY_TRANSACTIONS)


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units and refunds per title-cased product and aisle."""
    r = _source(spark, tables_dir).where(F.col("quantity") < 0)
    per_spelling = r.groupBy("product_name", "aisle").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((-F.col("quantity")).cast(MONEY)).alias("units"),
        F.sum((-F.col("final_amount")).cast(MONEY)).alias("refunded"),
    )
    titled = per_spelling.select(
        title_case("product_name").alias("product_name"), title_case("aisle").alias("aisle"),
        "lines", "units", "refunded",
    )
    return titled.groupBy("product_name", "aisle").agg(
        F.sum("lines").alias("lines"), F.sum("units").cast("double").alias("units"),
        F.sum("refunded").cast("double").alias("refunded"),
    )


def price_variation_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, highest and distinct unit prices and stores per product."""
    s = staged(spark, tables_dir).where(
        F.col("product_name").isNotNull() & F.col("unit_price").isNotNull()
    )
    spellings = s.select("product_name", "aisle", "unit_price", "store_name").distinct()
    titled = spellings.select(
        title_case("product_name").alias("product_name"), title_case("aisle").alias("aisle"),
        "unit_price", title_case("store_name").alias("store"),
    )
    return titled.groupBy("product_name", "aisle").agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count_distinct("unit_price").alias("distinct_prices"),
        F.count_distinct("store").alias("stores"),
    )


def product_multi_aisle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold from two or more aisles, with lines per aisle."""
    r = _source(spark, tables_dir).where(
        F.col("product_name").isNotNull() & F.col("aisle").isNotNull()
    )
    per_spelling = r.groupBy("product_name", "aisle").agg(F.count(F.lit(1)).alias("rows"))
    pairs = per_spelling.select(
        title_case("product_name").alias("product_name"), title_case("aisle").alias("aisle"), "rows"
    ).groupBy("product_name", "aisle").agg(F.sum("rows").alias("rows"))
    aisles = F.count(F.lit(1)).over(Window.partitionBy("product_name"))
    return pairs.withColumn("aisles", aisles).where(F.col("aisles") >= 2)


def store_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings per title-cased store, and stores that differ only in spacing."""
    r = _source(spark, tables_dir).where(F.col("store_name").isNotNull())
    per_spelling = r.groupBy("store_name").agg(F.count(F.lit(1)).alias("rows"))
    stores = per_spelling.select(
        title_case("store_name").alias("title"), F.col("store_name").alias("raw"), "rows"
    ).groupBy("title").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("rows")
    )
    out = stores.withColumn("trimmed_name", squeeze_spaces("title"))
    same_trim = F.count(F.lit(1)).over(Window.partitionBy("trimmed_name"))
    return out.select(
        F.col("title").alias("store_name"), "spellings", "rows", "trimmed_name",
        (same_trim > 1).alias("collides"),
    )


def negative_amount_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with negative final amounts per store and day: returns or over-discounts."""
    r = _source(spark, tables_dir).where(F.col("final_amount") < 0)
    kind = F.when(F.col("quantity") < 0, "return").otherwise("over_discount")
    per_spelling = r.groupBy(
        "store_name", utc_day(try_utc_instant("transaction_date")).alias("sale_day"),
        kind.alias("kind"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("final_amount").cast(MONEY)).alias("amount"))
    return per_spelling.withColumn("store_name", title_case("store_name")).groupBy(
        "store_name", "sale_day", "kind"
    ).agg(F.sum("lines").alias("lines"), F.sum("amount").cast("double").alias("amount"))


def amount_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source lines whose amounts disagree with each other, compared in cents."""
    r = _source(spark, tables_dir)

    def cents(c):
        return F.round(F.col(c).cast("decimal(38,9)"), 2)

    expected_total = F.round(
        F.col("unit_price").cast("decimal(38,9)") * F.col("quantity").cast("decimal(38,9)"), 2
    )
    total_known = F.col("unit_price").isNotNull() & F.col("quantity").isNotNull() & F.col(
        "total_amount").isNotNull()
    final_known = F.col("total_amount").isNotNull() & F.col("discount_amount").isNotNull() & F.col(
        "final_amount").isNotNull()
    total_bad = total_known & (cents("total_amount") != expected_total)
    final_bad = final_known & (cents("final_amount") != cents("total_amount") - cents("discount_amount"))
    issue = F.when(total_bad, "total_mismatch").when(final_bad, "final_mismatch")
    return r.select(
        "transaction_id", "quantity", "unit_price", "total_amount", "discount_amount",
        "final_amount", issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def fact_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, keys, latest load and net per daily partition of the stored fact."""
    wh = run_warehouse(spark, "fstats")
    s = staged(spark, tables_dir)
    write_fact(wh, fct.current_fact(s, titles=fct.lookup_titles(s, wh.scratch("titles"))))
    f = wh.read(SILVER, "fact_grocery_transactions")
    return f.groupBy(F.col(fct.PARTITION_DAY).alias("partition_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_key").alias("keys"),
        F.max("ingestion_date").alias("last_load"),
        F.sum("final_amount").cast("decimal(38,9)").alias("net"),
    )



# Reference SQL (DuckDB) stating what each report returns; tests compare.
_CUR = _q.with_ctes(*_q.CURRENT_CTES)
_SRC_TITLE = _q.title_sql

DAILY_STORE_REVENUE_SQL = _CUR + f"""
SELECT store_name, day, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       {_q.cents_sql('sum(final_amount)')} AS net_revenue, count(DISTINCT customer_key) AS customers
FROM named_fact GROUP BY store_name, day
"""

TOP_PRODUCTS_PER_STORE_SQL = _CUR + """
SELECT store_name, CAST(rank AS INTEGER) AS rank, product_name, aisle,
       CAST(net AS DECIMAL(38,2)) AS net_revenue, lines FROM (
  SELECT store_name, product_name, aisle, sum(final_amount) AS net, count(*) AS lines,
         row_number() OVER (PARTITION BY store_name ORDER BY sum(final_amount) DESC,
                            product_name COLLATE "binary", aisle COLLATE "binary") AS rank
  FROM named_fact GROUP BY store_name, product_name, aisle) WHERE rank <= 10
"""

CUSTOMERS_ALSO_BOUGHT_SQL = _CUR + f"""
, bought AS (SELECT DISTINCT customer_id, product_name FROM named_fact WHERE customer_id <> '{HOUSE_ACCOUNT}'),
buyers AS (SELECT product_name, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT a.product_name, b.product_name AS companion, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_name
    ORDER BY customers_both DESC, companion COLLATE "binary") AS rank FROM pairs)
SELECT r.product_name, CAST(r.rank AS INTEGER) AS rank, r.companion, r.customers_both, p.n AS customers,
       r.customers_both * CAST((SELECT count(DISTINCT customer_id) FROM bought) AS DOUBLE) / (p.n * c.n) AS lift
FROM ranked r JOIN buyers p ON p.product_name = r.product_name JOIN buyers c ON c.product_name = r.companion
WHERE r.rank <= 5
"""

_SOURCE_LINES = _q.staged_cte(
    f"(SELECT *, TIMESTAMPTZ '{REPORT_DATE} 02:00:00+00' AS _ingested_at, DATE '{REPORT_DATE}' AS ingestion_date FROM grocery_transactions)"
).replace("staged AS", "source_lines AS", 1)

FACT_SOURCE_DRIFT_SQL = _CUR + f"""
, {_SOURCE_LINES},
keyed AS (
  SELECT {_q.key_sql('customer_id', 'store_name', _q.instant_text_sql('transaction_date'), 'product_name', 'aisle')} AS k,
         customer_id IS NOT NULL AND store_name IS NOT NULL AND product_name IS NOT NULL AND aisle IS NOT NULL
           AND coalesce(final_amount >= 0, false) AS accepted,
         ({", ".join(MEASURES)}) AS line FROM source_lines)
SELECT * FROM (
  SELECT transaction_key,
         CASE WHEN transaction_key NOT IN (SELECT k FROM keyed) THEN 'deleted'
              WHEN transaction_key NOT IN (SELECT k FROM keyed WHERE accepted) THEN 'rejected'
              WHEN NOT EXISTS (SELECT 1 FROM keyed WHERE accepted AND k = transaction_key
                AND line IS NOT DISTINCT FROM ({", ".join("f." + m for m in MEASURES)})) THEN 'changed' END AS status,
         transaction_date, final_amount, ingestion_date
  FROM current_fact f) WHERE status IS NOT NULL
"""

STORE_AISLE_ROLLUP_SQL = _CUR + """
SELECT 'aisle' AS level, store_name, aisle, CAST(sum(final_amount) AS DECIMAL(38,2)) AS net_revenue,
       count(*) AS lines FROM named_fact GROUP BY store_name, aisle
UNION ALL
SELECT 'store', store_name, NULL, CAST(sum(final_amount) AS DECIMAL(38,2)), count(*)
FROM named_fact GROUP BY store_name
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(final_amount) AS DECIMAL(38,2)), count(*) FROM named_fact
"""

_LIFETIME = """
SELECT customer_id, count(*) AS lines, CAST(sum(final_amount) AS DECIMAL(38,2)) AS net_spend,
       CAST(sum(loyalty_points) AS BIGINT) AS points, min(transaction_date) AS first_purchase,
       max(transaction_date) AS last_purchase, count(DISTINCT store_key) AS stores
FROM named_fact GROUP BY customer_id
"""
CUSTOMER_LIFETIME_SUMMARY_SQL = _CUR + _LIFETIME

WEEKLY_STORE_SALES_TREND_SQL = _CUR + """
, weekly AS (
  SELECT store_name, CAST(date_trunc('week', day) AS DATE) AS week_start,
         CAST(sum(final_amount) AS DECIMAL(38,2)) AS net_revenue
  FROM named_fact WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT w.store_name, w.week_start, w.net_revenue, p.net_revenue AS prev_net_revenue,
       CAST(w.net_revenue - p.net_revenue AS DECIMAL(38,2)) AS change
FROM weekly w LEFT JOIN weekly p
  ON p.store_name = w.store_name AND p.week_start = w.week_start - INTERVAL 7 DAY
"""

RUNNING_NET_REVENUE_BY_STORE_SQL = _CUR + """
SELECT store_name, day, day_net,
       CAST(sum(day_net) OVER (PARTITION BY store_name ORDER BY day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS cumulative_net
FROM (SELECT store_name, day, CAST(sum(final_amount) AS DECIMAL(38,2)) AS day_net
      FROM named_fact WHERE day IS NOT NULL GROUP BY 1, 2)
"""

AISLE_SHARE_OF_STORE_REVENUE_SQL = _CUR + """
SELECT store_name, aisle, CAST(net AS DECIMAL(38,2)) AS net_revenue,
       CASE WHEN sum(net) OVER (PARTITION BY store_name) = 0 THEN NULL
            ELSE CAST(net AS DOUBLE) / CAST(sum(net) OVER (PARTITION BY store_name) AS DOUBLE) END
         AS share
FROM (SELECT store_name, aisle, sum(final_amount) AS net FROM named_fact GROUP BY 1, 2)
"""

DISCOUNT_RATE_BY_STORE_SQL = _CUR + """
SELECT store_name, CAST(g AS DECIMAL(38,2)) AS gross, CAST(d AS DECIMAL(38,2)) AS discount,
       discounted_lines,
       CASE WHEN g = 0 OR g IS NULL THEN NULL ELSE CAST(d AS DOUBLE) / CAST(g AS DOUBLE) END AS rate
FROM (SELECT store_name, sum(total_amount) AS g, sum(discount_amount) AS d,
             count(*) FILTER (WHERE discount_amount > 0) AS discounted_lines
      FROM named_fact GROUP BY store_name)
"""

HOURLY_SALES_PROFILE_SQL = _CUR + """
SELECT store_name, hour, lines, net_revenue,
       CAST(lines AS DOUBLE) / CAST(sum(lines) OVER (PARTITION BY store_name) AS DOUBLE) AS share
FROM (SELECT store_name, CAST(hour(transaction_date) AS INTEGER) AS hour, count(*) AS lines,
             CAST(sum(final_amount) AS DECIMAL(38,2)) AS net_revenue
      FROM named_fact WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
"""

CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = _CUR + """
, months AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', day) AS DATE) AS activity_month
             FROM named_fact WHERE transaction_date IS NOT NULL),
cohort AS (SELECT customer_key, min(activity_month) AS cohort_month FROM months GROUP BY 1)
SELECT c.cohort_month, m.activity_month, count(*) AS active_customers,
       (SELECT count(*) FROM cohort c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size
FROM months m JOIN cohort c USING (customer_key) GROUP BY 1, 2
"""

CUSTOMER_RFM_SCORES_SQL = _CUR + f"""
, base AS (
  SELECT customer_id, CAST(DATE '{REPORT_DATE}' - CAST(last_purchase AS DATE) AS INTEGER) AS recency_days,
         lines AS frequency, net_spend AS monetary
  FROM ({_LIFETIME}) WHERE last_purchase IS NOT NULL)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id COLLATE "binary") AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id COLLATE "binary") AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id COLLATE "binary") AS INTEGER) AS m_score
FROM base
"""

RETURNS_BY_PRODUCT_SQL = f"""
SELECT {_SRC_TITLE('product_name')} AS product_name, {_SRC_TITLE('aisle')} AS aisle,
       count(*) AS lines, CAST(sum(CAST(-quantity AS DECIMAL(38,9))) AS DOUBLE) AS units,
       CAST(sum(CAST(-final_amount AS DECIMAL(38,9))) AS DOUBLE) AS refunded
FROM grocery_transactions WHERE quantity < 0 GROUP BY 1, 2
"""

PRICE_VARIATION_BY_PRODUCT_SQL = _q.with_ctes(_q.STAGED) + f"""
SELECT {_SRC_TITLE('product_name')} AS product_name, {_SRC_TITLE('aisle')} AS aisle,
       min(unit_price) AS min_price, max(unit_price) AS max_price,
       count(DISTINCT unit_price) AS distinct_prices, count(DISTINCT {_SRC_TITLE('store_name')}) AS stores
FROM staged WHERE product_name IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_MULTI_AISLE_SQL = f"""
SELECT product_name, aisle, rows, count(*) OVER (PARTITION BY product_name) AS aisles FROM (
  SELECT {_SRC_TITLE('product_name')} AS product_name, {_SRC_TITLE('aisle')} AS aisle, count(*) AS rows
  FROM grocery_transactions WHERE product_name IS NOT NULL AND aisle IS NOT NULL GROUP BY 1, 2)
QUALIFY count(*) OVER (PARTITION BY product_name) >= 2
"""

STORE_NAME_VARIANTS_SQL = f"""
SELECT store_name, spellings, rows, trimmed_name,
       count(*) OVER (PARTITION BY trimmed_name) > 1 AS collides FROM (
  SELECT {_SRC_TITLE('store_name')} AS store_name, count(DISTINCT store_name) AS spellings,
         count(*) AS rows,
         trim(regexp_replace({_SRC_TITLE('store_name')}, '\\s+', ' ', 'g')) AS trimmed_name
  FROM grocery_transactions WHERE store_name IS NOT NULL GROUP BY 1)
"""

NEGATIVE_AMOUNT_LINES_SQL = f"""
SELECT {_SRC_TITLE('store_name')} AS store_name, CAST(try_cast(transaction_date AS TIMESTAMP) AS DATE) AS sale_day,
       CASE WHEN quantity < 0 THEN 'return' ELSE 'over_discount' END AS kind,
       count(*) AS lines, CAST(sum(CAST(final_amount AS DECIMAL(38,9))) AS DOUBLE) AS amount
FROM grocery_transactions WHERE final_amount < 0 GROUP BY 1, 2, 3
"""

AMOUNT_CONSISTENCY_CHECK_SQL = """
SELECT transaction_id, quantity, unit_price, total_amount, discount_amount, final_amount, issue FROM (
  SELECT *, CASE
    WHEN unit_price IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NOT NULL
         AND round(CAST(total_amount AS DECIMAL(38,9)), 2)
             <> round(CAST(unit_price AS DECIMAL(38,9)) * CAST(quantity AS DECIMAL(38,9)), 2)
      THEN 'total_mismatch'
    WHEN total_amount IS NOT NULL AND discount_amount IS NOT NULL AND final_amount IS NOT NULL
         AND round(CAST(final_amount AS DECIMAL(38,9)), 2)
             <> round(CAST(total_amount AS DECIMAL(38,9)), 2) - round(CAST(discount_amount AS DECIMAL(38,9)), 2)
      THEN 'final_mismatch' END AS issue
  FROM grocery_transactions) WHERE issue IS NOT NULL
"""

FACT_PARTITION_STATS_SQL = _q.with_ctes(*_q.MODEL_CTES, _q.CURRENT_FACT) + """
SELECT CAST(transaction_date AS DATE) AS partition_day, count(*) AS rows,
       count(DISTINCT transaction_key) AS keys, max(ingestion_date) AS last_load,
       CAST(sum(final_amount) AS DECIMAL(38,9)) AS net
FROM current_fact GROUP BY 1
"""
