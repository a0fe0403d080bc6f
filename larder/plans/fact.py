"""The sales fact: accepted staged lines with their dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import key_timestamp_text, surrogate_key, title_case, utc_day
from larder.operators.latest import greatest_first, pick_greatest
from larder.plans.names import spelling_titles, with_titles

FACT_COLUMNS = [
    "transaction_key", "customer_key", "store_key", "product_key", "transaction_date",
    "quantity", "unit_price", "total_amount", "discount_amount", "final_amount",
    "loyalty_points", "ingestion_date",
]
KEY_COLUMNS = FACT_COLUMNS[:4]
PARTITION_DAY = "transaction_day"
# What the fact takes from a staged line.
LINE_COLUMNS = ["customer_id", "store_name", "product_name", "aisle", *FACT_COLUMNS[4:]]
# Title-cased names and the customer id that ``with_keys`` can carry along.
NAME_COLUMNS = ["store_name_t", "product_name_t", "aisle_t", "customer_id_t"]
CLUSTER_BY = ["store_key", "product_key"]

# Candidate order of a merge: the first row per key wins.
CANDIDATE_ORDER = [
    "ingestion_date", "final_amount", "total_amount", "discount_amount",
    "unit_price", "quantity", "loyalty_points",
]

REJECT_REASONS = ["null_customer", "null_store", "null_product_or_aisle", "negative_amount"]


def _reject_conditions() -> list:
    return [
        F.col("customer_id").isNull(),
        F.col("store_name").isNull(),
        F.col("product_name").isNull() | F.col("aisle").isNull(),
        F.coalesce(F.col("final_amount") < 0, F.lit(True)),
    ]


def rejection_reason() -> F.Column:
    """The first reason a staged line cannot enter the fact, else NULL."""
    expr = None
    for reason, cond in zip(REJECT_REASONS, _reject_conditions()):
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def accepted(staged: DataFrame) -> DataFrame:
    """Staged lines the fact keeps: every name present, final_amount >= 0."""
    return staged.where(
        F.col("customer_id").isNotNull()
        & F.col("store_name").isNotNull()
        & F.col("product_name").isNotNull()
        & F.col("aisle").isNotNull()
        & (F.col("final_amount") >= 0)
    )


def rejected(staged: DataFrame) -> DataFrame:
    """Staged lines the fact drops, with the first reason that applies."""
    return staged.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def transaction_key() -> F.Column:
    return surrogate_key("customer_id", "store_name", key_timestamp_text("transaction_date"), "product_name", "aisle")


def with_keys(lines: DataFrame, keep_names: bool = False, titles: DataFrame | None = None) -> DataFrame:
    """Add the fact key and the three dimension keys to accepted lines.

    Dimension keys are hashes of the (title-cased) natural values, and each
    dimension is built from a superset of these lines, so looking them up
    by join would find exactly these values; they are computed in place,
    which spares three joins over the largest table. With ``keep_names`` the
    title-cased names and the customer id ride along for reports. ``titles``
    is a stored spelling lookup (see ``names.spelling_titles``); without it
    each line is title-cased in place. Lines of ``one_per_key`` bring their fact key.
    """
    key = F.lower(F.hex("_key")) if "_key" in lines.columns else transaction_key()
    if titles is None:
        titled = lines.select(
            "*",
            title_case("store_name").alias("_store"),
            title_case("product_name").alias("_product"),
            title_case("aisle").alias("_aisle"),
        )
    else:
        titled = with_titles(
            lines, titles, {"store_name": "_store", "product_name": "_product", "aisle": "_aisle"}
        )
    names = (
        [F.col("_store").alias("store_name_t"), F.col("_product").alias("product_name_t"),
         F.col("_aisle").alias("aisle_t"), F.col("customer_id").alias("customer_id_t")]
        if keep_names else []
    )
    return titled.select(
        key.alias("transaction_key"),
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("_store").alias("store_key"),
        surrogate_key("_product", "_aisle").alias("product_key"),
        *FACT_COLUMNS[4:],
        *names,
    )


def resolve_by_lookup(
    lines: DataFrame, dim_customers: DataFrame, dim_stores: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Resolve dimension keys by inner joins on natural values.

    Equivalent to ``with_keys`` when the dimensions cover the lines; used to
    check that equivalence and for dimensions built elsewhere.
    """
    l = lines.select(
        "*",
        title_case("store_name").alias("_store"),
        title_case("product_name").alias("_product"),
        title_case("aisle").alias("_aisle"),
    )
    c = dim_customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    s = dim_stores.select(F.col("store_name").alias("_sname"), "store_key")
    p = dim_products.select(
        F.col("product_name").alias("_pname"), F.col("aisle").alias("_paisle"), "product_key"
    )
    j = (
        l.join(c, l["customer_id"] == c["_cid"], "inner")
        .join(s, F.col("_store") == s["_sname"], "inner")
        .join(p, (F.col("_product") == p["_pname"]) & (F.col("_aisle") == p["_paisle"]), "inner")
    )
    return j.select(
        transaction_key().alias("transaction_key"),
        "customer_key", "store_key", "product_key", *FACT_COLUMNS[4:],
    )


def fact_rows(staged: DataFrame, titles: DataFrame | None = None) -> DataFrame:
    """First build: every accepted line with its keys, duplicates kept."""
    return with_keys(accepted(staged), titles=titles)


NAMED_COLUMNS = ["store_name", "product_name", "aisle"]


def lookup_titles(staged: DataFrame, folder: str) -> DataFrame:
    """The stored title lookup for the name columns of ``staged``."""
    return spelling_titles(staged, NAMED_COLUMNS, folder)


def one_per_key(lines: DataFrame) -> DataFrame:
    """Keep the first staged line per transaction key in candidate order.

    Lines are smaller than fact rows: digests hardly compress, so the other keys are
    added (``with_keys``) to the lines that are left, after the shuffle. The
    transaction key stays with them as the bytes ``_key``.
    """
    keyed = lines.select(F.unhex(transaction_key()).alias("_key"), *LINE_COLUMNS)
    return pick_greatest(keyed, ["_key"], greatest_first(*CANDIDATE_ORDER), LINE_COLUMNS,
                         mostly_unique=True)


def current_fact(
    staged: DataFrame, keep_names: bool = False, titles: DataFrame | None = None
) -> DataFrame:
    """The fact that daily keyed merges of these staged lines converge to.

    Each run keeps the first candidate per key in candidate order, whose
    first term is the load date, and overwrites earlier versions. The key's
    last run therefore holds its greatest line in that order, so the end
    state equals one selection over all accepted lines.
    """
    return with_keys(one_per_key(accepted(staged)), keep_names, titles)


def with_partition_day(fact: DataFrame) -> DataFrame:
    return fact.withColumn(PARTITION_DAY, utc_day("transaction_date"))
