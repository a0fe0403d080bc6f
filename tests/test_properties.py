"""Properties of the merge, the history and the mart."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.operators.history import empty_history, scd2_apply
from larder.operators.merge import upsert_unique
from larder.plans import pipeline_jobs
from larder.plans.models import mart_sales_summary, staged
from larder.plans import fact as fct

KEYS = st.sampled_from(["a", "b", "c", "d", "e"])
UNIQUE_ROWS = st.dictionaries(KEYS, st.integers(-5, 5), max_size=5)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, mapping):
    return spark.createDataFrame(sorted(mapping.items()), "k string, v long")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SLOW
@given(target=UNIQUE_ROWS, batch=UNIQUE_ROWS)
def test_unique_upsert_is_idempotent_and_keyed(spark, target, batch):
    t, b = frame(spark, target), frame(spark, batch)
    once = upsert_unique(t, b, "k")
    twice = upsert_unique(once, b, "k")
    assert bag(once) == bag(twice)
    assert dict(bag(once)) == {**target, **batch}


@SLOW
@given(source=st.dictionaries(KEYS, st.one_of(st.none(), st.integers(0, 3)), max_size=5))
def test_an_unchanged_snapshot_adds_nothing(spark, source):
    src = spark.createDataFrame(sorted(source.items()), "customer_id string, loyalty_points long")
    h1 = scd2_apply(empty_history(spark, src.schema), src, "customer_id", ["loyalty_points"],
                    "2025-01-01 00:00:00")
    h1 = spark.createDataFrame(h1.collect(), h1.schema)
    h2 = scd2_apply(h1, src, "customer_id", ["loyalty_points"], "2025-01-02 00:00:00")
    assert bag(h1) == bag(h2)


def test_history_has_one_open_version_and_no_overlaps(spark, tiny):
    h = pipeline_jobs.scd_customers_snapshot(spark, tiny)
    assert h.where("dbt_valid_to IS NULL").groupBy("customer_id").count().where("count > 1").count() == 0
    a, b = h.alias("a"), h.alias("b")
    overlaps = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id"))
                      & (F.col("a.dbt_scd_id") != F.col("b.dbt_scd_id"))
                      & (F.col("a.dbt_valid_from") < F.coalesce(F.col("b.dbt_valid_to"), F.lit("9999-01-01").cast("timestamp")))
                      & (F.col("b.dbt_valid_from") < F.coalesce(F.col("a.dbt_valid_to"), F.lit("9999-01-01").cast("timestamp"))))
    assert overlaps.count() == 0


def test_mart_totals_equal_fact_totals(spark, tiny):
    mart = mart_sales_summary(spark, tiny)
    fact = fct.current_fact(staged(spark, tiny))
    m = mart.agg(F.sum("total_transactions"), F.sum("net_revenue"), F.sum("total_items_sold")).first()
    f = fact.agg(F.count(F.lit(1)), F.sum("final_amount"), F.sum("quantity")).first()
    assert m[0] == f[0] and m[1] == f[1] and m[2] == f[2]
