"""Approximate reports stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from larder.plans import estimates
from larder.plans.models import staged
from larder.plans.reports import named_fact


def test_distinct_customers_within_bounds(spark, tiny):
    est = estimates.approx_distinct_customers_by_store_day(spark, tiny)
    exact = named_fact(spark, tiny).where(F.col("day").isNotNull()).groupBy("store_name", "day").agg(
        F.count_distinct("customer_key").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, ["store_name", "day"]).collect()
    assert len(rows) == est.count() == exact.count()
    errors = [abs(r.customers_estimate - r.exact) / r.exact for r in rows]
    assert all(r.lines == r.n for r in rows)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_values_near_their_rank(spark, tiny):
    est = {r.store_name: r for r in estimates.approx_final_amount_quantiles_by_store(spark, tiny).collect()}
    values = {}
    for r in named_fact(spark, tiny).select("store_name", "final_amount").collect():
        values.setdefault(r.store_name, []).append(r.final_amount)
    for store, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[store].lines == n
        for q, got in ((0.5, est[store].p50), (0.9, est[store].p90), (0.99, est[store].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_heavy_hitters_are_complete_and_accurate(spark, tiny):
    s = staged(spark, tiny)
    latest = s.agg(F.max("ingestion_date")).first()[0]
    from larder.functions import title_case

    names = s.where((F.col("ingestion_date") == latest) & F.col("product_name").isNotNull())
    exact = {r[0]: r[1] for r in names.groupBy(title_case("product_name")).count().collect()}
    n = sum(exact.values())
    got = {r.product_name: r.lines_estimate for r in estimates.approx_heavy_hitter_products(spark, tiny).collect()}
    for product, count in exact.items():
        if count >= 0.01 * n:
            assert product in got
    for product, estimate in got.items():
        assert exact[product] >= 0.009 * n
        assert abs(estimate - exact[product]) <= 0.001 * n
