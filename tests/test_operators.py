import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators.history import empty_history, scd2_apply
from larder.operators.latest import greatest_first, pick_greatest
from larder.operators.merge import merge_upsert
from larder.operators.multiset import tuple_counts
from larder.operators.quality import (
    Check, not_null_violations, relationship_violations, run_checks, unique_violations,
)
from larder.operators.ranking import equal_groups, global_positions
from larder.plans.estimates import heavy_hitters


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def kv(spark, pairs):
    return spark.createDataFrame(pairs, "k string, v long")


@pytest.mark.parametrize(
    "target,batch,expected",
    [
        ([("a", 1), ("b", 2)], [("b", None), ("c", 3)], [("a", 1), ("b", None), ("c", 3)]),
        ([("a", 1)], [("c", 3), ("c", 4)], [("a", 1), ("c", 3), ("c", 4)]),
        ([("a", 1), ("a", 2)], [("a", 9)], [("a", 9), ("a", 9)]),
        ([("a", 1)], [], [("a", 1)]),
    ],
)
def test_merge_upsert_rules(spark, target, batch, expected):
    out = merge_upsert(kv(spark, target), kv(spark, batch), "k")
    assert rows(out, "k", "v") == sorted(expected, key=repr)


def test_merge_upsert_fails_on_several_rows_for_one_key(spark):
    with pytest.raises(Exception):
        merge_upsert(kv(spark, [("a", 1)]), kv(spark, [("a", 8), ("a", 9)]), "k").collect()


def test_dedupe_then_merge_keeps_greatest(spark):
    batch = pick_greatest(kv(spark, [("a", 8), ("a", 9)]), ["k"], greatest_first("v"))
    assert rows(merge_upsert(kv(spark, [("a", 1)]), batch, "k"), "k", "v") == [("a", 9)]


def test_pick_greatest_nulls_rank_lowest(spark):
    df = spark.createDataFrame(
        [("x", None, 5), ("x", 1, None), ("x", 1, 3), ("y", None, None), ("y", None, 2), (None, 4, 4)],
        "k string, t long, p long",
    )
    out = pick_greatest(df, ["k"], greatest_first("t", "p"), keep=["t", "p"])
    assert sorted(rows(out, "k", "t", "p"), key=repr) == sorted(
        [("x", 1, 3), ("y", None, 2), (None, 4, 4)], key=repr)


def test_history_runs(spark):
    def src(pairs):
        return spark.createDataFrame(pairs, "customer_id string, loyalty_points long")

    h = empty_history(spark, src([]).schema)
    runs = [
        ("2025-01-01 00:00:00", [("2824", 377), ("1001", None), ("1002", 5)]),
        ("2025-01-02 00:00:00", [("2824", 450), ("1001", None)]),
        ("2025-01-03 00:00:00", [("2824", 450), ("1001", 7), ("1002", 5)]),
        ("2025-01-04 00:00:00", [("2824", 450), ("1001", 7), ("1002", 5)]),
    ]
    for t, pairs in runs:
        h = scd2_apply(h, src(pairs), "customer_id", ["loyalty_points"], t)
        h = spark.createDataFrame(h.collect(), h.schema)
    got = rows(h, "customer_id", "loyalty_points", "dbt_valid_from", "dbt_valid_to")

    def d(day):
        return dt.datetime(2025, 1, day)

    assert sorted(got, key=repr) == sorted([
        ("2824", 377, d(1), d(2)), ("2824", 450, d(2), None),
        ("1001", None, d(1), d(3)), ("1001", 7, d(3), None),
        ("1002", 5, d(1), d(2)), ("1002", 5, d(3), None),
    ], key=repr)
    ids = [r[0] for r in h.select("dbt_scd_id").collect()]
    assert len(set(ids)) == 6
    first = h.where("customer_id = '2824' AND loyalty_points = 377").first()
    import hashlib

    assert first["dbt_scd_id"] == hashlib.md5(b"2824|2025-01-01 00:00:00+00").hexdigest()


def test_quality_checks(spark):
    child = spark.createDataFrame([("a",), ("a",), (None,), ("z",)], "k string")
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    assert not_null_violations(child, "k").count() == 1
    assert rows(unique_violations(child, "k"), "k", "occurrences") == [("a", 2)]
    assert rows(relationship_violations(child, "k", parent, "k"), "k") == [("z",)]
    report = run_checks(spark, [
        Check(1, "child", "k", "not_null"), Check(2, "child", "k", "unique"),
        Check(3, "child", "k", "relationships", "parent", "k"), Check(4, "child", "nope", "not_null"),
        Check(5, "parent", "k", "unique"),
    ], {"child": child, "parent": parent})
    assert rows(report, "check_no", "failures", "status") == [
        (1, 1, "fail"), (2, 1, "fail"), (3, 1, "fail"), (4, None, "error"), (5, 0, "pass")]


def test_global_positions_and_equal_groups_match_a_sort(spark, tmp_path):
    n = 103
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("v"), F.col("id").cast("string").alias("name"))
    df = df.repartition(5)
    out = global_positions(df, [F.desc("v"), F.asc("name")], str(tmp_path / "pos"))
    out = out.withColumn("g", equal_groups(F.col("_pos"), F.lit(n), 5))
    got = sorted((r["v"], r["_pos"], r["g"]) for r in out.collect())
    order = sorted(range(n), key=lambda v: -v)
    sizes = [21, 21, 21, 20, 20]
    expected_group = [g + 1 for g, s in enumerate(sizes) for _ in range(s)]
    assert got == sorted((v, i, expected_group[i]) for i, v in enumerate(order))


def test_heavy_hitters_are_those_with_a_hundredth_of_the_rows(spark):
    values = [("hot",)] * 500 + [("warm",)] * 120 + [("edge",)] * 10 + [("below",)] * 9 + [(f"c{i}",) for i in range(361)] + [(None,)] * 50
    df = spark.createDataFrame(values, "x string").repartition(4)
    assert {tuple(r) for r in heavy_hitters(df, "x").collect()} == {("hot", 500), ("warm", 120), ("edge", 10)}
    assert heavy_hitters(df.where("false"), "x").collect() == []


def test_tuple_counts_treat_nulls_as_equal(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", 1)], "s string, n long")
    b = spark.createDataFrame([("x", None), ("z", 2)], "s string, n long")
    got = rows(tuple_counts(a, b, ["s", "n"]), "s", "n", "l", "r")
    assert sorted(got, key=repr) == sorted([("x", None, 2, 1), ("y", 1, 1, 0), ("z", 2, 0, 1)], key=repr)


def test_upsert_unique_replaces_matches_and_keeps_the_rest(spark):
    from larder.operators.merge import upsert_unique

    out = upsert_unique(kv(spark, [("a", 1), ("b", 2), (None, 0)]), kv(spark, [("b", 5), ("c", 3)]), "k")
    assert rows(out, "k", "v") == sorted([("a", 1), ("b", 5), ("c", 3), (None, 0)], key=repr)


def test_upsert_unique_with_stored_keys_gives_the_same_rows(spark, tmp_path):
    from larder.operators.merge import upsert_unique

    target, batch = kv(spark, [("a", 1), ("b", 2)]), kv(spark, [("b", 5), ("c", 3)])
    assert rows(upsert_unique(target, batch, "k", str(tmp_path / "keys")), "k", "v") == [("a", 1), ("b", 5), ("c", 3)]
    assert [r[0] for r in spark.read.parquet(str(tmp_path / "keys")).collect()] == ["a"]
