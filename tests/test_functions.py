import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions import (
    id_text, key_timestamp_text, money, nearest_long, round_cents, surrogate_key, title_case,
)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()[0]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("corner-shop EAST", "Corner-Shop East"),
        ("fresh&go", "Fresh&Go"),
        ("a_b.c", "A_B.C"),
        ("o'neil foods", "O'neil Foods"),
        ("7UP x", "7up X"),
        ("", ""),
        (None, None),
        ("ßtraße market", "ßtraße Market"),
        ("  padded  name ", "  Padded  Name "),
        ("GRÜNE ecke", "Grüne Ecke"),
        ("café corner", "Café Corner"),
        ("(east)/west|x", "(East)/West|X"),
    ],
)
def test_title_case(spark, raw, expected):
    assert one(spark, title_case("s"), raw, "s string") == expected


@pytest.mark.parametrize(
    "parts,expected",
    [
        (["2824"], "b030afbb3a8af8fb0759241c97466ee4"),
        ([None], "f14cc5cdce0420f4a5a6b6d9d7b85f39"),
        (["Corner-Shop East"], "bce6c04df2f43bf7bc4ce00c8caffed5"),
        (["Onions", "Produce"], "0101501378b7a4fca2d1c9d727bcffac"),
        (["Onions", None], "cfbe33eb94a45c4ba4b7902b52ddd21f"),
    ],
)
def test_surrogate_key(spark, parts, expected):
    ddl = ", ".join(f"c{i} string" for i in range(len(parts)))
    df = spark.createDataFrame([tuple(parts)], ddl)
    assert df.select(surrogate_key(*df.columns)).first()[0] == expected


def test_fact_key_of_an_edge_row(spark):
    df = spark.createDataFrame(
        [("2824", "corner-shop EAST", "2025-01-02 10:00:00", "onions", "produce")],
        "c string, s string, t string, p string, a string",
    )
    key = surrogate_key("c", "s", key_timestamp_text(F.col("t").cast("timestamp")), "p", "a")
    assert df.select(key).first()[0] == "ba86208f4640b05de33832cffbd3355b"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-01-02 10:00:00", "2025-01-02 10:00:00+00"),
        ("2025-01-02 10:00:00.120", "2025-01-02 10:00:00.120+00"),
        ("2025-01-02 10:00:00.123456", "2025-01-02 10:00:00.123456+00"),
        ("2025-01-02T10:00:00.000100Z", "2025-01-02 10:00:00.000100+00"),
        (None, None),
    ],
)
def test_key_timestamp_text(spark, text, expected):
    assert one(spark, key_timestamp_text(F.col("t").cast("timestamp")), text, "t string") == expected


def test_nearest_long_rounds_halves_away(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.25,), (None,)], "q double")
    assert [r[0] for r in df.select(nearest_long("q")).collect()] == [3, -3, 0, None]


def test_id_text_drops_whole_fraction(spark):
    assert one(spark, id_text("x"), 2824.0, "x double") == "2824"


def test_money_keeps_nine_places_and_rejects_nan(spark):
    from decimal import Decimal

    assert one(spark, money("x"), 1.03, "x double") == Decimal("1.030000000")
    with pytest.raises(Exception):
        one(spark, money("x"), float("nan"), "x double")


def test_round_cents_halves_away(spark):
    from decimal import Decimal

    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),)], "x decimal(38,9)")
    assert [r[0] for r in df.select(round_cents("x")).collect()] == [Decimal("1.01"), Decimal("-1.01")]


def test_utc_parsing_of_every_text_form(spark):
    forms = ["2025-01-01 07:00:00", "2025-01-01T07:00:00", "2025-01-01 07:00:00.000",
             "2025-01-01 07:00:00.000000", "2025-01-01T07:00:00Z", "2025-01-01 07:00:00+00:00"]
    df = spark.createDataFrame([(f,) for f in forms] + [("2025-01-01",)], "t string")
    got = [r[0] for r in df.select(F.col("t").cast("timestamp")).collect()]
    assert got[:-1] == [dt.datetime(2025, 1, 1, 7, 0)] * len(forms)
    assert got[-1] == dt.datetime(2025, 1, 1)
