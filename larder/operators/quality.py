"""Declarative data-quality checks.

Each check returns its violations; a check passes when there are none.
``run_checks`` evaluates a list of declarations against named models and
reports one row per declaration with its failure count and status.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value of ``column`` held by two or more rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def relationship_violations(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Child rows with a non-NULL ``column`` equal to no ``parent.field``."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_parent_key"], "left_anti"
    )


@dataclass(frozen=True)
class Check:
    check_no: int
    model: str
    column_name: str
    test: str
    to_model: str | None = None
    to_field: str | None = None


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_no", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def declarations_from(df: DataFrame) -> list[Check]:
    """Read check declarations (a small configuration table) into a list."""
    rows = df.select(
        "check_no", "model", "column_name", "test", "to_model", "to_field"
    ).orderBy("check_no").collect()
    return [Check(int(r[0]), r[1], r[2], r[3], r[4], r[5]) for r in rows]


def _failure_counts(checks: Sequence[Check], models: Mapping[str, DataFrame]) -> dict[int, int | None]:
    counts: dict[int, int | None] = {}
    # All not_null checks of one model share one scan.
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        df = models.get(c.model)
        if df is None or c.column_name not in df.columns:
            counts[c.check_no] = None
            continue
        if c.test == "relationships":
            parent = models.get(c.to_model or "")
            if parent is None or (c.to_field or "") not in parent.columns:
                counts[c.check_no] = None
                continue
        by_model.setdefault(c.model, []).append(c)
    for model, group in by_model.items():
        df = models[model]
        nn = [c for c in group if c.test == "not_null"]
        if nn:
            row = df.agg(
                *[F.count_if(F.col(c.column_name).isNull()).alias(f"c{c.check_no}") for c in nn]
            ).first()
            for c in nn:
                counts[c.check_no] = int(row[f"c{c.check_no}"])
        for c in group:
            if c.test == "unique":
                counts[c.check_no] = unique_violations(df, c.column_name).count()
            elif c.test == "relationships":
                counts[c.check_no] = relationship_violations(
                    df, c.column_name, models[c.to_model], c.to_field
                ).count()
            elif c.test != "not_null":
                counts[c.check_no] = None
    return counts


def run_checks(
    spark: SparkSession, checks: Sequence[Check], models: Mapping[str, DataFrame]
) -> DataFrame:
    """One report row per check: failures and 'pass', 'fail' or 'error'.

    A check errors (failures NULL) when its model or column does not exist;
    names are compared exactly. Failing checks never raise.
    """
    counts = _failure_counts(checks, models)
    rows = []
    for c in checks:
        n = counts.get(c.check_no)
        status = "error" if n is None else ("pass" if n == 0 else "fail")
        rows.append((c.check_no, c.model, c.column_name, c.test, n, status))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
