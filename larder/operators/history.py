"""Type 2 history ('check' strategy) as joins.

A history row carries the key, the tracked columns and four bookkeeping
columns: ``dbt_scd_id``, ``dbt_updated_at``, ``dbt_valid_from`` and
``dbt_valid_to`` (NULL while the version is open). Intervals are half-open
and use the run instant, not the time of the business event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.keys import key_timestamp_text

BOOKKEEPING = ["dbt_scd_id", "dbt_updated_at", "dbt_valid_from", "dbt_valid_to"]


def empty_history(spark, source_schema: T.StructType) -> DataFrame:
    fields = list(source_schema.fields) + [
        T.StructField("dbt_scd_id", T.StringType()),
        T.StructField("dbt_updated_at", T.TimestampType()),
        T.StructField("dbt_valid_from", T.TimestampType()),
        T.StructField("dbt_valid_to", T.TimestampType()),
    ]
    return spark.createDataFrame([], T.StructType(fields))


def _version_id(key: str, run_at) -> F.Column:
    return F.md5(
        F.concat(
            F.coalesce(F.col(key).cast("string"), F.lit("")),
            F.lit("|"),
            F.coalesce(key_timestamp_text(run_at), F.lit("")),
        )
    )


def scd2_apply(
    history: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    run_at,
    hard_deletes: bool = True,
) -> DataFrame:
    """One snapshot run at instant ``run_at`` (UTC text or a timestamp column).

    ``source`` must hold one row per key. Rows with a NULL key are left out
    of history. Closed versions pass through untouched; only open versions
    meet the source, in one full outer join on the key.
    """
    t = F.lit(run_at).cast("timestamp") if isinstance(run_at, str) else run_at
    cols = [key, *tracked]
    closed = history.where(F.col("dbt_valid_to").isNotNull())
    open_rows = history.where(F.col("dbt_valid_to").isNull())
    src = source.where(F.col(key).isNotNull()).select(
        *[F.col(c).alias(f"_s_{c}") for c in cols]
    )
    j = open_rows.join(src, open_rows[key] == src[f"_s_{key}"], "full_outer")
    has_open = F.col(key).isNotNull()
    has_src = F.col(f"_s_{key}").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))

    # Open versions: unchanged, closed at t (changed or deleted), or kept.
    close_now = has_open & ((has_src & ~same) | (~has_src & F.lit(hard_deletes)))
    old = j.where(has_open).select(
        *cols,
        "dbt_scd_id",
        "dbt_updated_at",
        "dbt_valid_from",
        F.when(close_now, t).otherwise(F.col("dbt_valid_to")).alias("dbt_valid_to"),
    )
    # New versions: a key with no open version, or one whose values changed.
    opened = j.where(has_src & (~has_open | ~same)).select(
        *[F.col(f"_s_{c}").alias(c) for c in cols]
    )
    new = opened.select(
        *cols,
        _version_id(key, t).alias("dbt_scd_id"),
        t.alias("dbt_updated_at"),
        t.alias("dbt_valid_from"),
        F.lit(None).cast("timestamp").alias("dbt_valid_to"),
    )
    out_cols = [*cols, *BOOKKEEPING]
    return closed.select(*out_cols).unionByName(old.select(*out_cols)).unionByName(new)
