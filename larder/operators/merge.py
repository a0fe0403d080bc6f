"""Keyed upsert of a batch into a target, without MERGE INTO.

Rules, for a key column k:

* target rows whose key is absent from the batch stay as they are;
* batch rows whose key is absent from the target are all inserted;
* one batch row matching several target rows replaces each of them;
* several batch rows matching one existing key fail the merge.

Both sides are tagged, unioned and shuffled once on the key; a window over
the key decides each row's fate. NULL keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



class MergeConflict(RuntimeError):
    """Several batch rows carry a key that already exists in the target."""


def merge_upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``key`` under the rules above."""
    cols = target.columns
    tagged = target.select(*cols, F.lit(0).alias("_from_batch")).unionByName(
        batch.select(*cols, F.lit(1).alias("_from_batch"))
    )
    w = Window.partitionBy(key)
    with_counts = tagged.select(
        "*",
        F.sum("_from_batch").over(w).alias("_nb"),
        F.sum(1 - F.col("_from_batch")).over(w).alias("_nt"),
        F.max(
            F.when(F.col("_from_batch") == 1, F.struct(*[F.col(c) for c in cols]))
        ).over(w).alias("_batch_row"),
    )
    null_key = F.col(key).isNull()
    conflict = (~null_key) & (F.col("_nb") > 1) & (F.col("_nt") > 0)
    checked = with_counts.withColumn(
        "_from_batch",
        F.when(
            conflict,
            F.raise_error(F.concat(F.lit("merge conflict on key "), F.col(key).cast("string"))),
        ).otherwise(F.col("_from_batch")),
    )
    is_batch = F.col("_from_batch") == 1
    kept_target = (~is_batch) & (null_key | (F.col("_nb") == 0))
    updated_target = (~is_batch) & (~null_key) & (F.col("_nb") == 1)
    inserted = is_batch & (null_key | (F.col("_nt") == 0))
    out = checked.where(kept_target | updated_target | inserted)
    return out.select(
        *[
            F.when(updated_target, F.col(f"_batch_row.{c}")).otherwise(F.col(c)).alias(c)
            for c in cols
        ]
    )


def upsert_unique(target: DataFrame, batch: DataFrame, key: str, scratch: str | None = None) -> DataFrame:
    """Upsert where both sides already hold one row per key.

    Every batch row replaces the target row with its key; other target rows
    stay. With unique keys that is the batch plus the target rows whose key
    the batch lacks: one anti join, each side shuffled once on the key. With
    the new folder ``scratch`` only the keys are shuffled, and those that stay
    are stored there; where they are few, the target's rows stay in place.
    """
    cols = target.columns
    keys = batch.select(F.col(key).alias("_k"))
    if scratch is None:
        kept = target.join(keys, target[key] == keys["_k"], "left_anti")
    else:
        own = target.select(key)
        own.join(keys, own[key] == keys["_k"], "left_anti").select(F.col(key).alias("_k")).write.parquet(scratch)
        staying = target.sparkSession.read.parquet(scratch)
        kept = target.join(staying, target[key] == staying["_k"], "left_semi")
    return kept.select(*cols).unionByName(batch.select(*cols))
