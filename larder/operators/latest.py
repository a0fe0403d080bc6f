"""Top-one-per-key selection as an aggregate.

Choosing one row per key is written as ``max(struct(rank, values))`` rather
than ``row_number()`` over a window. The aggregate combines map-side before
the shuffle, so a key holding a large share of the rows (a house account,
a retried load) costs one partial row per task instead of one sorted
partition holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greatest_first(*cols: str) -> list[str]:
    """Rank terms for 'each descending, NULL last': structs compare field by field, NULL lowest."""
    return list(cols)


def pick_greatest(
    df: DataFrame,
    keys: Sequence[str],
    rank: Sequence[str],
    keep: Sequence[str] | None = None,
    mostly_unique: bool = False,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a key): the greatest by ``rank``.

    ``rank`` names orderable columns compared left to right, greatest wins;
    build it with ``greatest_first``. Every column is shuffled once, whether it
    ranks, is kept, or both. Rows equal on the whole rank are
    resolved by the kept values themselves, so the choice is deterministic.
    Where keys are ``mostly_unique``, rows are shuffled before they are grouped:
    grouping each part first would sort, and on large parts spill, all of its
    rows without making them fewer.
    Returns ``keys`` followed by ``keep`` (default: every other column).
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    packed = F.struct(*rank, *[c for c in keep if c not in rank])
    if mostly_unique:
        df = df.repartition(*keys)
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])
