"""Comparing bags of rows.

Rows are compared as whole tuples with NULL equal to NULL. Grouping on the
tuple does exactly that (and treats every NaN alike), so two bags are
compared with one tagged union and one aggregate - no join on nullable
columns and no pairing of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tuple_counts(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per distinct tuple of ``cols``: copies in ``left`` (l) and ``right`` (r)."""
    both = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return both.groupBy(*cols).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r"))


def content_fingerprint(cols: Sequence[str]) -> Column:
    """An order-free digest of a bag of rows: the exact sum of row hashes."""
    h = F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(20,0)")
    return F.sum(h).cast("decimal(38,0)")
