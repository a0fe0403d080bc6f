"""Dimension lookups.

No broadcast hint is forced: a dimension can grow with the data (customers
do), so the choice is left to Spark's size check. With adaptive execution
on, the join becomes a broadcast hash join at run time once the measured
size of the dimension side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
and stays a sort-merge join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup(facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Attach the dimension's columns to each fact row by surrogate key."""
    return facts.join(dimension, key, how)
