"""Title case looked up per distinct spelling instead of computed per line.

Title casing is string work (tokenise, re-case, join); a table holds far
fewer distinct spellings than lines. The spellings of the wanted columns
are collected in one aggregate, title-cased once, stored, and joined back.
Stored, the lookup's true size is known to the planner: below
``spark.sql.autoBroadcastJoinThreshold`` it is broadcast, above it the join
is a shuffle join - the size check is Spark's own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import title_case


def spelling_titles(df: DataFrame, cols: Sequence[str], folder: str) -> DataFrame:
    """Store (spelling, title) for every distinct non-NULL value of ``cols``."""
    spellings = (
        df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .distinct()
    )
    spellings.select("spelling", title_case("spelling").alias("title")).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def with_titles(df: DataFrame, titles: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add, for each ``source -> target`` pair, the title case of ``source``."""
    for source, target in columns.items():
        lookup = titles.select(F.col("spelling").alias(f"_sp_{target}"), F.col("title").alias(target))
        df = df.join(lookup, df[source] == lookup[f"_sp_{target}"], "left").drop(f"_sp_{target}")
    return df
