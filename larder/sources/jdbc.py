"""JDBC sources and sinks.

A full extract is read in parallel ranges of a numeric column. Spark's
first range also takes the rows whose split column is NULL, so no row is
lost or read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Drop and recreate ``table`` with the rows of ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def full_extract(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Every row and column of ``table``; parallel when ``split_column`` is given.

    The split bounds come from one MIN/MAX query; Spark then reads
    ``partitions`` ranges concurrently.
    """
    props = dict(properties or {})
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b",
        properties=props,
    ).first()
    if bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=split_column, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
        numPartitions=partitions, properties=props,
    )
