"""Loading extracts into the raw layer.

An extract is stamped with its load metadata, checked against the target's
schema and appended to the target's daily partition. Nothing is collected:
the rows go from the source through the executors to storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_DATE_COLUMN = "ingestion_date"
DAY_COLUMN = "partition_day"


def source_label(table_name: str) -> str:
    return f"postgres_table:{table_name}"


def ingest_metadata(
    df: DataFrame, table_name: str, run_at: str, partition_col: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Stamp a batch with ``_ingested_at`` and ``_source_file``.

    ``run_at`` is the run instant as UTC text, one value for the whole batch.
    ``ingestion_date`` (its UTC day) is added only when ``partition_col`` is
    exactly that name. Same-named columns are overwritten.
    """
    at = F.lit(run_at).cast("timestamp")
    cols = {
        "_ingested_at": at,
        "_source_file": F.lit(label if label is not None else source_label(table_name)),
    }
    if partition_col == LOAD_DATE_COLUMN:
        cols[LOAD_DATE_COLUMN] = F.to_date(at)
    return df.withColumns(cols)


def daily_partitions(batch: DataFrame, column: str | None) -> tuple[DataFrame, str | None]:
    """The batch with the column that puts its rows into daily partitions, and that column's name.

    A date serves as it is. For a time, ``partition_day`` is added, its UTC day,
    and the column keeps its full time. Rows without a value share one
    partition. Other types, and a column that the batch lacks, are refused.
    """
    if column is None:
        return batch, None
    types = {f.name: f.dataType for f in batch.schema.fields}
    if isinstance(types.get(column), T.DateType):
        return batch, column
    if isinstance(types.get(column), (T.TimestampType, T.TimestampNTZType)):
        return batch.withColumn(DAY_COLUMN, F.to_date(F.col(f"`{column}`"))), DAY_COLUMN
    raise SchemaMismatch(f"{column} is neither a date nor a time: {types.get(column)}")


def schema_diff(batch: T.StructType, target: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """Compare columns by exact name: (name, batch type, target type, status).

    Status is 'same', 'added' (batch only), 'missing' (target only) or
    'retyped'. Batch columns come first, in batch order.
    """
    b = {f.name: f.dataType.simpleString() for f in batch.fields}
    t = {f.name: f.dataType.simpleString() for f in target.fields}
    out = []
    for name, bt in b.items():
        if name not in t:
            out.append((name, bt, None, "added"))
        else:
            out.append((name, bt, t[name], "same" if bt == t[name] else "retyped"))
    for name, tt in t.items():
        if name not in b:
            out.append((name, None, tt, "missing"))
    return out


class SchemaMismatch(ValueError):
    """A batch's columns or types differ from the target table's."""


def conform(batch: DataFrame, target: T.StructType) -> DataFrame:
    """The batch in the target's column order; fails on any difference."""
    diff = [d for d in schema_diff(batch.schema, target) if d[3] != "same"]
    if diff:
        raise SchemaMismatch(f"batch does not match the target: {diff}")
    return batch.select(*[f.name for f in target.fields])


def observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Count rows as they are written, without a second pass over the batch."""
    obs = Observation("load")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
