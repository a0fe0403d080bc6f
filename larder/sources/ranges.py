"""Range-split extraction of a table that is not behind JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranged_extract(df: DataFrame, split_column: str, partitions: int = 8) -> DataFrame:
    """All rows of ``df`` read as ``partitions`` ranges of a numeric column.

    Each range is its own scan with its bounds pushed to the reader, plus one
    scan for NULLs of the split column. The ranges cover the column's span
    with no gap or overlap, so their union is exactly the table.
    """
    lo, hi = df.agg(F.min(split_column), F.max(split_column)).first()
    c = F.col(split_column)
    conds = []
    if lo is not None:
        lo, hi = int(lo), int(hi)
        step = max(1, -(-(hi - lo + 1) // partitions))
        for i in range(partitions):
            start = lo + i * step
            cond = c >= F.lit(start)
            if i < partitions - 1:
                cond = cond & (c < F.lit(start + step))
            conds.append(cond)
    conds.append(c.isNull())
    out = df.where(conds[0])
    for cond in conds[1:]:
        out = out.unionByName(df.where(cond))
    return out
