"""Exact global positions and equal-count groups without a one-task window.

A window with no partition (``ntile`` or ``row_number`` over everything)
moves every row into a single task. Here the rows are range-sorted across
tasks, tagged with ``monotonically_increasing_id`` (increasing in sort order,
with the task number in its upper bits) and stored once, so the tags are
fixed. Per-task row counts (one row per task, a size bounded by the number
of tasks) turn a tag into an exact global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TASK_SHIFT = 33


def global_positions(df: DataFrame, order: Sequence[Column], scratch: str) -> DataFrame:
    """``df`` with ``_pos``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column). The tagged
    rows are written to ``scratch`` so both uses below read the same tags.
    """
    spark = df.sparkSession
    tagged = df.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id())
    tagged.write.parquet(scratch)
    tagged = spark.read.parquet(scratch)
    task = F.shiftright(F.col("_tag"), _TASK_SHIFT)
    counts = tagged.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_task",
        (F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    local = F.col("_tag") - F.shiftleft(task, _TASK_SHIFT)
    # One offset row per task: the broadcast is bounded by the task count.
    return (
        tagged.join(F.broadcast(offsets), task == F.col("_task"))
        .withColumn("_pos", F.col("_offset") + local)
        .drop("_tag", "_task", "_offset")
    )


def equal_groups(position: Column, total: Column, groups: int) -> Column:
    """1-based group of a 0-based position when ``total`` rows are split into
    ``groups`` groups as equal as possible, the first ones one row larger."""
    q = F.floor(total / groups)
    r = total - q * groups
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)))
        .otherwise(r + F.floor((position - big) / q))
        .cast("int")
        + 1
    )
