"""A current copy of a keyed source, kept by extracting only new and changed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.storage import BRONZE, Warehouse

CHANGE_MARK = "larder.change_mark"
#: Consecutive keys that share a partition of the copy: what one run rewrites together.
BLOCK_ROWS = 1_000_000
BLOCK = "key_block"
_MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class SourceCopy:
    """The copy, its log of extracts and the greatest change time of all earlier runs.

    ``key`` is the source's line number (a long), ``changed`` the time of a line's
    last change. The change mark belongs to the version of the copy that it
    describes, so both are published together.
    """

    def __init__(self, wh: Warehouse, table: str, key: str, changed: str):
        self.wh, self.table, self.key, self.changed = wh, table, key, changed

    def rows(self) -> DataFrame:
        return self.wh.read(BRONZE, self.table).drop(BLOCK)

    def log(self) -> DataFrame:
        """The rows that each run took."""
        return self.wh.spark.read.parquet(self._log_folder())

    def _log_folder(self) -> str:
        return f"{self.wh.location(BRONZE, self.table)}_extracts"

    def run(self, source: DataFrame, run_at: str) -> int:
        """Bring the copy up to ``source`` as it stands at ``run_at``; returns the number of lines taken.

        A line is taken, with all its rows, if the copy lacks its key or one of
        its rows changed after the mark. Lines that the source no longer has
        leave the copy. Of lines that stay, only key and change time are read.
        A repeated run takes nothing.
        """
        key = F.col(self.key)
        lines = source.groupBy(self.key).agg(F.max(self.changed).alias("latest"))
        mark = self.wh.get_property(BRONZE, self.table, CHANGE_MARK) if self.wh.exists(BRONZE, self.table) else None
        if mark is None:
            known = lines.select(key.alias("known")).limit(0)
        else:
            known = self.rows().select(key.alias("known")).distinct()
        moved = lines.join(known, key == F.col("known"), "full").select(
            F.coalesce(key, F.col("known")).alias("moved"), key.isNull().alias("gone"), "latest",
            (F.col("known").isNull() | (F.col("latest") > F.lit(mark).cast("timestamp"))).alias("due"),
        ).where("gone OR due")
        work = self.wh.scratch("moved-lines")
        moved.write.parquet(work)
        moved = self.wh.spark.read.parquet(work)
        found = moved.agg(
            F.count_if("due").alias("taken"), F.date_format(F.max("latest"), _MICROS).alias("latest"),
            F.collect_set(self._block(F.col("moved"))).alias("blocks"),  # one number for every BLOCK_ROWS keys
        ).first()
        if mark is not None and not found.blocks:
            return 0
        taken = source.join(moved.where("due"), key == F.col("moved"), "left_semi").withColumn(
            "extracted_at", F.lit(run_at).cast("timestamp"))
        taken = self._logged(taken, run_at)
        rows = taken
        if mark is not None:
            touched = self.wh.read(BRONZE, self.table).where(F.col(BLOCK).isin(found.blocks)).drop(BLOCK)
            rows = touched.join(moved, key == F.col("moved"), "left_anti").unionByName(taken)
        latest = max(m for m in (mark, found.latest, "") if m is not None)
        self.wh.replace_partitions(BRONZE, self.table, rows.withColumn(BLOCK, self._block(key)), BLOCK,
                                   properties={CHANGE_MARK: latest}, emptied=found.blocks)
        return found.taken

    @staticmethod
    def _block(key):
        return F.floor(key / BLOCK_ROWS).cast("long")

    def _logged(self, taken: DataFrame, run_at: str) -> DataFrame:
        """The taken rows as written to the log; a restarted run replaces its own entry."""
        folder = f"{self._log_folder()}/run={run_at.replace(' ', 'T').replace(':', '')}"
        taken.write.mode("overwrite").parquet(folder)
        return self.wh.spark.read.schema(taken.schema).parquet(folder)
