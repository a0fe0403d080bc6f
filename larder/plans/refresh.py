"""The daily refresh: ingest, staging, dimensions, fact merge, history, mart.

``GroceryWarehouse`` binds the generic warehouse to the grocery tables. Each
step reads what earlier steps stored and writes its own table, so a run can
stop after any step and be resumed; a ``RunLog`` records completed steps.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.history import empty_history, scd2_apply
from larder.operators.merge import upsert_unique
from larder.plans import dimensions as dims
from larder.plans import fact as fct
from larder.plans.mart import MART_VIEW_SQL
from larder.plans.staging import RAW_COLUMNS, STAGED_COLUMNS, stage
from larder.sources.ingest import conform, ingest_metadata, observed, source_label
from larder.storage import BRONZE, GOLD, SILVER, RunLog, Warehouse, files

RAW = "raw_grocery_transactions"
STG = "stg_grocery_transactions"
FACT = "fact_grocery_transactions"
HISTORY = "scd_customers"
MART = "mart_sales_summary"
STEPS = ("ingest", "staging", "dimensions", "fact", "history", "mart")
HIGH_WATER_MARK = "larder.high_water_mark"
HISTORY_COLUMNS = [
    "customer_id", "loyalty_points", "dbt_scd_id", "dbt_updated_at", "dbt_valid_from",
    "dbt_valid_to",
]


class RefreshStopped(RuntimeError):
    """Raised when a run is asked to stop before a step."""


class GroceryWarehouse:
    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark

    # -- reads ---------------------------------------------------------
    def raw(self) -> DataFrame:
        return self.wh.read(BRONZE, RAW)

    def staged(self) -> DataFrame:
        return self.wh.read(BRONZE, STG).select(*STAGED_COLUMNS)

    def fact(self) -> DataFrame | None:
        return self.wh.read(SILVER, FACT).select(*fct.FACT_COLUMNS) if self.wh.exists(SILVER, FACT) else None

    def history(self) -> DataFrame | None:
        return self.wh.read(SILVER, HISTORY) if self.wh.exists(SILVER, HISTORY) else None

    def dimension(self, name: str) -> DataFrame:
        return self.wh.read(SILVER, name)

    def mart(self) -> DataFrame:
        return self.wh.read(GOLD, MART)

    # -- steps -----------------------------------------------------------
    def append_raw(self, batch: DataFrame, load_day: str | None = None) -> int:
        """Append rows in raw's layout, all of ``load_day`` if it is given; returns the number appended."""
        if self.wh.exists(BRONZE, RAW):
            batch = conform(batch, self.raw().schema)
        else:
            batch = batch.select(*RAW_COLUMNS)
        counted, obs = observed(batch)
        self.wh.append(BRONZE, RAW, counted, partition_col="ingestion_date", only=load_day)
        return int(obs.get["rows"])

    def ingest(self, extract: DataFrame, source_table: str, run_at: str) -> int:
        """Full extract of ``source_table`` stamped at ``run_at``, appended.

        An extract with the same stamp that raw already holds is not repeated.
        If raw holds another number of its rows, an earlier attempt stopped while
        it wrote them: they are replaced by the whole extract.
        """
        batch = ingest_metadata(extract, source_table, run_at, "ingestion_date")
        if not self.wh.exists(BRONZE, RAW):
            return self.append_raw(batch, run_at[:10])
        raw, day = self.raw(), F.lit(run_at[:10]).cast("date")
        same_load = (F.col("_ingested_at") == F.lit(run_at).cast("timestamp")) & (
            F.col("_source_file") == source_label(source_table))
        held = raw.where((F.col("ingestion_date") == day) & same_load).count()
        if not held:
            return self.append_raw(batch, run_at[:10])
        rows = batch.count()
        if held == rows:
            return 0
        others = raw.where((F.col("ingestion_date") == day) & ~F.coalesce(same_load, F.lit(False)))
        self.wh.replace_partitions(BRONZE, RAW, others.unionByName(conform(batch, raw.schema)), "ingestion_date",
                                   kind="append", emptied=[run_at[:10]])
        return rows

    def restage(self, run_day: str | None = None) -> list:
        """Stage raw days not yet staged, plus ``run_day`` in full.

        Only those ingestion_date partitions of staging are rewritten; a
        retried load on a staged day is picked up by restaging its day. The
        per-day dimension summaries of those days are refreshed with them.
        """
        raw_days = set(self.wh.partition_values(BRONZE, RAW))
        done = set(self.wh.partition_values(BRONZE, STG))
        todo = sorted(d for d in (raw_days - done) | ({run_day} & raw_days) if d is not None)
        if not todo:
            return []
        rows = stage(self.raw().where(F.col("ingestion_date").isin(todo)))
        only = todo[0] if len(todo) == 1 else None
        if self.wh.exists(BRONZE, STG):
            self.wh.replace_partitions(BRONZE, STG, rows, partition_col="ingestion_date", only=only)
        else:
            self.wh.replace(BRONZE, STG, rows, partition_col="ingestion_date", only=only)
        self.summarise_days(todo)
        return todo

    def _summary_path(self, name: str) -> str:
        return f"{self.wh.root}/_summaries/{name}"

    def summarise_days(self, days: list) -> None:
        """Rewrite the dimension summaries of the given load days.

        Summaries are derived data kept outside the catalog; each day's
        partition is replaced as a whole, so re-running is harmless.
        """
        staged = self.staged().where(F.col("ingestion_date").isin(days))
        for name, df in dims.day_summaries(staged).items():
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ingestion_date").parquet(self._summary_path(name)))

    def rebuild_dimensions(self) -> None:
        """Replace the three dimensions, combined from the per-day summaries.

        Equal to building them over every staged row, at the cost of the
        summaries (a few rows per customer, spelling and load day). Staged days
        without a summary get theirs first, whoever staged them.
        """
        names = ("customers", "stores", "products")
        summarised = set.intersection(*(
            {d.split("=", 1)[1] for d in files.child_dirs(self.spark, self._summary_path(n))} for n in names
        ))
        missing = [d for d in self.wh.partition_values(BRONZE, STG) if d is not None and d not in summarised]
        if missing or not summarised:
            self.summarise_days(missing)
        summaries = {n: self.spark.read.parquet(self._summary_path(n)) for n in names}
        for name, df in dims.dimensions_from_summaries(summaries).items():
            self.wh.replace(SILVER, name, df)

    def fact_mark(self):
        """The fact's latest load date; None for an absent or empty fact.

        Each version of the fact carries it as a property, so a run does not
        scan the fact for it; a fact without the property is scanned once.
        """
        if not self.wh.exists(SILVER, FACT):
            return None
        recorded = self.wh.get_property(SILVER, FACT, HIGH_WATER_MARK)
        if recorded is not None:
            return None if recorded == "" else _dt.date.fromisoformat(recorded)
        return self.fact().agg(F.max("ingestion_date")).first()[0]

    def merge_fact(self) -> int:
        """Merge staged rows loaded after the fact's latest load date; returns the number of touched days."""
        mark = self.fact_mark()
        batch = self.staged()
        if mark is not None:
            batch = batch.where(F.col("ingestion_date") > F.lit(mark))
        return self._merge(batch, mark)

    def backfill_fact(self, load_day: _dt.date) -> int:
        """Merge a staged load day that arrived after newer ones; returns the number of touched days.

        Its lines add missing keys and overwrite rows from older loads. Rows from
        the same or a newer load day stay, so the fact ends as if the days had
        come in order, and a repeated backfill changes nothing.
        """
        return self._merge(self.staged().where(F.col("ingestion_date") == F.lit(load_day)), self.fact_mark(), load_day)

    def _merge(self, batch: DataFrame, mark: _dt.date | None, keep_from: _dt.date | None = None) -> int:
        """Upsert the accepted lines of ``batch``, one row per key (candidate order).

        Only the transaction_day partitions that change are rewritten; the key
        contains the sale time, so a key never moves between partitions. Fact
        rows loaded on ``keep_from`` or later are not overwritten.
        """
        titles = fct.lookup_titles(batch, self.wh.scratch("titles"))
        candidates = self._kept(fct.with_partition_day(
            fct.with_keys(fct.one_per_key(fct.accepted(batch)), titles=titles)))
        days, latest = self._days_of(candidates)
        if keep_from is not None and mark is not None and days:
            newer = self._fact_days(days).where(F.col("ingestion_date") >= F.lit(keep_from))
            candidates = self._kept(candidates.join(newer.select("transaction_key"), "transaction_key", "left_anti"))
            days, latest = self._days_of(candidates)
        new_mark = max([m for m in (mark, latest) if m is not None], default=None)
        properties = {HIGH_WATER_MARK: "" if new_mark is None else new_mark.isoformat()}
        if mark is None:
            self.wh.replace(SILVER, FACT, candidates, partition_col=fct.PARTITION_DAY,
                            cluster_by=fct.CLUSTER_BY, kind="incremental", properties=properties,
                                digests=fct.KEY_COLUMNS)
        elif days:
            old = self._fact_days(days)
            merged = upsert_unique(old, candidates.select(*old.columns), "transaction_key", self.wh.scratch("fact-keys"))
            self.wh.replace_partitions(SILVER, FACT, merged, partition_col=fct.PARTITION_DAY,
                                       cluster_by=fct.CLUSTER_BY, kind="incremental", properties=properties,
                                digests=fct.KEY_COLUMNS)
        return len(days)

    def _kept(self, candidates: DataFrame) -> DataFrame:
        """Candidates stored once: several steps read them, and they survive a failed publish."""
        work = self.wh.scratch("fact-candidates")
        candidates.write.option("compression", "zstd").parquet(work)
        return self.spark.read.parquet(work)

    @staticmethod
    def _days_of(candidates: DataFrame) -> tuple[list, _dt.date | None]:
        """The sale days (None for an unknown one) and the latest load day of some fact rows."""
        found = candidates.agg(
            F.collect_set(F.coalesce(F.col(fct.PARTITION_DAY).cast("string"), F.lit(""))).alias("days"),
            F.max("ingestion_date").alias("latest"),
        ).first()
        return [None if d == "" else _dt.date.fromisoformat(d) for d in found["days"]], found["latest"]

    def _fact_days(self, days: list) -> DataFrame:
        day = F.col(fct.PARTITION_DAY)
        within = day.isin([d for d in days if d is not None])
        return self.wh.read(SILVER, FACT).where(within | day.isNull() if None in days else within)

    def fact_as_of(self, load_day: _dt.date) -> DataFrame | None:
        """The kept version of the fact whose latest load day is ``load_day`` or the last one before it."""
        for number in reversed(self.wh.versions(SILVER, FACT)):
            mark = self.wh.version_property(SILVER, FACT, number, HIGH_WATER_MARK)
            if mark and _dt.date.fromisoformat(mark) <= load_day:
                return self.wh.read_version(SILVER, FACT, number).select(*fct.FACT_COLUMNS)
        return None

    def snapshot(self, run_at: str, source: DataFrame | None = None) -> None:
        """One type 2 history run at ``run_at`` over the customer dimension."""
        if source is None:
            source = self.dimension("dim_customers")
        source = source.select("customer_id", "loyalty_points").where(
            F.col("customer_id").isNotNull()
        )
        history = self.history()
        if history is None:
            history = empty_history(self.spark, source.schema)
        updated = scd2_apply(history.select(*HISTORY_COLUMNS), source, "customer_id",
                             ["loyalty_points"], run_at, hard_deletes=True)
        self.wh.replace(SILVER, HISTORY, updated, kind="snapshot")

    def publish_mart(self) -> None:
        """Create the mart view once; it reads the current fact and dimensions."""
        self.wh.create_view(
            GOLD, MART,
            MART_VIEW_SQL.format(
                fact=self.wh.name(SILVER, FACT),
                stores=self.wh.name(SILVER, "dim_stores"),
                products=self.wh.name(SILVER, "dim_products"),
            ),
        )

    # -- a whole run -------------------------------------------------------
    def run(
        self,
        run_at: str,
        extract: DataFrame | None = None,
        source_table: str = "grocery_transactions",
        steps: Sequence[str] = STEPS,
        stop_before: str | None = None,
        save_catalog: bool = False,
    ) -> None:
        """One refresh at instant ``run_at``, skipping steps already done.

        ``extract`` is the source's full extract (None when the raw rows of
        the run are already appended). Steps completed by an earlier attempt
        of the same run are read from the run log and skipped. With
        ``save_catalog`` each step's tables can be reopened by a later driver.
        """
        log = RunLog(self.spark, self.wh.root, run_at.replace(" ", "T").replace(":", ""))
        run_day = run_at[:10]
        actions = {
            "ingest": lambda: extract is not None and self.ingest(extract, source_table, run_at),
            "staging": lambda: self.restage(run_day),
            "dimensions": self.rebuild_dimensions,
            "fact": self.merge_fact,
            "history": lambda: self.snapshot(run_at),
            "mart": self.publish_mart,
        }
        for step in STEPS:
            if step not in steps:
                continue
            if step == stop_before:
                raise RefreshStopped(step)
            if log.done(step):
                continue
            actions[step]()
            if save_catalog:
                self.wh.save_catalog()
            log.mark(step)


def load_days(raw: DataFrame) -> list:
    """The distinct load days of a raw table, in order (a short list)."""
    return [r[0] for r in raw.select("ingestion_date").distinct().orderBy("ingestion_date").collect()]


def replay(
    gw: GroceryWarehouse, raw: DataFrame, steps: Sequence[str] = STEPS, after_run=None,
    days: list | None = None,
) -> None:
    """Re-run the refresh for every load day of ``raw``, in order.

    Run d appends raw's rows of day d as they are and runs at d 03:00 UTC,
    so it sees exactly the rows loaded on or before d.
    """
    for d in days if days is not None else load_days(raw):
        if "ingest" in steps:
            gw.append_raw(raw.where(F.col("ingestion_date") == F.lit(d)), d.isoformat())
        gw.run(f"{d.isoformat()} 03:00:00", steps=[s for s in steps if s != "ingest"])
        if after_run is not None:
            after_run(d)


def open_refresh_warehouse(spark: SparkSession, label: str) -> GroceryWarehouse:
    from larder.plans.models import run_warehouse

    return GroceryWarehouse(run_warehouse(spark, label))
