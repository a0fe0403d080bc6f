"""A layered warehouse in the Spark catalog.

Each layer (bronze, silver, gold) is a database. The rows are external Parquet
files under ``root/<layer>/<table>/``. Every write goes to a folder of its own;
one catalog statement publishes it after the write has succeeded, so readers
never see a half-written table and a failed job leaves the previous one:

* a table without partitions moves its location to the new folder;
* a partitioned table is a view over its latest *version*. A version is a
  catalog table of its own whose partitions lie in the folders they were written
  to, so a version that changes a few days shares the other days' files with
  the one before it. The view moves from version to version; earlier ones can
  still be read (``read_version``);
* ``append`` adds rows to the current version, wherever its partitions lie.

A session's catalog can end with its driver. The parts of every version are
therefore kept in the warehouse folder, ``save_catalog`` adds the definitions of
other tables and views, and ``reopen`` registers them all in a new driver.

``prefix`` is an environment prefix for the database names (as a deployment
might use ``dev_`` or a ticket number), so several warehouses can share one
catalog without colliding.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.storage import files

BRONZE = "bronze_transactions"
SILVER = "silver_transactions"
GOLD = "gold_transactions"
LAYERS = (BRONZE, SILVER, GOLD)
VERSIONS = "table_versions"  # the database of the versions of partitioned tables
KIND_PROPERTY = "larder.kind"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _ddl(schema: T.StructType, skip: Sequence[str] = ()) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip
    )


def _literal(value: str, data_type: T.DataType) -> str:
    if value == NULL_PARTITION:
        return "NULL"
    if isinstance(data_type, T.DateType):
        return f"DATE'{value}'"
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return value
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._changed: set[tuple[str, str]] = set()  # since the catalog was last saved
        for layer in (*LAYERS, VERSIONS):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}`")

    # -- names -----------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def _fresh_folder(self, layer: str, table: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.location(layer, table)}/w-{stamp}-{uuid.uuid4().hex[:8]}"

    # -- versions of partitioned tables --------------------------------------
    def _version_name(self, layer: str, table: str, number: int) -> str:
        return self.name(VERSIONS, f"{layer}__{table}__v{number:08d}")

    def version(self, layer: str, table: str) -> int | None:
        """The number of the version that readers see; None for a table without partitions."""
        if not self.exists(layer, table):
            return None
        definition = self.spark.sql(f"SHOW CREATE TABLE {self.name(layer, table)}").first()[0]
        found = re.search(rf"{layer}__{table}__v(\d+)", definition)
        return int(found[1]) if found else None

    def _stored(self, layer: str, table: str) -> str:
        """What rows are added to and properties are kept on: the current version, or the table itself."""
        number = self.version(layer, table)
        return self.name(layer, table) if number is None else self._version_name(layer, table, number)

    def _entry(self, layer: str, table: str, number: int) -> dict:
        return json.loads(files.read_text(self.spark, f"{self._saved(layer, table)}/v{number:08d}/entry.json"))

    def _folders(self, entry: Mapping) -> dict[str, str]:
        """Where each partition of a version lies, days appended since it was published included."""
        folders = dict(entry["partitions"])
        if entry["kind"] == "append":
            for day in files.child_dirs(self.spark, entry["location"]):
                folders.setdefault(day, f"{entry['location']}/{day}")
        return folders

    def _partition_folders(self, layer: str, table: str) -> dict[str, str]:
        number = self.version(layer, table)
        return {} if number is None else self._folders(self._entry(layer, table, number))

    def _register(self, layer: str, table: str, number: int, entry: Mapping) -> str:
        """Create the catalog table of a version unless it is there."""
        name = self._version_name(layer, table, number)
        if self.spark.catalog.tableExists(name):
            return name
        properties = "".join(f", '{k}' = '{v}'" for k, v in entry["properties"].items())
        column = entry["partition_col"]
        self.spark.sql(
            f"CREATE TABLE {name} ({entry['columns']}) USING parquet PARTITIONED BY (`{column}`) "
            f"LOCATION '{entry['location']}' TBLPROPERTIES ('{KIND_PROPERTY}' = '{entry['kind']}'{properties})"
        )
        dtype = self.spark.table(name).schema[column].dataType
        parts = [
            f"PARTITION (`{column}` = {_literal(unquote(day.split('=', 1)[1]), dtype)}) LOCATION '{folder}'"
            for day, folder in entry["partitions"].items()
        ]
        if parts:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(parts))
        return name

    def _publish(self, layer, table, schema, partition_col, kind, location, partitions, properties) -> None:
        """Register a new version, then let the table's view read it."""
        folder = self._saved(layer, table)
        number = max([int(v[1:]) for v in files.child_dirs(self.spark, folder)], default=-1) + 1
        entry = {
            "columns": _ddl(schema), "partition_col": partition_col, "kind": kind, "location": location,
            "partitions": partitions, "properties": dict(properties or {}),
        }
        files.write_text(self.spark, f"{folder}/v{number:08d}/entry.json", json.dumps(entry))
        self._show(layer, table, self._register(layer, table, number, entry), kind)

    def _show(self, layer: str, table: str, version: str, kind: str) -> None:
        name = self.name(layer, table)
        if self.exists(layer, table):
            self.spark.sql(f"ALTER VIEW {name} AS SELECT * FROM {version}")  # one change of the catalog
        else:
            self.spark.sql(f"CREATE VIEW {name} TBLPROPERTIES ('{KIND_PROPERTY}' = '{kind}') AS SELECT * FROM {version}")

    def versions(self, layer: str, table: str) -> list[int]:
        """The numbers of the kept versions of a partitioned table, oldest first."""
        current = self.version(layer, table)
        numbers = [int(v[1:]) for v in files.child_dirs(self.spark, self._saved(layer, table))]
        return [n for n in numbers if current is not None and n <= current]

    def version_property(self, layer: str, table: str, number: int, key: str) -> str | None:
        return self._entry(layer, table, number)["properties"].get(key)

    def read_version(self, layer: str, table: str, number: int) -> DataFrame:
        """The rows of a partitioned table as one of its versions held them."""
        return self.spark.table(self._register(layer, table, number, self._entry(layer, table, number)))

    @staticmethod
    def _layout(df: DataFrame, partition_col, cluster_by, digests=()):
        if partition_col:
            # REBALANCE groups rows of a partition value into the same tasks,
            # so each day is written as few files; adaptive execution splits
            # a day that is far larger than the advisory size across several
            # tasks and merges small ones, without a sampling pass.
            # Digests don't compress, so they travel as bytes, half their size.
            df = df.withColumns({c: F.unhex(c) for c in digests}).hint("rebalance", partition_col)
            df = df.withColumns({c: F.lower(F.hex(c)) for c in digests})
            return df.sortWithinPartitions(partition_col, *cluster_by)
        if cluster_by:
            return df.sortWithinPartitions(*cluster_by)
        return df

    # -- writes ------------------------------------------------------------
    def _written(self, layer, table, df: DataFrame, partition_col: str, cluster_by, digests=(), only: str | Sequence[str] | None = None) -> dict[str, str]:
        """Write rows to a new folder; returns the folder of each partition."""
        folder = self._fresh_folder(layer, table)
        if only is not None:
            # Every task writes to one partition at a time: there is nothing to shuffle or sort.
            values = [only] if isinstance(only, str) else only
            parts = {f"{partition_col}={v}": F.col(partition_col) == F.lit(v).cast(df.schema[partition_col].dataType) for v in values}
            for day, held in parts.items():
                rows = df if len(parts) == 1 else df.where(held)
                rows.drop(partition_col).write.option("compression", "zstd").mode("errorifexists").parquet(f"{folder}/{day}")
            return {day: f"{folder}/{day}" for day in parts}
        laid = self._layout(df, partition_col, cluster_by, digests)
        laid.write.option("compression", "zstd").mode("errorifexists").partitionBy(partition_col).parquet(folder)
        return {day: f"{folder}/{day}" for day in files.child_dirs(self.spark, folder) if "=" in day}

    def replace(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        partition_col: str | None = None,
        cluster_by: Sequence[str] = (),
        kind: str = "table",
        properties: Mapping[str, str] | None = None,
        digests: Sequence[str] = (),
        only: str | Sequence[str] | None = None,
    ) -> DataFrame:
        """Replace the whole table with ``df``; ``properties`` belong to this version of a partitioned table.

        ``digests`` names columns of lower-case hex text. ``only`` is the
        partition value (as text) of all rows, where they have just one, or a few
        values, where ``df`` is cheap to read for each of them.
        """
        if partition_col:
            parts = self._written(layer, table, df, partition_col, cluster_by, digests, only)
            self._publish(layer, table, df.schema, partition_col, kind, f"{self.location(layer, table)}/data", parts, properties)
            return self.read(layer, table)
        folder = self._fresh_folder(layer, table)
        self._layout(df, None, cluster_by).write.mode("errorifexists").parquet(folder)
        name = self.name(layer, table)
        if self.exists(layer, table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        else:
            self._create(layer, table, df.schema, folder, kind)
        self.spark.catalog.refreshTable(name)
        self._changed.add((layer, table))
        return self.read(layer, table)

    def _create(self, layer: str, table: str, schema: T.StructType, location: str, kind: str) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.name(layer, table)} ({_ddl(schema)}) USING parquet "
            f"LOCATION '{location}' TBLPROPERTIES ('{KIND_PROPERTY}' = '{kind}')"
        )

    def replace_partitions(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        partition_col: str,
        cluster_by: Sequence[str] = (),
        kind: str = "table",
        properties: Mapping[str, str] | None = None,
        emptied: Sequence = (),
        digests: Sequence[str] = (),
        only: str | Sequence[str] | None = None,
    ) -> list[str]:
        """Publish a version with new rows for the partitions that ``df`` holds.

        The partition values in ``emptied`` lose their rows too, also where
        ``df`` has none for them; all others keep their files. ``digests`` and
        ``only`` are those of ``replace``. Returns the values written.
        """
        new = self._written(layer, table, df, partition_col, cluster_by, digests, only)
        kept = self._partition_folders(layer, table)
        for value in emptied:
            day = f"{partition_col}={NULL_PARTITION if value is None else value}"
            if day in kept and day not in new:
                new[day] = f"{self._fresh_folder(layer, table)}/{day}"
                files.make_dir(self.spark, new[day])
        location = f"{self.location(layer, table)}/data"
        self._publish(layer, table, df.schema, partition_col, kind, location, kept | new, properties)
        return [day.split("=", 1)[1] for day in new]

    def append(
        self, layer: str, table: str, df: DataFrame, partition_col: str | None = None,
        kind: str = "append", only: str | None = None,
    ) -> None:
        """Append rows to the table, in partitions by ``partition_col``.

        Rows of a known partition land where it lies, also after a rewrite has
        moved it. ``only`` is the partition value of all rows, where they have
        just one: they are not sorted by it then.
        """
        base = f"{self.location(layer, table)}/data"
        if not self.exists(layer, table):
            if partition_col:
                self._publish(layer, table, df.schema, partition_col, kind, base, {}, None)
            else:
                self._create(layer, table, df.schema, base, kind)
        name = self._stored(layer, table)
        columns = self.spark.table(name).columns
        if only is not None:
            df = df.withColumn(partition_col, F.lit(only).cast(df.schema[partition_col].dataType))
        df.select(*[F.col(f"`{c}`") for c in columns]).write.insertInto(name)
        self.spark.catalog.refreshTable(name)
        if not partition_col:
            self._changed.add((layer, table))

    def partition_values(self, layer: str, table: str) -> list[str]:
        """The partition values the catalog holds, in order (NULL as None, last)."""
        if self.version(layer, table) is None:
            return []
        rows = self.spark.sql(f"SHOW PARTITIONS {self._stored(layer, table)}").collect()
        values = {r[0].split("=", 1)[1] for r in rows}
        return sorted(values - {NULL_PARTITION}) + ([None] if NULL_PARTITION in values else [])

    def scratch(self, label: str) -> str:
        """A folder for intermediate results of this warehouse's jobs."""
        return f"{self.root}/_work/{label}-{uuid.uuid4().hex[:8]}"

    # -- views and listing -------------------------------------------------
    def create_view(self, layer: str, view: str, sql: str, replace: bool = False) -> None:
        """Publish ``sql`` as a view; by default it is created only once."""
        verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
        self.spark.sql(
            f"{verb} {self.name(layer, view)} "
            f"TBLPROPERTIES ('{KIND_PROPERTY}' = 'view') AS {sql}"
        )
        self._changed.add((layer, view))

    def get_property(self, layer: str, table: str, key: str) -> str | None:
        """A property of the table's current version."""
        return self._property(self._stored(layer, table), key)

    def _property(self, name: str, key: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {name} ('{key}')").collect()
        value = rows[0][1] if rows else None
        return None if value is None or "does not have property" in value else value

    def kind(self, layer: str, table: str) -> str | None:
        return self._property(self.name(layer, table), KIND_PROPERTY)

    def objects(self) -> list[tuple[str, str, str | None]]:
        """Every (layer, table, kind) the warehouse holds."""
        out = []
        for layer in LAYERS:
            for t in self.spark.catalog.listTables(self.database(layer)):
                if not t.isTemporary:
                    out.append((layer, t.name, self.kind(layer, t.name)))
        return out

    # -- across drivers ------------------------------------------------------
    def _saved(self, layer: str, table: str) -> str:
        return f"{self.root}/_catalog/{self.database(layer)}/{table}"

    def save_catalog(self) -> None:
        """Keep the definition of every table and view changed since the last call.

        Versions of partitioned tables are kept when they are published.
        """
        for layer, table in sorted(self._changed):
            definition = self.spark.sql(f"SHOW CREATE TABLE {self.name(layer, table)}").first()[0]
            entry = {"definition": definition, "kind": self.kind(layer, table)}
            folder = self._saved(layer, table)
            number = len(files.child_dirs(self.spark, folder))
            files.write_text(self.spark, f"{folder}/v{number:08d}/entry.json", json.dumps(entry))
        self._changed.clear()

    def forget(self) -> None:
        """Drop this warehouse's databases from the catalog; its files stay, and ``reopen`` brings them back."""
        for layer in (*LAYERS, VERSIONS):
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database(layer)}` CASCADE")

    def reopen(self) -> list[tuple[str, str]]:
        """Register the saved tables and views that this session's catalog lacks; returns them.

        A table whose files are gone fails the call, before any job can go on without its rows.
        """
        entries = []
        for layer in LAYERS:
            for table in files.child_dirs(self.spark, f"{self.root}/_catalog/{self.database(layer)}"):
                folder = self._saved(layer, table)
                # A version whose file is missing was never finished.
                whole = [
                    version for version in files.child_dirs(self.spark, folder)
                    if files.exists(self.spark, f"{folder}/{version}/entry.json")
                ]
                if whole and not self.exists(layer, table):
                    number = int(whole[-1][1:])
                    entries.append((layer, table, number, self._entry(layer, table, number)))
        for layer, table, number, entry in sorted(entries, key=lambda e: e[3]["kind"] == "view"):
            if "definition" in entry:
                self.spark.sql(entry["definition"])
                lost = self._lost([] if entry["kind"] == "view" else self._locations(layer, table))
            else:
                entry["partitions"] = self._folders(entry)
                self._show(layer, table, self._register(layer, table, number, entry), entry["kind"])
                lost = self._lost(entry["partitions"].values())
            if lost:
                raise MissingFiles(f"{self.name(layer, table)} has lost {', '.join(lost[:3])}")
        return [(layer, table) for layer, table, *_ in entries]

    def _locations(self, layer: str, table: str) -> list[str]:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").where("col_name = 'Location'")
        return [r["data_type"] for r in details.collect()]

    def _lost(self, folders) -> list[str]:
        return [folder for folder in folders if not files.exists(self.spark, folder)]


class MissingFiles(RuntimeError):
    """A stored table can't be recovered because its files are gone."""


class RunLog:
    """Durable record of the completed steps of one scheduled run."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/_runs/{run_id}"

    def done(self, step: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{step}.done")

    def mark(self, step: str) -> None:
        files.write_text(self.spark, f"{self.folder}/{step}.done", step)
