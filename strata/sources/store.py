"""Layer tables that are replaced whole and stay readable if a load fails.

Each write goes to a new version folder ``<root>/<layer>/<table>/v=<run>``, which nobody
reads until it is published. Publishing appends one small file to a log; for the warehouse's own
layers this file names a version of every table that changes, so tables published together
switch together, wherever a run may stop. A ``Snapshot`` is what one reading of that log gives:
readers of several tables take all of them from the same snapshot.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG_SCHEMA = ("version string, layer string, table_name string, path string, row_count bigint, columns string, "
               "refresh string, published_at timestamp")

# Layers whose tables are published through one common log.
WAREHOUSE_LAYERS = ("bronze", "silver", "gold", "reports")


# Independent tables written at the same time; Spark runs their jobs side by side.
DEFAULT_CONCURRENT_WRITES = 6


def run_concurrently(tasks: list[tuple[str, Callable[[], object]]], workers: int = DEFAULT_CONCURRENT_WRITES) -> list:
    """Run independent write tasks on driver threads; results in task order.

    If any fails, the error of the first failing task in task order is raised, so
    the message names that table.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = [pool.submit(fn) for _, fn in tasks]
        for f in futures:
            f.exception()
    return [f.result() for f in futures]


def new_run_id() -> str:
    """Sortable, unique id of one load run."""
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000_000))
    return f"{stamp}.{now % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def default_root(spark: SparkSession) -> str:
    """Warehouse root: ``spark.strata.warehouse.dir`` if set, else under the session's warehouse dir."""
    root = spark.conf.get("spark.strata.warehouse.dir", None)
    return root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/strata"


@dataclass
class Written:
    """One complete version of a table; ``columns`` is its schema as JSON."""

    layer: str
    table_name: str
    path: str
    row_count: int
    seconds: float
    columns: str

    def read(self, spark: SparkSession) -> DataFrame:
        """The table with its declared columns; a table without rows may have no files."""
        schema = StructType.fromJson(json.loads(self.columns))
        return spark.read.schema(schema).parquet(self.path) if self.row_count else spark.createDataFrame([], schema)


@dataclass
class Snapshot:
    """The published version of every warehouse table at one moment; it never changes.

    Jobs that take a folder of raw tables take a snapshot as well and then read what was published.
    """

    spark: SparkSession
    tables: dict[tuple[str, str], Written]
    refresh: str | None = None

    def __getitem__(self, table: tuple[str, str]) -> Written:
        if table not in self.tables:
            raise LookupError(f"{table[0]}.{table[1]} has never been published")
        return self.tables[table]

    def read(self, layer: str, table: str) -> DataFrame:
        return self[layer, table].read(self.spark)


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read a Parquet folder, or return None if it doesn't exist; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def empty_version() -> str:
    """Name for a version published before any data arrived; it sorts before every other version."""
    return f"0-empty-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned, fully replaced tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    def log_path(self, layer: str, table: str) -> str:
        """The log that ``layer.table`` is published through; parts of a table (``table/part``) share one."""
        name = "warehouse" if layer in WAREHOUSE_LAYERS else f"{layer}/{table.split('/')[0]}"
        return f"{self.root}/_published/{name}"

    def write(self, layer: str, table: str, df: DataFrame, run_id: str, publish: bool = True) -> Written:
        """Write a complete new version of ``layer.table``, closely compressed, and publish it; count rows while writing.

        Any failure raises with the table's name and publishes nothing. With
        ``publish=False`` the version is only staged; ``publish`` makes it current,
        so tables that belong together can be published after all are written.
        """
        path = f"{self.root}/{layer}/{table}/v={run_id}"
        obs = Observation(f"{layer}.{table}.{run_id}")
        started = time.monotonic()
        try:
            counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
            counted.write.mode("errorifexists").parquet(path, compression="zstd")
            rows = int(obs.get["rows"])
        except Exception as exc:
            raise RuntimeError(f"load of {layer}.{table} failed: {exc}") from exc
        written = Written(layer, table, path, rows, time.monotonic() - started, df.schema.json())
        if publish:
            self.publish([written], run_id)
        return written

    def write_all(self, layer: str, tables: dict[str, DataFrame], run_id: str, publish: bool = True,
                  workers: int = DEFAULT_CONCURRENT_WRITES) -> list[Written]:
        """Write several independent tables of one layer concurrently, then publish them together."""
        written = run_concurrently(
            [(name, (lambda n=name, d=df: self.write(layer, n, d, run_id, publish=False))) for name, df in tables.items()],
            workers)
        if publish:
            self.publish(written, run_id)
        return written

    def publish(self, written: list[Written], run_id: str, refresh: str | None = None) -> None:
        """Make written versions the current ones, those of the warehouse's layers all at once.

        ``refresh`` names the whole refresh that these tables come from, if they are one.
        """
        logs: dict[str, list[tuple]] = {}
        for w in written:
            logs.setdefault(self.log_path(w.layer, w.table_name), []).append(
                (run_id, w.layer, w.table_name, w.path, w.row_count, w.columns, refresh, datetime.now()))
        for path, records in logs.items():
            self.spark.createDataFrame(records, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)

    def _newest(self, log: DataFrame) -> dict[tuple[str, str], Written]:
        """The last record of each table in a publication log."""
        rows = log.groupBy("layer", "table_name").agg(
            F.max(F.struct("version", "path", "row_count", "columns")).alias("r")).collect()
        return {(x.layer, x.table_name): Written(x.layer, x.table_name, x.r.path, x.r.row_count, 0.0, x.r.columns)
                for x in rows}

    def snapshot(self) -> Snapshot:
        """All warehouse tables as published now."""
        log = read_if_present(self.spark, self.log_path("gold", ""), _LOG_SCHEMA)
        if log is None:
            return Snapshot(self.spark, {})
        last = log.where("refresh IS NOT NULL").agg(F.max(F.struct("version", "refresh")).alias("r")).first().r
        return Snapshot(self.spark, self._newest(log), last.refresh if last else None)

    def refresh_before(self, refresh: str | None) -> Snapshot:
        """The tables of the last whole refresh that was made before ``refresh``."""
        log = read_if_present(self.spark, self.log_path("gold", ""), _LOG_SCHEMA)
        earlier = log.where(F.col("refresh") < refresh) if log is not None and refresh else None
        found = earlier.agg(F.max("refresh").alias("r")).first().r if earlier is not None else None
        if found is None:
            raise LookupError(f"no earlier refresh has been published under {self.root}")
        return Snapshot(self.spark, self._newest(earlier.where(F.col("refresh") == found)), found)

    def versions(self, layer: str, table: str) -> dict[tuple[str, str], Written]:
        """The newest version of everything published through the log of ``layer.table``."""
        log = read_if_present(self.spark, self.log_path(layer, table), _LOG_SCHEMA)
        return self._newest(log) if log is not None else {}

    def current(self, layer: str, table: str) -> Written | None:
        """The newest published version of ``layer.table``, or None."""
        return self.versions(layer, table).get((layer, table))

    def path_of(self, layer: str, table: str) -> str | None:
        """Folder of the newest published version of ``layer.table``, or None."""
        found = self.current(layer, table)
        return found.path if found else None

    def read(self, layer: str, table: str) -> DataFrame:
        found = self.current(layer, table)
        if found is None:
            raise LookupError(f"{layer}.{table} has never been published under {self.root}")
        return found.read(self.spark)

    def publish_views(self, database: str = "star", layer: str = "gold") -> None:
        """Expose the published tables of a layer as views, for this session and for others.

        ``<database>.<table>`` is a view in the catalogue, bound to the published version: every session
        on the same catalogue reads it, and only the next publication moves it. The same names without
        a database are views of this session.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for (of, table), written in sorted(self.snapshot().tables.items()):
            if of == layer:
                names = ", ".join(f"`{f.name}`" for f in written.read(self.spark).schema)
                self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS SELECT {names} "
                               f"FROM parquet.`{written.path.replace('`', '``')}`")
                written.read(self.spark).createOrReplaceTempView(table)
