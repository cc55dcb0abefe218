"""Sources, sinks and run helpers shared by the streaming jobs.

Each job keeps its progress in a checkpoint folder that depends only on the job and
its source, so running it again continues where it stopped and never re-reads a
committed file. File sinks are exactly-once; table merges done per micro-batch
are idempotent, so a replayed batch leaves the same table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..schemas import RAW
from ..sources.store import TableStore, read_if_present


def _table_is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of Parquet parts rather than one Parquet file."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except Exception:
        return False
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return bool(files) and not any(f.rstrip("/").endswith("/" + name) for f in files)


def _source(spark: SparkSession, source_dir: str, table: str, file_glob: str | None) -> tuple[str, str]:
    """The folder that a table's files arrive in, and the pattern of their names."""
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    if file_glob is None and _table_is_folder(spark, path):
        return path, "*.parquet"
    return source_dir, file_glob or f"{table}.parquet"


def arrived(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None) -> DataFrame:
    """The rows that ``raw_stream`` would find now, as an ordinary table."""
    source, glob = _source(spark, source_dir, table, file_glob)
    return spark.read.schema(RAW[table]).option("pathGlobFilter", glob).parquet(source)


def raw_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None, schema: StructType | None = None) -> DataFrame:
    """A table read as a stream with its declared schema (a raw table's unless ``schema`` is given).

    The table is ``<source_dir>/<table>.parquet``, either one file (matched by name
    among the folder's files) or a folder of parts; ``file_glob`` instead picks the
    arriving files of ``source_dir`` by name.
    """
    source, glob = _source(spark, source_dir, table, file_glob)
    reader = spark.readStream.schema(schema or RAW[table]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


# Bumped whenever a job's output or state changes shape, so old checkpoints are not resumed.
STREAM_LAYOUT_VERSION = 2


def job_folder(store: TableStore, job: str, source_dir: str, file_glob: str | None, as_of: str = "") -> str:
    """Stable folder of one job over one source and load time: its checkpoint and file sink live here."""
    key = f"{STREAM_LAYOUT_VERSION}|{source_dir.rstrip('/')}|{file_glob or ''}|{as_of}"
    return f"{store.root}/streams/{job}/{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to process everything that has arrived, then stop."""
    try:
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    finally:
        if query.isActive:
            query.stop()


def append_to_files(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Run an append-only stream into a Parquet file sink to the end of what has arrived; return the sink."""
    query = (df.writeStream.format("parquet").outputMode("append").queryName(name)
             .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True)
             .start(f"{folder}/data"))
    run_to_end(query)
    spark = df.sparkSession
    written = read_if_present(spark, f"{folder}/data", df.schema)
    return spark.createDataFrame([], df.schema) if written is None else written
