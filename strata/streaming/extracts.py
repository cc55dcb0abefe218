"""Extract lines as a stream: malformed lines quarantined as extract files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.bronze import EXTRACT_REJECTS_SQL
from ..schemas import EXTRACT_LINES
from ..sources import extract
from ..sources.store import TableStore
from .common import append_to_files, job_folder, raw_stream


def stream_extract_rejects(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every arriving extract line that cannot be loaded to the rejects table; return the table.

    Each line is judged on its own by its file's rule, so the job keeps no state
    beyond its progress; the file sink is exactly-once.
    """
    store = store or TableStore(spark)
    folder = job_folder(store, "extract_rejects", raw_dir, file_glob)
    lines = raw_stream(spark, raw_dir, "extract_lines", file_glob, max_files_per_trigger, schema=EXTRACT_LINES)
    return append_to_files(extract.extract_rejects(lines), folder, "stream_extract_rejects")


# Reference SQL (DuckDB dialect): the rejects once every extract line has arrived.
STREAM_EXTRACT_REJECTS_SQL = EXTRACT_REJECTS_SQL
