"""Raw tables as delivered: one Parquet table per extract in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cleanse import conform_schema
from ..schemas import RAW, RAW_TABLES
from .store import Snapshot


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str | Snapshot, name: str) -> DataFrame:
    """A raw table as stored: from a folder of Parquet tables, or as published in a snapshot."""
    if isinstance(folder, Snapshot):
        return folder.read("bronze", name)
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str | Snapshot, name: str) -> DataFrame:
    """A raw table with its declared columns, order and types."""
    return conform_schema(read_table(spark, folder, name), RAW[name])


def read_all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, folder, name) for name in RAW_TABLES}


def schema_conformance(spark: SparkSession, tables: dict[str, T.StructType],
                       declared: dict[str, T.StructType] = RAW) -> DataFrame:
    """Compare each table's schema with its declaration, one row per column.

    status is 'ok', 'missing', 'type_mismatch' or 'unexpected'; names compare
    ignoring case. Only schemas are read, never rows.
    """
    rows = []
    for name, want in declared.items():
        have = {f.name.lower(): f.dataType.simpleString() for f in tables[name].fields}
        wanted = {f.name.lower(): f.dataType.simpleString() for f in want.fields}
        for col, dtype in wanted.items():
            actual = have.get(col)
            status = "missing" if actual is None else ("ok" if actual == dtype else "type_mismatch")
            rows.append((name, col, dtype, actual, status))
        for col, actual in have.items():
            if col not in wanted:
                rows.append((name, col, None, actual, "unexpected"))
    schema = "table_name string, column_name string, declared_type string, actual_type string, status string"
    return spark.createDataFrame(rows, schema)


def require_declared(name: str, found: T.StructType) -> None:
    """Raise, naming the table, unless it has exactly its declared columns and types."""
    have, want = ({f.name.lower(): f.dataType for f in schema.fields} for schema in (found, RAW[name]))
    wrong = sorted(c for c in {*have, *want} if have.get(c) != want.get(c))
    if wrong:
        raise ValueError(f"raw table {name} does not match its declared schema: {', '.join(wrong)}")


def raw_schema_conformance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check that each raw table in ``raw_dir`` carries its declared columns and types."""
    found = {name: read_table(spark, raw_dir, name).schema for name in RAW_TABLES}
    return schema_conformance(spark, found)


def require_conformance(report: DataFrame) -> None:
    """Raise, naming the tables, when any raw column is not as declared."""
    bad = report.where(F.col("status") != "ok").select("table_name", "column_name", "status").collect()
    if bad:
        tables = sorted({r.table_name for r in bad})
        detail = ", ".join(f"{r.table_name}.{r.column_name}: {r.status}" for r in bad)
        raise ValueError(f"raw tables {tables} do not match their declared schema ({detail})")
