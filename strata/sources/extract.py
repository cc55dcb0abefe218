"""Parsing delivered extract files into typed raw rows and rejects.

Extract files arrive as lines (``file_name``, ``line_no``, ``line``). Line 1 of a
file is its header; empty lines are skipped. A data line is split at every comma
(quotes are ordinary characters, spaces are kept) and is valid when it has exactly
the declared number of fields, every non-empty field parses as its declared type
and no string is longer than 50 characters. Empty fields become NULL. Parsing is
a projection over the lines, so it runs in the scan tasks without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_iso_date
from ..schemas import EXTRACT_PREFIX, MAX_STRING_LENGTH, RAW

# Absolute anchors: Java's ``$`` would also match before a trailing carriage return.
_INTEGER = r"\A-?[0-9]+\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        return "date"
    return "string"


def _field_ok(kind: Column, raw: Column) -> Column:
    """Whether one non-empty field text parses as its kind."""
    return (
        F.when(kind == "string", F.length(raw) <= MAX_STRING_LENGTH)
        .when(kind == "bigint", raw.rlike(_INTEGER) & raw.try_cast("bigint").isNotNull())
        .when(kind == "int", raw.rlike(_INTEGER) & raw.try_cast("int").isNotNull())
        .when(kind == "date", raw.rlike(_ISO_DATE) & parse_iso_date(raw).isNotNull())
        .otherwise(F.lit(False))
    )


def _typed(dtype: T.DataType, text: Column) -> Column:
    """The typed value of a field text already known to be valid (NULL when empty)."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return text.try_cast(dtype)
    if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        day = parse_iso_date(text)
        return day.cast(dtype) if isinstance(dtype, T.TimestampNTZType) else day
    return text


def line_is_valid(line: Column, schema: T.StructType) -> Column:
    """Exactly the declared number of fields, each empty or parsing as its declared type.

    Written as one ``forall`` over the fields zipped with their kinds, so the line is
    split once even where the optimizer moves this predicate into the scan stage.
    """
    kinds = F.array(*[F.lit(_kind(f.dataType)) for f in schema.fields])
    pairs = F.arrays_zip(F.split(line, ",", -1).alias("text"), kinds.alias("kind"))
    return F.forall(pairs, lambda x: x["kind"].isNotNull() & x["text"].isNotNull()
                    & ((x["text"] == "") | _field_ok(x["kind"], x["text"])))


def classify_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Data lines with ``_valid`` and the typed fields; headers and empty lines removed.

    Empty fields become NULL; typed values are only meaningful where ``_valid``.
    """
    n = len(schema.fields)
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    split = data.select("file_name", "line_no", "line", line_is_valid(F.col("line"), schema).alias("_valid"),
                        F.split(F.col("line"), ",", -1).alias("_parts"))
    fields = split.select(
        "file_name", "line_no", "line", "_valid",
        *[F.get(F.col("_parts"), i).alias(f"_f{i}") for i in range(n)],
    )
    return fields.select(
        "file_name", "line_no", "line", "_valid",
        *[_typed(f.dataType, F.when(F.col(f"_f{i}") != "", F.col(f"_f{i}"))).alias(f.name)
          for i, f in enumerate(schema.fields)],
    )


def classify_all(lines: DataFrame) -> DataFrame:
    """Data lines of all extract families in one pass: ``table_name``, ``_valid``, and every raw table's columns.

    A line fills the columns of its own table, and only if it is valid.
    """
    table = F.coalesce(*(F.when(F.col("file_name").startswith(EXTRACT_PREFIX[t]), t) for t in RAW))
    data = lines.select("file_name", "line_no", "line", table.alias("table_name")).where(
        F.col("table_name").isNotNull() & (F.col("line_no") != 1) & (F.col("line") != ""))
    own = lambda t: F.col("table_name") == t
    split = data.select("*", F.coalesce(*(F.when(own(t), line_is_valid(F.col("line"), RAW[t])) for t in RAW)).alias("_valid"),
                        F.split("line", ",", -1).alias("_parts"))
    columns: dict[str, list[Column]] = {}
    for t in RAW:
        for i, field in enumerate(RAW[t].fields):
            text = F.nullif(F.get("_parts", F.lit(i)), F.lit(""))
            columns.setdefault(field.name, []).append(F.when(own(t) & F.col("_valid"), _typed(field.dataType, text)))
    return split.select("file_name", "line_no", "line", "table_name", "_valid",
                        *(F.coalesce(*found).alias(name) for name, found in columns.items()))


def lines_of(lines: DataFrame, table: str) -> DataFrame:
    """The extract lines of one raw table's files (pushed to the scan as a prefix filter)."""
    return lines.where(F.col("file_name").startswith(EXTRACT_PREFIX[table]))


def parse_extract(lines: DataFrame, table: str) -> DataFrame:
    """Valid rows of one table's extract files, with the file and line they came from."""
    schema = RAW[table]
    classified = classify_lines(lines_of(lines, table), schema)
    return classified.where("_valid").select(
        F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line"),
        *[f.name for f in schema.fields],
    )


def extract_rejects(lines: DataFrame) -> DataFrame:
    """Every data line of the six extract families that cannot be loaded, unchanged."""
    parts = [
        classify_lines(lines_of(lines, table), RAW[table]).where(~F.col("_valid")).select("file_name", "line_no", "line")
        for table in RAW
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/extract_lines.parquet")



# --- reference SQL (DuckDB dialect) over the extract_lines table ---------------


def _duckdb_field(dtype: T.DataType, f: str) -> tuple[str, str]:
    """(typed value, is valid) of one non-empty field expression ``f``."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        sql_type = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
        return (f"TRY_CAST({f} AS {sql_type})",
                f"(regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS {sql_type}) IS NOT NULL)")
    if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        day = f"CAST(try_strptime({f}, '%Y-%m-%d') AS DATE)"
        value = f"CAST({day} AS TIMESTAMP)" if isinstance(dtype, T.TimestampNTZType) else day
        return value, f"(regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {day} IS NOT NULL)"
    return f, f"length({f}) <= {MAX_STRING_LENGTH}"


def _duckdb_classified(table: str) -> tuple[str, str, list[str]]:
    """(FROM clause over the family's data lines, validity predicate, typed select list)."""
    schema = RAW[table]
    source = (f"(SELECT file_name, line_no, line, string_split(line, ',') AS f FROM extract_lines "
              f"WHERE starts_with(file_name, '{EXTRACT_PREFIX[table]}') AND line_no <> 1 AND line <> '') s")
    valid, typed = [f"len(f) = {len(schema.fields)}"], []
    for i, field in enumerate(schema.fields, start=1):
        raw = f"nullif(f[{i}], '')"
        value, ok = _duckdb_field(field.dataType, raw)
        typed.append(f"{value} AS {field.name}")
        valid.append(f"({raw} IS NULL OR {ok})")
    return source, " AND ".join(valid), typed


def parsed_extract_sql(table: str) -> str:
    source, valid, typed = _duckdb_classified(table)
    return (f"SELECT file_name AS source_file, line_no AS source_line, {', '.join(typed)} "
            f"FROM {source} WHERE {valid}")


def rejected_lines_sql() -> str:
    parts = []
    for table in RAW:
        source, valid, _ = _duckdb_classified(table)
        parts.append(f"SELECT file_name, line_no, line FROM {source} WHERE NOT coalesce({valid}, false)")
    return "\nUNION ALL\n".join(parts)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as extract lines (``file_name``, ``line_no``, ``line``).

    ``file_name`` is the file's folder and name (``source_crm/cust_info.csv``); only
    ``\\n`` ends a line, so carriage returns stay in the text. Files are read in
    splits by many tasks: each line's position within its split comes from the
    row id, and each split's offset within its file from a table of one row per
    split, so no file has to pass through a single task. Folders are searched at any depth.
    """
    from pyspark.sql import Window

    from ..session import materialize

    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_id"),
    )
    staged = materialize(raw)
    splits = staged.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # The name is taken from the path once per split and stored, so no filter on it is worked out per line.
    offsets = materialize(splits.select("_path", "_block", "_first", F.regexp_extract("_path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
                            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")))
    numbered = staged.join(offsets, ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def ingest_csv(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected lines of one raw table's CSV extract files under ``path``."""
    lines = read_text_lines(spark, path)
    classified = classify_lines(lines_of(lines, table), RAW[table])
    rows = classified.where("_valid").select(*[f.name for f in RAW[table].fields])
    return rows, classified.where(~F.col("_valid")).select("file_name", "line_no", "line")
