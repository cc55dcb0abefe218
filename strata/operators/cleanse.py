"""Row-level cleansing operators: each is a projection or a filter, so none shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codes, dates, money, text


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the declared columns, in order and type, binding by name.

    A declared column that is absent raises; extra columns are dropped.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; table has {df.columns}")
    return df.select(*[F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def stamp_load_time(df: DataFrame, as_of: str, name: str = "dwh_create_date") -> DataFrame:
    """Add the load time as a zone-free timestamp column."""
    return df.withColumn(name, dates.as_of_timestamp(as_of))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows where any key column is NULL."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond)


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove leading and trailing spaces; NULL stays NULL."""
    return df.withColumns({c: text.trim_spaces(F.col(c)) for c in cols})


def decode_values(df: DataFrame, col: str, mapping: Mapping[str, str], default: str, out: str | None = None) -> DataFrame:
    """Closed code list applied to one column."""
    return df.withColumn(out or col, codes.decode(F.col(col), mapping, default))


def standardize_values(df: DataFrame, col: str, aliases: Mapping[str, str], blank: str, out: str | None = None) -> DataFrame:
    """Open code list applied to one column."""
    return df.withColumn(out or col, codes.standardize(F.col(col), aliases, blank))


def split_composite_key(df: DataFrame, col: str, prefix_out: str, rest_out: str,
                        prefix_length: int = 5, rest_start: int = 7) -> DataFrame:
    """Split a composite key into a prefix id ('-' made '_') and the rest from ``rest_start``."""
    c = F.col(col)
    return df.withColumns({
        prefix_out: text.key_prefix(c, prefix_length),
        rest_out: text.key_rest(c, rest_start),
    })


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a default per column; other values, negatives included, stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def parse_int_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``yyyyMMdd`` integers to dates; anything that is not a real 8-digit date becomes NULL."""
    return df.withColumns({c: dates.parse_yyyymmdd(F.col(c)) for c in cols})


def repair_amount_and_price(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and price in one projection, both from the raw values."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return df.withColumns({amount: money.repaired_amount(a, q, p), price: money.repaired_price(a, q, p)})


def strip_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` in any letter case."""
    return df.withColumn(col, text.strip_prefix_ci(F.col(col), prefix))


def strip_separators(df: DataFrame, col: str, chars: str = "-") -> DataFrame:
    """Remove every separator character from a key."""
    return df.withColumn(col, text.remove_chars(F.col(col), chars))


def null_future_dates(df: DataFrame, cols: Iterable[str], as_of: str) -> DataFrame:
    """Dates after the load date become NULL; old dates stay."""
    return df.withColumns({c: dates.null_after(F.col(c), as_of) for c in cols})


def prefer_source(df: DataFrame, out: str, cols: Sequence[str], unknown: str = codes.UNKNOWN) -> DataFrame:
    """First value that is known (not NULL, not the unknown marker in any case), else ``unknown``."""
    return df.withColumn(out, F.coalesce(*[codes.known_or_null(F.col(c), unknown) for c in cols], F.lit(unknown)))


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep versions whose validity interval is still open."""
    return df.where(F.col(end_col).isNull())


def rename_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Project to business names: ``{new_name: source column name or expression}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(new) for new, src in mapping.items()])
