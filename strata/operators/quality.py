"""Data-quality operators. A row is reported only when its predicate is true,
so a NULL passes unless the check names it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes, money, text


def key_violations(df: DataFrame, keys: Sequence[str], report_null: str = "always",
                   count_name: str = "duplicate_count") -> DataFrame:
    """Key values held by more than one row, with their row count.

    ``report_null``: 'always' also reports a NULL key held by a single row;
    'repeated' treats NULL like any other value.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    repeated = F.col(count_name) > 1
    if report_null == "always":
        any_null = None
        for k in keys:
            any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
        repeated = repeated | any_null
    return counts.where(repeated)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The set of values (NULL included) of the given columns."""
    return df.select(*cols).distinct()


def labelled_distinct_values(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
                             value_col: str = "raw_value") -> DataFrame:
    """Distinct values of several columns, stacked with the column name."""
    parts = [df.select(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in cols]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.distinct()


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the table's size."""
    return df.agg(F.count(F.lit(1)).alias(name))


def untrimmed_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column starts or ends with a space; each column compared with itself."""
    cond = None
    for c in cols:
        hit = F.coalesce(text.has_outer_spaces(F.col(c)), F.lit(False))
        cond = hit if cond is None else cond | hit
    return df.where(cond)


def invalid_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed measure is negative or NULL; zero passes."""
    cond = None
    for c in cols:
        bad = F.col(c).isNull() | (F.col(c) < 0)
        cond = bad if cond is None else cond | bad
    return df.where(cond)


def date_order_violations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where an earlier column is after a later one; equal values and NULLs pass."""
    cond = None
    for earlier, later in pairs:
        bad = F.coalesce(F.col(earlier) > F.col(later), F.lit(False))
        cond = bad if cond is None else cond | bad
    return df.where(cond)


def _sorted_distinct(df: DataFrame, cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in order])


def inconsistent_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) that disagree, or hold a NULL or non-positive value."""
    bad = df.where(money.disagrees(F.col(amount), F.col(qty), F.col(price)))
    return _sorted_distinct(bad, [amount, qty, price], [amount, qty, price])


def out_of_range_dates(df: DataFrame, col: str, low: str, high: Column) -> DataFrame:
    """Distinct non-NULL dates before ``low`` or after ``high``; the bounds pass."""
    c = F.col(col)
    return df.where((c < F.lit(low).cast("date")) | (c > high)).select(col).distinct()


def repair_preview(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """For inconsistent rows, the distinct raw values beside the repaired ones."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    bad = df.where(money.disagrees(a, q, p)).select(
        a.alias(f"old_{amount}"), q.alias(qty), p.alias(f"old_{price}"),
        money.repaired_amount(a, q, p).alias(amount), money.repaired_price(a, q, p).alias(price),
    ).distinct()
    return bad.orderBy(*[F.col(c).asc_nulls_first() for c in (amount, qty, price)])


def mapping_preview(df: DataFrame, col: str, mapped: Column) -> DataFrame:
    """Distinct raw values beside the value a cleaning rule gives them."""
    return df.select(F.col(col).alias("raw_value"), mapped.alias("mapped_value")).distinct()


def decode_preview(df: DataFrame, col: str, mapping: Mapping[str, str], default: str) -> DataFrame:
    return mapping_preview(df, col, codes.decode(F.col(col), mapping, default))
