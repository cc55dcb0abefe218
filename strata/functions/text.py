"""String rules. Spark's ``trim``/``rtrim`` remove U+0020 only, which is what the rules need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Leading and trailing spaces removed; tabs, carriage returns and inner spaces kept."""
    return F.trim(c)


def has_outer_spaces(c: Column) -> Column:
    """True when the value starts or ends with a space; NULL for NULL."""
    return c.startswith(" ") | c.endswith(" ")


def match_key(c: Column) -> Column:
    """Join key that ignores letter case and trailing spaces."""
    return F.lower(F.rtrim(c))


def strip_prefix_ci(c: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` written in any letter case."""
    n = len(prefix)
    return F.when(F.lower(F.substring(c, 1, n)) == prefix.lower(), F.substr(c, F.lit(n + 1))).otherwise(c)


def remove_chars(c: Column, chars: str) -> Column:
    """Drop every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def key_prefix(c: Column, length: int, replace_from: str = "-", replace_to: str = "_") -> Column:
    """First ``length`` characters with ``replace_from`` characters changed to ``replace_to``."""
    return F.translate(F.substring(c, 1, length), replace_from, replace_to)


def key_rest(c: Column, start: int) -> Column:
    """The value from 1-based position ``start`` onward; '' when shorter, NULL stays NULL."""
    return F.substr(c, F.lit(start))
