"""Code lists of the cleaning load and the expressions that apply them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_spaces

# Marital status codes of the CRM customer extract; anything else is 'N/A'.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
MARITAL_STATUS_UNKNOWN = "N/A"

# Gender codes of the CRM customer extract; anything else is 'N/A'.
CRM_GENDER = {"F": "Female", "M": "Male"}
CRM_GENDER_UNKNOWN = "N/A"

# Product line codes of the CRM product extract; anything else is 'n/a'.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "other Sales", "T": "Touring"}
PRODUCT_LINE_UNKNOWN = "n/a"

# Gender values of the ERP demographics extract; anything else is 'n/a'.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
ERP_GENDER_UNKNOWN = "n/a"

# Country aliases of the ERP location extract; blank or NULL is 'N/A', others pass trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
COUNTRY_BLANK = "N/A"

# Marker the star schema uses for an unknown attribute.
UNKNOWN = "n/a"


def decode(c: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Closed code list: trim, upper-case, look up; anything else, NULL included, gets ``default``."""
    code = F.upper(trim_spaces(c))
    expr = None
    for raw, label in mapping.items():
        expr = (F.when(code == raw, label) if expr is None else expr.when(code == raw, label))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def standardize(c: Column, aliases: Mapping[str, str], blank: str) -> Column:
    """Open code list: known aliases (any case) replaced, blank or NULL marked, others trimmed."""
    value = trim_spaces(c)
    code = F.upper(value)
    expr = F.when(value.isNull() | (value == ""), blank)
    for raw, label in aliases.items():
        expr = expr.when(code == raw.upper(), label)
    return expr.otherwise(value)


def known_or_null(c: Column, unknown: str = UNKNOWN) -> Column:
    """The value unless it equals the unknown marker ignoring case; NULL then."""
    return F.when(F.lower(c) != unknown.lower(), c)
