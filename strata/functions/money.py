"""Amount and price repair. Both rules read the raw values, never each other's result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def checked_int(c: Column, what: str) -> Column:
    """Narrow a 64-bit value to int, failing the job on overflow instead of wrapping."""
    return F.when(c.isNull() | c.between(INT_MIN, INT_MAX), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"integer overflow in {what}: "), c.cast("string")))
    )


def line_total(qty: Column, price: Column) -> Column:
    """quantity * |price| as a 64-bit value."""
    return qty.cast("long") * F.abs(price.cast("long"))


def repaired_amount(amount: Column, qty: Column, price: Column) -> Column:
    """quantity * |price| when the amount is NULL, not positive, or disagrees with it."""
    expected = line_total(qty, price)
    wrong = amount.isNull() | (amount <= 0) | (amount.cast("long") != expected)
    return checked_int(F.when(wrong, expected).otherwise(amount.cast("long")), "sales amount")


def repaired_price(amount: Column, qty: Column, price: Column) -> Column:
    """The price when positive, else the raw amount over quantity, truncated toward zero."""
    derived = F.call_function("div", amount.cast("long"), F.nullif(qty.cast("long"), F.lit(0)))
    return checked_int(F.when(price > 0, price.cast("long")).otherwise(derived), "price")


def disagrees(amount: Column, qty: Column, price: Column) -> Column:
    """Amount differs from quantity * price (no absolute value), or a value is missing or not positive."""
    product = qty.cast("long") * price.cast("long")
    return (
        (amount.cast("long") != product)
        | amount.isNull() | qty.isNull() | price.isNull()
        | (amount <= 0) | (qty <= 0) | (price <= 0)
    )
