"""Numeric helpers: strict text-to-number reads and the percent-change formula."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation: optional sign, digits with an optional fraction.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DIGITS = r"^[0-9]+\z"


def decimal_text(text: Column) -> Column:
    """Text that reads in full as a decimal number, as a double; else null."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def digits_text(text: Column) -> Column:
    """Text of digits only as a whole number; '100.0' or '12a' give null."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def whole_number(x: Column) -> Column:
    """A double that holds a whole number, as bigint; fractions and NaN give null."""
    return F.when(~F.isnan(x) & (x == F.floor(x)), x.try_cast("bigint"))


def truncated(x: Column) -> Column:
    """A double as bigint with its fraction dropped; NaN and overflow give null."""
    return F.when(~F.isnan(x), x.try_cast("bigint"))


def pct_change(new: Column, base: Column) -> Column:
    """``round((new - base) / base * 100, 2)``, computed in exactly that order.

    Spark's ``round`` rounds half up on the decimal value of the double, so an
    exact 0.625 gives 0.63. A null or zero base gives null; NaN stays NaN.
    """
    return F.round(F.try_divide(new - base, base) * F.lit(100), 2)


def is_number(x: Column) -> Column:
    """True for a non-null, non-NaN double."""
    return x.isNotNull() & ~F.isnan(x)
