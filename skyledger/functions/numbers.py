"""Numeric string parsing and rounding of published values."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, when

_INTEGER = r" *[+-]?[0-9]+ *"
DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def digits_to_bigint(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint (``007`` gives 7); return null otherwise."""
    return when(text.rlike(r"\A\d{1,18}\z"), text.cast("bigint"))


def decimal_to_double(text: Column) -> Column:
    """Parse a decimal string as a double; return null for anything else, including ``NaN``."""
    return when(text.rlike(DECIMAL_NUMBER), text.cast("double"))


def is_integer_text(text: Column) -> Column:
    """Check whether text is ASCII digits with an optional sign, ignoring surrounding spaces."""
    return text.rlike(rf"\A{_INTEGER}\z")


def integer_literal(text: str) -> Column:
    """Convert a user-supplied integer string to a literal that allows predicate pushdown.

    Values that overflow 64 bits become null and match nothing. Non-integers raise ValueError.
    """
    if not re.fullmatch(_INTEGER, text):
        raise ValueError(f"Not an integer: {text!r}")
    return lit(text).try_cast("bigint")


def is_finite(number: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite; return null for null input."""
    return F.abs(number) < float("inf")


def round_half_even(number: Column | str) -> Column:
    """Round to the nearest integer, with ties to even: 30.5 gives 30 and 31.5 gives 32."""
    return rint(number).cast("bigint")
