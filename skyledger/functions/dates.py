"""Date expressions for Spanish birth dates, ages and flight months."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    current_date,
    dayofmonth,
    expr,
    floor,
    lit,
    lower,
    regexp_extract,
    substring,
    when,
)

# Spanish month names in calendar order.
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
_MONTH_NUMBERS = ", ".join(
    f"'{name}', '{i}'" for i, name in enumerate(SPANISH_MONTHS, 1)
)
_SPANISH_DATE = r"(?i)\A(?: \d|\d{1,2})\s+de\s+([a-z]+)\s+de\s+(?!0000)\d{4}\z"
_WHITE_SPACE = " \t\n\v\f\r"


def parse_spanish_date(text: Column | str) -> Column:
    """The date in text such as ``5 de marzo de 1990``; null for any other or impossible date."""
    # One regex validates the format and extracts the month; day and year are the prefix and suffix.
    month = expr(f"map({_MONTH_NUMBERS})")[
        lower(regexp_extract(text, _SPANISH_DATE, 1))
    ]
    day = btrim(substring(text, 1, 2), lit(_WHITE_SPACE))
    dash = lit("-")
    return concat(substring(text, -4, 4), dash, month, dash, day).try_cast("date")


def as_of_or_current_date(as_of: date | None) -> Column:
    """Return ``as_of`` as a literal column, defaulting to the session's current date."""
    return lit(as_of) if as_of else current_date()


def age_on(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return the age in completed years on ``as_of``, negative before birth.

    In non-leap years, a 29 February birthday falls on 1 March.
    """
    return floor((_to_yyyymmdd(as_of) - _to_yyyymmdd(birth_date)) / 10_000)


def _to_yyyymmdd(date_col: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def month_index(year: Column, month: Column) -> Column:
    """Convert YYYY and MM strings to months since January of year 0; return null if invalid."""
    is_valid = year.rlike(r"\A\d{4}\z") & month.rlike(r"\A(0[1-9]|1[0-2])\z")
    return when(is_valid, year.cast("bigint") * 12 + month.cast("bigint") - 1)
