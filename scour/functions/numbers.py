"""Numeric parsing: digit strings, percentages and salary ranges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from scour.functions.text import col_of

# Patterns end in \z: $ would also match before a line end.
# At most 18 digits always fits a signed 64-bit integer, and so does the sum of two.
DIGITS = r"^[0-9]{1,18}\z"
RANGE = r"^([0-9]{1,18})-([0-9]{1,18})\z"
PERCENT = r"^([0-9]+(?:\.[0-9]+)?)%\z"


def digits_value(c: Column | str) -> Column:
    """The integer value of a text of 1 to 18 ASCII digits, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def range_bounds(c: Column | str) -> tuple[Column, Column]:
    """(a, b) of a text 'a-b' made of two 1-18 digit runs, else (NULL, NULL)."""
    c = col_of(c)
    ok = c.rlike(RANGE)
    a = F.when(ok, F.regexp_extract(c, RANGE, 1).try_cast("bigint"))
    b = F.when(ok, F.regexp_extract(c, RANGE, 2).try_cast("bigint"))
    return a, b


def range_midpoint(c: Column | str) -> Column:
    """Truncated integer midpoint of an 'a-b' range in either order, else NULL.

    The same rule is available to SQL as ``range_midpoint(text)`` after
    :func:`register_sql_functions`.
    """
    a, b = range_bounds(c)
    # Both bounds are non-negative, so halving by a right shift is exact truncation
    # with no trip through floating point.
    return F.shiftright(a + b, 1)


def percent_fraction(c: Column | str) -> Column:
    """'7.90%' -> 0.079 as an exact decimal(32,14); NULL unless the text is
    digits, optionally a point and digits, then '%'."""
    c = col_of(c)
    number = F.regexp_extract(c, PERCENT, 1).try_cast("decimal(30,12)")
    return F.when(c.rlike(PERCENT), (number * F.lit(Decimal("0.01"))).try_cast("decimal(32,14)"))


RANGE_MIDPOINT_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION range_midpoint(salary_range STRING) "
    "RETURNS BIGINT RETURN "
    "CASE WHEN salary_range RLIKE '^[0-9]{1,18}-[0-9]{1,18}\\\\z' THEN "
    "(TRY_CAST(split_part(salary_range, '-', 1) AS BIGINT) "
    "+ TRY_CAST(split_part(salary_range, '-', 2) AS BIGINT)) DIV 2 END"
)


def register_sql_functions(spark) -> None:
    """Register ``range_midpoint(text)`` as a temporary SQL function."""
    spark.sql(RANGE_MIDPOINT_SQL)
