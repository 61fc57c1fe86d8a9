"""Column expressions for parsing and validating numbers and monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nanvl, when

MONEY_TYPE = "decimal(10,2)"

# Spark's casts also accept "1d", "2f", "NaN" and hexadecimal, so validate with a regex first.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null input."""
    return F.abs(value) < math.inf


def all_finite(*columns: str) -> Column:
    """Return true if all the given columns are finite, otherwise false (never null)."""
    predicate = " AND ".join(f"abs(`{name}`) < double('inf')" for name in columns)
    return expr(f"({predicate}) IS TRUE")


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, which distorts comparisons."""
    return nanvl(value, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal literal as a double, returning null for any other input."""
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer (no decimal point or exponent) that fits ``data_type``, or return null."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def to_money(value: Column) -> Column:
    """Round a double's printed value to cents, half away from zero (1.005 becomes 1.01).

    Returns null for NaN and amounts of 10^8 or more; use `overflows_money` to distinguish them.
    """
    return value.try_cast(MONEY_TYPE)


def overflows_money(value: Column) -> Column:
    """Return true if an amount overflows `MONEY_TYPE`, otherwise false (never null)."""
    return nan_to_null(value).isNotNull() & to_money(value).isNull()
