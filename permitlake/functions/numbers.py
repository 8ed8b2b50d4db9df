"""Rounding and aggregation helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, rint, try_divide


def round_two_decimals(value: Column) -> Column:
    """Round to two decimal places, half to even."""
    return bround(value, 2)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage (0-100) rounded half to even to two decimal places, or null if the denominator is 0.

    Scaling before dividing keeps ties exact, so floating-point error never decides which way they round.
    """
    return rint(try_divide(numerator * 10_000.0, denominator)) / 100


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with the literal `default`."""
    return coalesce(value, lit(default))
