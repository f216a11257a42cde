"""Exact integer arithmetic for byte counts, which can exceed the 53-bit precision of a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, call_function, coalesce, col, lit


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for an empty or all-null group."""
    return null_to_zero(F.sum(value))


def array_sum(values: Column | str) -> Column:
    """Sum an array of non-null bigints."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)`` to avoid overflow in multiplication."""
    return (col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the exact integer quotient as a bigint, discarding the remainder."""
    return call_function("div", dividend, lit(divisor))
