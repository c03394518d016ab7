"""Numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, expr, lit, rint, try_element_at, when

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
WIDE_INTEGER = "decimal(38,0)"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def long(value: int | None) -> Column:
    """Return a bigint literal, even for small or null values."""
    return lit(value).cast("long")


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Supports Parquet predicate pushdown."""
    value = to_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_odd(value: Column | str) -> Column:
    """Check whether an integer is odd, regardless of sign."""
    return to_column(value).bitwiseAND(1) == 1


def to_exact_long(value: Column | str) -> Column:
    """Cast a double to bigint if the cast is lossless, otherwise return null."""
    value = to_column(value)
    is_exact = (
        (rint(value) == value) & (value >= float(LONG_MIN)) & (value < -float(LONG_MIN))
    )
    return when(is_exact, value.try_cast("long"))


def celsius(fahrenheit: Column | str) -> Column:
    """Convert degrees Fahrenheit to Celsius."""
    return (to_column(fahrenheit) - 32) * (5.0 / 9.0)


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements <= ``value`` in an ascending array using binary search.

    The array must have at most ``max_length`` elements.
    """
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(max(max_length, 1).bit_length()))
    )

    def advance(acc: Column, stride: Column) -> Column:
        index = acc + stride
        return when(try_element_at(sorted_array, index) <= value, index).otherwise(acc)

    return aggregate(expr(f"array({strides})"), lit(0), advance)
