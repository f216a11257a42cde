"""Number formatting for reports. Rounding uses integer arithmetic, so it is exact at any magnitude."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_replace,
)

from stowage.functions.numbers import integer_divide, to_wide_decimal

TERABYTE = 10**12
PETABYTE = 1000**5
PEBIBYTE = 1024**5

# Units for human-readable sizes, in increasing powers of 1024.
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB", "EB", "ZB", "YiB")

NULL_PLACEHOLDER = "n/a"


def format_ratio(
    dividend: Column | str,
    divisor: Column | str,
    decimals: int,
    ties_to_even: bool = False,
) -> Column:
    """Format the ratio of two integers to fixed decimal places, rounding half up by default; null if undefined."""
    scale = 10**decimals
    divisor = nullif(to_wide_decimal(divisor), lit(0))
    numerator = to_wide_decimal(dividend) * (2 * scale) + divisor
    denominator = divisor * 2
    scaled_ratio = integer_divide(numerator, denominator)
    if ties_to_even:
        scaled_ratio = scaled_ratio - (
            numerator % (denominator * 2) == denominator
        ).cast("int")
    return (scaled_ratio * lit(Decimal(1) / scale)).cast("string")


def format_terabytes(size_bytes: Column | str) -> Column:
    """Format a byte count as terabytes with one decimal place, such as ``3.0``."""
    return format_ratio(size_bytes, lit(TERABYTE), 1)


def format_petabytes(size_bytes: Column | str) -> Column:
    """Format a byte count as PB and PiB, such as ``0.25 - 0.2``, omitting a zero in the second decimal place."""
    petabytes = regexp_replace(format_ratio(size_bytes, lit(PETABYTE), 2), "0$", "")
    return concat(petabytes, lit(" - "), format_ratio(size_bytes, lit(PEBIBYTE), 1))


def format_readable_size(size_bytes: Column | str) -> Column:
    """Format a byte count in the largest unit that does not exceed it, such as ``1023.0 B`` or ``1.5 KB``."""
    size_bytes = to_wide_decimal(size_bytes)
    units = [lit(Decimal(1024**power)) for power in range(len(SIZE_UNITS))]
    power = sum((size_bytes >= unit).cast("int") for unit in units[1:])
    formatted_size = format_ratio(
        size_bytes, get(array(*units), power), 1, ties_to_even=True
    )
    return concat(formatted_size, lit(" "), get(lit(list(SIZE_UNITS)), power))


def format_markdown_row(*cells: Column | str) -> Column:
    """Format a Markdown table row such as ``| a | b |``, with ``n/a`` for null cells."""
    columns = [col(cell) if isinstance(cell, str) else cell for cell in cells]
    formatted_cells = [
        coalesce(column.cast("string"), lit(NULL_PLACEHOLDER)) for column in columns
    ]
    return concat(lit("| "), concat_ws(" | ", *formatted_cells), lit(" |"))
