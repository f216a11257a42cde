"""Line-by-line CSV parsing, so that an unclosed quote cannot corrupt subsequent records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes. Possessive quantifiers
# prevent backtracking, keeping matching linear and avoiding stack overflows on long or malformed lines.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def matches_field_patterns(line: Column, patterns: Sequence[str]) -> Column:
    """Check whether the entire line matches the given regular expressions joined by commas."""
    return line.rlike(rf"\A{','.join(patterns)}\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed CSV line into fields, preserving quotes."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),")
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote_field(field: Column, null_values: Sequence[str] = ("",)) -> Column:
    """Unquote and unescape a CSV field, returning null if its raw value is in ``null_values``."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin(*null_values), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
