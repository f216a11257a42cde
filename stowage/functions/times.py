"""Conversions between epoch seconds and UTC dates, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    date_from_unix_date,
    explode,
    floor,
    sequence,
)

SECONDS_PER_DAY = 86_400


def day_to_epoch_seconds(day: date) -> int:
    """Convert a date to epoch seconds at midnight UTC."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def epoch_to_utc_date(epoch_seconds_col: str) -> Column:
    """Convert a column of epoch seconds to UTC dates."""
    return date_from_unix_date(
        floor(col(epoch_seconds_col) / SECONDS_PER_DAY).try_cast("int")
    )


def format_day_column(date_col: Column | str) -> Column:
    """Format a date column as ``YYYYMMDD``."""
    return date_format(date_col, "yyyyMMdd")


def arrival_date() -> Column:
    """Return the date on which a replica row was loaded."""
    return col("loaded_at").cast("date")


def is_late() -> Column:
    """Check whether a replica row arrived after its snapshot date."""
    return arrival_date() > col("snapshot_date")


def explode_window_ends(date_col: str, window_days: int) -> Column:
    """Explode a date into the end dates of all trailing windows of ``window_days`` days that contain it."""
    if window_days < 1:
        raise ValueError(f"a window spans at least one day, got {window_days}")
    return explode(sequence(date_col, date_add(date_col, window_days - 1)))
