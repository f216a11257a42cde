"""Parsing and validation of common job arguments: dates, catalog instances and lists."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

DEFAULT_DAY = "20170228"
DEFAULT_INSTANCE = "global"

# User-facing catalog instance names; the tables store them in uppercase.
INSTANCES = ("global", "phys01", "phys02", "phys03")


def parse_day(text: str) -> date:
    """Parse a ``YYYYMMDD`` string, raising ValueError for any other format or an invalid date."""
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError(f"expected a day as YYYYMMDD, got {text!r}")
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a calendar day: {error}") from None


def format_day(day: date) -> str:
    """Format a date as ``YYYYMMDD``."""
    return day.isoformat().replace("-", "")


def parse_day_range(first_day: str, last_day: str) -> tuple[date, date]:
    """Parse the bounds of an inclusive date range, raising ValueError if the start is after the end."""
    start_date = parse_day(first_day)
    end_date = parse_day(last_day)
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {first_day}, after its end on {last_day}"
        )
    return start_date, end_date


def parse_instance(name: str) -> str:
    """Validate an instance name and return the corresponding ``inst`` column value."""
    if name not in INSTANCES:
        raise ValueError(
            f"unknown catalog instance {name!r}; choose from {', '.join(INSTANCES)}"
        )
    return name.upper()


def parse_list(values: str | Iterable[str]) -> list[str]:
    """Return the non-empty items of a comma-separated string or an iterable. Items are not trimmed."""
    items = values.split(",") if isinstance(values, str) else values
    return [item for item in items if item]
