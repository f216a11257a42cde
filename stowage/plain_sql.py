"""Load the equivalent DuckDB SQL for each exact query from a file next to the query's module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the SQL equivalent of ``query`` with its default arguments, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
