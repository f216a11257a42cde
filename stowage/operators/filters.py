"""Row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, the predicate is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
