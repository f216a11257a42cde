"""Collect and broadcast helpers guarded by row count limits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowage.workspace import checkpoint_frame

# Sites are physical locations, so there are only a few hundred regardless of data volume.
MAX_SITES = 5_000
MAX_DAYS = 50_000
MAX_TIERS = 100_000
MAX_BROADCAST_ROWS = 200_000


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}, found more")
    return rows


def collect_distinct_values(df: DataFrame, column: str, max_values: int) -> list:
    """Collect the distinct non-null values of a low-cardinality column, in ascending order."""
    values = df.select(column).where(col(column).isNotNull()).distinct()
    return sorted(
        row[0] for row in collect_bounded(values, max_values, f"values of {column}")
    )


def collect_site_names(df: DataFrame) -> list[str]:
    """Collect the distinct site names in ``df``, in ascending order."""
    return collect_distinct_values(df, "site", MAX_SITES)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow embeds them in the plan and avoids a Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint ``df`` for a join, adding a broadcast hint if it has at most ``max_rows`` rows."""
    checkpointed_df = checkpoint_frame(df)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )
