"""Deduplication and aggregation of raw replica rows, shared by the replica queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, row_number

from stowage.functions.numbers import null_to_zero
from stowage.functions.times import format_day_column, epoch_to_utc_date
from stowage.operators.filters import filter_not_null

ENTRY_SCHEMA = "date string, site string, dataset string, size bigint, replica_date string, groupid bigint"


def deduplicate_by_max_size(replicas: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the maximum ``size`` (0 if all are null). Rows with any null key are dropped."""
    return (
        filter_not_null(replicas, *keys)
        .groupBy(*keys)
        .agg(null_to_zero(F.max("size")).alias("size"))
    )


def aggregate_replica_entries(replicas: DataFrame) -> DataFrame:
    """Sum bytes by day, site, dataset, creation time and group, combining blocks that were requested together.

    Creation time is grouped at second precision but formatted as a date, so entries can look like duplicates.
    """
    return (
        filter_not_null(replicas, "site")
        .groupBy("snapshot_date", "site", "dataset", "created", "groupid")
        .agg(F.sum("size").alias("size"))
        .select(
            format_day_column("snapshot_date").alias("date"),
            "site",
            "dataset",
            "size",
            format_day_column(epoch_to_utc_date("created")).alias("replica_date"),
            "groupid",
        )
    )


def build_snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates with a 1-based ``day_no`` and the next snapshot date as ``next_day``.

    The result has at most one row per calendar day, so it is safe to broadcast at any data volume.
    """
    date_window = Window.orderBy("snapshot_date")
    return (
        df.select("snapshot_date")
        .distinct()
        .withColumns(
            {
                "day_no": row_number().over(date_window),
                "next_day": lead("snapshot_date").over(date_window),
            }
        )
    )
