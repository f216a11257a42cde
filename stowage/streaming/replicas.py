"""Streaming queries over replica snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count, count_if, lead, unix_date, when

from stowage.functions.numbers import null_to_zero, total, to_wide_decimal
from stowage.functions.times import is_late
from stowage.operators.copies import keep_greatest
from stowage.operators.filters import filter_not_null
from stowage.plans.replicas.base import build_snapshot_calendar
from stowage.sinks.versions import LayeredTable, VersionedTable
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import stream_table
from stowage.streaming.runner import (
    FILES_PER_BATCH,
    process_available_input,
    create_small_state_session,
)
from stowage.workspace import resolve_output_folder

TOTALS_SCHEMA = (
    "snapshot_date date, site string, row_count bigint, size bigint, late_rows bigint"
)
ALERTS_SCHEMA = (
    "snapshot_date date, site string, kind string, size bigint, previous_size bigint"
)
CLEAN_SCHEMA = (
    "snapshot_date date, site string, dataset string, block_name string, "
    "size bigint, created bigint, groupid bigint, loaded_at timestamp_ntz"
)
# Prefer the most recently loaded row, then the largest size. The other columns are deterministic tiebreakers.
CORRECTION_ORDER = ["loaded_at", "size", "created", "groupid", "dataset"]


def compute_daily_site_totals(rows: DataFrame) -> DataFrame:
    """Compute row, byte and late row totals per snapshot date and site. Streaming state is one row per group."""
    return rows.groupBy("snapshot_date", "site").agg(
        count("*").alias("row_count"),
        total("size").alias("size"),
        count_if(is_late()).alias("late_rows"),
    )


def detect_size_drops(totals_df: DataFrame, percent: int) -> DataFrame:
    """Return an alert for each date on which a site's size fell by over ``percent`` from the previous snapshot."""
    # Only a site that had data can shrink, and it may have no row in the next snapshot, so use lead rather than lag.
    site_window = Window.partitionBy("site").orderBy("snapshot_date")
    next_size = when(
        lead("snapshot_date").over(site_window) == col("next_day"),
        lead("size").over(site_window),
    )
    return (
        filter_not_null(totals_df, "site")
        .join(broadcast(build_snapshot_calendar(totals_df)), "snapshot_date")
        .withColumn("next_size", next_size)
        .filter(
            col("next_day").isNotNull()
            & (
                to_wide_decimal(null_to_zero("next_size")) * 100
                < to_wide_decimal("size") * (100 - percent)
            )
        )
        .selectExpr(
            "next_day AS snapshot_date",
            "site",
            "if(next_size IS NULL, 'missing', 'drop') AS kind",
            "coalesce(next_size, 0) AS size",
            "size AS previous_size",
        )
    )


def stream_site_daily_totals(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep rows and bytes per snapshot day and site current in ``<out>/site_daily_totals``."""
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, out, 'stream')}/site_daily_totals",
        TOTALS_SCHEMA,
    )
    replicas_df = stream_table(
        create_small_state_session(spark), root, REPLICAS, files_per_batch
    )
    return process_available_input(
        compute_daily_site_totals(filter_not_null(replicas_df, "site")),
        "complete",
        table,
        table.replace,
    )


def stream_site_drop_alerts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    percent: int = 20,
) -> DataFrame:
    """Maintain alerts in ``<out>/site_drop_alerts`` for sites that shrank by over ``percent`` or went missing.

    Alerts are recomputed from the totals after each batch, which retracts any that late data has resolved.
    """
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, out, 'stream')}/site_drop_alerts",
        ALERTS_SCHEMA,
    )

    def commit_batch(version: int, totals_df: DataFrame) -> None:
        table.replace(version, detect_size_drops(totals_df, percent))

    replicas_df = stream_table(
        create_small_state_session(spark), root, REPLICAS, files_per_batch
    )
    return process_available_input(
        compute_daily_site_totals(replicas_df), "complete", table, commit_batch
    )


def _deduplicate_replicas(rows: DataFrame) -> DataFrame:
    return keep_greatest(
        rows, ["snapshot_date", "site", "block_name"], CORRECTION_ORDER
    )


def get_clean_replica_table(spark: SparkSession, out: str) -> LayeredTable:
    """Return the output table of ``stream_replica_dedup``: one row per date, site and block, partitioned by date."""
    return LayeredTable(
        spark,
        f"{out}/clean_replicas",
        CLEAN_SCHEMA,
        _deduplicate_replicas,
        part=unix_date("snapshot_date"),
    )


def stream_replica_dedup(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate replicas by date, site and block into ``<out>/clean_replicas``, and return totals per date and site.

    The deduplicated data is about as large as the input, so the table itself serves as the state. Each batch
    appends only its own deduplicated rows; corrections supersede earlier records on read.
    """
    table = get_clean_replica_table(spark, resolve_output_folder(spark, out, "stream"))
    replicas_df = filter_not_null(
        stream_table(spark, root, REPLICAS, files_per_batch), "site", "block_name"
    )
    deduplicated_df = process_available_input(
        replicas_df, "append", table, table.merge, stateless=True
    )
    return deduplicated_df.groupBy("snapshot_date", "site").agg(
        count("*").alias("replicas"), total("size").alias("size")
    )
