"""Nightly job that ingests the raw dumps and refreshes the daily aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date

from stowage.functions.names import is_disk
from stowage.functions.numbers import total
from stowage.jobs.dumps import replica_dump_load
from stowage.jobs.replicas import refresh_daily_folders
from stowage.operators.bounded import MAX_DAYS, collect_distinct_values
from stowage.plans.replicas.base import aggregate_replica_entries
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import extend_root, read_own_rows, read_table
from stowage.workspace import resolve_output_folder


def _aggregate_site_totals(entries: DataFrame, prefix: str = "") -> DataFrame:
    by_site = entries.groupBy(
        to_date("date", "yyyyMMdd").alias("snapshot_date"), "site"
    )
    return by_site.agg(
        count("*").alias(f"{prefix}entries"), total("size").alias(f"{prefix}size")
    )


def snapshot_ingest_run(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Load the raw dumps into the snapshot history and refresh the disk aggregates for the affected days.

    ``root`` is not modified. New and quarantined rows are written to ``out`` by ``replica_dump_load``, and ``out``
    becomes a root that combines them with all tables in ``root``. Aggregates are written to
    ``<out>/replicas/YYYY/MM/DD``. The job is idempotent: a rerun, even after an interruption, skips completed work.

    Returns the entry count and bytes per disk site and affected day, before and after adding the new rows.
    """
    out = resolve_output_folder(spark, out, "snapshot_ingest")
    extend_root(spark, out, root)
    replica_dump_load(spark, root, out)

    affected_days = collect_distinct_values(
        read_own_rows(spark, out, REPLICAS), "snapshot_date", MAX_DAYS
    )
    is_affected = col("snapshot_date").isin(affected_days) & is_disk()
    current = _aggregate_site_totals(
        refresh_daily_folders(spark, out, f"{out}/replicas", is_affected)
    )
    previous = _aggregate_site_totals(
        aggregate_replica_entries(
            read_table(spark, root, REPLICAS).filter(is_affected)
        ),
        "previous_",
    )
    return previous.join(current, ["snapshot_date", "site"], "right").fillna(0)
