"""Daily replica aggregates, written as CSV to ``<out>/YYYY/MM/DD``."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_distinct

from stowage import filesystem
from stowage.arguments import DEFAULT_DAY, format_day, parse_day, parse_list
from stowage.functions.names import is_disk, site_class
from stowage.functions.numbers import total
from stowage.jobs.together import run_concurrently
from stowage.operators.bounded import MAX_DAYS, collect_bounded
from stowage.plans.replicas.base import ENTRY_SCHEMA, aggregate_replica_entries
from stowage.plans.replicas.usage import disk_replica_filter
from stowage.sinks.csv import through_csv, write_csv
from stowage.sinks.folders import get_dated_folder
from stowage.sources.csv import MULTILINE_MARKER, read_csv
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import read_snapshot, read_table
from stowage.workspace import resolve_output_folder

SOURCE_MARKER_FILE = "_SOURCE"


def replica_daily(
    spark: SparkSession, root: str, out: str | None = None, day: str = DEFAULT_DAY
) -> DataFrame:
    """Sum one snapshot's bytes on disk by site, dataset, creation time and group. Writes only if ``out`` is set."""
    entries = aggregate_replica_entries(disk_replica_filter(spark, root, day))
    if out:
        write_csv(entries, get_dated_folder(out, parse_day(day)))
    return entries


def site_totals(
    spark: SparkSession, root: str, out: str | None = None, day: str = DEFAULT_DAY
) -> DataFrame:
    """Write one snapshot's entries for all sites, including tape, and return their count and total size per site."""
    entries = aggregate_replica_entries(read_snapshot(spark, root, day))
    written = through_csv(
        entries,
        get_dated_folder(
            resolve_output_folder(spark, out, "site_totals"), parse_day(day)
        ),
    )
    return written.groupBy("site").agg(
        count("*").alias("row_count"), total("size").alias("sum_size")
    )


def refresh_daily_folders(
    spark: SparkSession,
    root: str,
    out: str,
    concerned: Column,
    redo: Collection[date] = (),
) -> DataFrame:
    """Refresh the folder of each day with rows matching ``concerned``, and read back all entries for those days.

    Each completed folder has a marker file with the row count and latest load time of its source rows. Days with a
    missing or stale marker are rewritten. Days commit independently, so an interruption loses only those in progress.
    """
    by_day = (
        read_table(spark, root, REPLICAS).filter(concerned).groupBy("snapshot_date")
    )
    markers = dict(
        collect_bounded(
            by_day.agg(concat_ws(" ", count("*"), F.max("loaded_at"))), MAX_DAYS, "days"
        )
    )

    def refresh_day(day: date) -> None:
        path = f"{get_dated_folder(out, day)}/{SOURCE_MARKER_FILE}"
        if (
            day in redo
            or not filesystem.exists(spark, path)
            or filesystem.read_text(spark, path) != markers[day]
        ):
            replica_daily(spark, root, out, format_day(day))
            filesystem.write_text(spark, path, markers[day])

    run_concurrently(
        spark, {format_day(day): partial(refresh_day, day) for day in sorted(markers)}
    )
    return read_csv(
        spark, [get_dated_folder(out, day) for day in markers], ENTRY_SCHEMA
    )


def replica_daily_backfill(
    spark: SparkSession, root: str, out: str | None = None, redo: str = ""
) -> DataFrame:
    """Backfill ``replica_daily`` for days that are incomplete or have late rows, and return totals for every day.

    ``redo`` lists days to rewrite even if they are up to date.
    """
    forced_days = {parse_day(day) for day in parse_list(redo)}
    return (
        refresh_daily_folders(
            spark,
            root,
            resolve_output_folder(spark, out, "replica_daily"),
            is_disk(),
            forced_days,
        )
        .groupBy("date")
        .agg(
            count("*").alias("entries"),
            count_distinct("site").alias("sites"),
            total("size").alias("size"),
        )
    )


def csv_roundtrip_totals(
    spark: SparkSession, root: str, out: str | None = None, day: str = DEFAULT_DAY
) -> DataFrame:
    """Export one snapshot as CSV and compute control totals per site class from the exported files.

    The export is written to ``<out>/block_replicas.csv``, so ``out`` can serve as the root of any replica query.
    """
    snapshot = read_snapshot(spark, root, day)
    folder = (
        f"{resolve_output_folder(spark, out, 'snapshot_export')}/{REPLICAS.name}.csv"
    )
    exported = through_csv(snapshot.toDF(*REPLICAS.stored_names), folder)
    filesystem.write_text(spark, f"{folder}/{MULTILINE_MARKER}", "")
    return (
        exported.toDF(*snapshot.columns)
        .groupBy(site_class().alias("site_class"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("dataset").alias("datasets"),
            total("size").alias("bytes"),
        )
    )
