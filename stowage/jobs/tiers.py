"""Tier report job that builds two CSV aggregates from the raw tables and renders a Markdown report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowage.arguments import DEFAULT_DAY, DEFAULT_INSTANCE, parse_day, parse_instance
from stowage.jobs.catalog import DATASET_TOTALS_FOLDER, dataset_file_totals
from stowage.jobs.replicas import replica_daily
from stowage.jobs.together import run_concurrently
from stowage.plans.catalog.totals import DATASET_TOTALS_SCHEMA
from stowage.plans.replicas.base import ENTRY_SCHEMA
from stowage.reports.storage import build_footprint_section, read_stream_footprint
from stowage.reports.tiers import build_tier_lines, build_tier_sections
from stowage.sinks.folders import get_dated_folder
from stowage.sinks.markdown import write_report
from stowage.sources.csv import read_csv
from stowage.workspace import resolve_output_folder, checkpoint_frame


def report_tiers(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    instance: str = DEFAULT_INSTANCE,
) -> DataFrame:
    """Build ``<out>/tiers.md`` from the raw tables: top tiers per site class and in the catalog, then stream sizes.

    Replica entries are written to ``<out>/replicas/YYYY/MM/DD`` and dataset totals to ``<out>/datasets``. The
    report is built from those files and is not written if any aggregation fails.
    """
    snapshot_date = parse_day(day)
    parse_instance(instance)
    out = resolve_output_folder(spark, out, "tier_report")
    aggregates = run_concurrently(
        spark,
        {
            "replica entries": partial(
                replica_daily, spark, root, f"{out}/replicas", day
            ),
            "dataset totals": partial(dataset_file_totals, spark, root, out, instance),
            "stream sizes": lambda: build_footprint_section(
                read_stream_footprint(spark, root)
            ),
        },
    )

    entries = read_csv(
        spark, get_dated_folder(f"{out}/replicas", snapshot_date), ENTRY_SCHEMA
    )
    tier_lines = checkpoint_frame(
        build_tier_lines(
            entries,
            read_csv(spark, f"{out}/{DATASET_TOTALS_FOLDER}", DATASET_TOTALS_SCHEMA),
        )
    )
    sections = [*build_tier_sections(tier_lines), aggregates["stream sizes"]]
    write_report(spark, f"{out}/tiers.md", f"Data tiers on {snapshot_date}", sections)
    return tier_lines
