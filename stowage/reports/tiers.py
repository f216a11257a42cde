"""Report tables of the top data tiers for each site class and for the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stowage.functions.formatting import format_markdown_row, format_terabytes
from stowage.plans.replicas.usage import REPORTED_SITE_CLASSES, rank_tiers_by_site_class
from stowage.plans.tiers import rank_tiers
from stowage.sinks.markdown import Section, collect_lines_by_section

REPORTED_TIERS = 5
TIER_HEADER = ("Tier", "Count", "Size (TB)")
CATALOG_SECTION = "catalog"
HEADINGS = {
    **{
        name: f"{name} sites: the {REPORTED_TIERS} tiers with most entries on disk"
        for name in REPORTED_SITE_CLASSES
    },
    CATALOG_SECTION: f"The catalog: the {REPORTED_TIERS} tiers with most datasets",
}


def build_tier_lines(entries: DataFrame, dataset_totals: DataFrame) -> DataFrame:
    """Return the top tiers for each site class and for the catalog, each with its Markdown table ``line``."""
    disk_tiers = rank_tiers_by_site_class(entries).withColumnRenamed(
        "site_class", "section"
    )
    catalog_tiers = rank_tiers(dataset_totals).withColumn(
        "section", lit(CATALOG_SECTION)
    )
    line = format_markdown_row("tier", "tier_count", format_terabytes("sum_size"))
    return (
        disk_tiers.unionByName(catalog_tiers)
        .filter(col("position") <= REPORTED_TIERS)
        .select(
            "section",
            "position",
            "tier",
            "tier_count",
            col("sum_size").alias("bytes"),
            line.alias("line"),
        )
    )


def build_tier_sections(lines_df: DataFrame) -> list[Section]:
    """Build report sections from the output of ``build_tier_lines``: site classes in order, then the catalog."""
    lines = collect_lines_by_section(lines_df, "section")
    return [
        Section(heading, TIER_HEADER, lines[name]) for name, heading in HEADINGS.items()
    ]
