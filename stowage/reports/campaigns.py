"""Campaign reports: top campaigns by size, top sites by campaign count, and top campaign-tier pairs by size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, desc, lit, row_number

from stowage.arguments import DEFAULT_DAY, DEFAULT_INSTANCE, parse_day
from stowage.functions.formatting import (
    format_ratio,
    format_markdown_row,
    format_petabytes,
)
from stowage.functions.numbers import to_wide_decimal
from stowage.plans.campaigns.sites import CHARTED_CAMPAIGNS, CampaignTables
from stowage.plans.campaigns.sizes import (
    RANKINGS,
    get_top_campaigns_per_ranking,
    compute_campaign_tier_sizes,
    get_top_campaign_tiers,
)
from stowage.sinks.markdown import (
    Section,
    collect_lines,
    collect_lines_by_section,
    write_report,
)
from stowage.sources.catalog import Catalog
from stowage.sources.tables import read_snapshot
from stowage.workspace import resolve_output_folder, checkpoint_frame

REPORTED_CAMPAIGNS = 10
REPORTED_SITES = 10
REPORTED_PAIRS = 20

CAMPAIGN_HEADER = (
    "Campaign",
    "Replicated (PB - PiB)",
    "Catalogued (PB - PiB)",
    "Ratio",
    "Largest site",
    "Second site",
    "At largest site (PB - PiB)",
    "At second site (PB - PiB)",
    "Sites",
)
SHARE_HEADER = ("Campaign", "Site", "Share (%)")
SITE_HEADER = ("Site", "Campaign count")
PAIR_HEADER = (
    "Campaign",
    "Tier",
    "Catalogued (PB - PiB)",
    "Replicated (PB - PiB)",
    "On disk (PB - PiB)",
    "Ratio",
)


def _replication_ratio() -> Column:
    return format_ratio("replica_size", "catalog_size", 2)


def _build_campaign_lines(tables: CampaignTables) -> DataFrame:
    line = format_markdown_row(
        "campaign",
        format_petabytes("replica_size"),
        format_petabytes("catalog_size"),
        _replication_ratio(),
        "mss_name",
        "second_mss_name",
        format_petabytes("mss"),
        format_petabytes("second_mss"),
        "sites",
    )
    top_campaigns = tables.with_leading_sites(
        get_top_campaigns_per_ranking(tables.sizes, REPORTED_CAMPAIGNS)
    )
    return checkpoint_frame(
        top_campaigns.select("ranking", "position", "campaign", line.alias("line"))
    )


def _build_campaign_sections(lines_df: DataFrame) -> list[Section]:
    lines = collect_lines_by_section(lines_df, "ranking")
    return [
        Section(
            f"The {REPORTED_CAMPAIGNS} largest campaigns by {ranking} size",
            CAMPAIGN_HEADER,
            lines[ranking],
        )
        for ranking in RANKINGS
    ]


def _build_share_lines(tables: CampaignTables) -> DataFrame:
    position = row_number().over(
        Window.partitionBy("ranking").orderBy("position", desc("size"), "site")
    )
    line = format_markdown_row(
        "campaign",
        "site",
        format_ratio(to_wide_decimal("size") * 100, "replica_size", 1),
    )
    return checkpoint_frame(
        tables.site_shares(CHARTED_CAMPAIGNS).select(
            "ranking", position.alias("position"), line.alias("line")
        )
    )


def _build_share_sections(lines_df: DataFrame) -> list[Section]:
    lines = collect_lines_by_section(lines_df, "ranking")
    return [
        Section(
            f"Where the {CHARTED_CAMPAIGNS} largest campaigns by {ranking} size are",
            SHARE_HEADER,
            lines[ranking],
        )
        for ranking in RANKINGS
    ]


def build_site_count_lines(site_counts: DataFrame) -> DataFrame:
    """Return the top sites by campaign count, each with its Markdown table ``line``."""
    return site_counts.filter(col("position") <= REPORTED_SITES).withColumn(
        "line", format_markdown_row("site", "campaign_count")
    )


def build_site_count_section(lines_df: DataFrame) -> Section:
    """Build the report section from the output of ``build_site_count_lines``."""
    return Section(
        f"The {REPORTED_SITES} sites with most campaigns",
        SITE_HEADER,
        collect_lines(lines_df),
    )


def _build_pair_lines(
    spark: SparkSession, root: str, day: str, instance: str
) -> DataFrame:
    sizes = compute_campaign_tier_sizes(
        read_snapshot(spark, root, day), Catalog.of_instance(spark, root, instance)
    )
    line = format_markdown_row(
        "campaign",
        "tier",
        format_petabytes("catalog_size"),
        format_petabytes("replica_size"),
        format_petabytes("size_on_disk"),
        _replication_ratio(),
    )
    top_pairs = get_top_campaign_tiers(sizes.fillna(0), REPORTED_PAIRS)
    return checkpoint_frame(
        top_pairs.select("position", "campaign", "tier", line.alias("line"))
    )


def _build_pair_section(lines_df: DataFrame) -> Section:
    return Section(
        f"The {REPORTED_PAIRS} largest campaign and tier pairs",
        PAIR_HEADER,
        collect_lines(lines_df),
    )


def report_campaigns(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    instances: str = "",
) -> DataFrame:
    """The ten largest campaigns by catalog size and by replicated size. Writes ``<out>/campaigns.md``."""
    lines_df = _build_campaign_lines(CampaignTables(spark, root, day, instances))
    path = f"{resolve_output_folder(spark, out, 'campaign_report')}/campaigns.md"
    write_report(
        spark,
        path,
        f"Campaigns on {parse_day(day)}",
        _build_campaign_sections(lines_df),
    )
    return lines_df


def report_campaign_tier(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    instance: str = DEFAULT_INSTANCE,
) -> DataFrame:
    """The twenty largest campaign and tier pairs with their replication ratio. Writes ``<out>/campaign_tiers.md``."""
    lines_df = _build_pair_lines(spark, root, day, instance)
    path = f"{resolve_output_folder(spark, out, 'campaign_report')}/campaign_tiers.md"
    write_report(
        spark,
        path,
        f"Campaigns by data tier on {parse_day(day)}",
        [_build_pair_section(lines_df)],
    )
    return lines_df


def report_campaign_overview(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    instance: str = DEFAULT_INSTANCE,
) -> DataFrame:
    """Combine all campaign tables in one report: both rankings, site shares, top sites and campaign-tier pairs.

    Writes ``<out>/campaign_overview.md``. The pairs cover only ``instance``; the other tables cover all instances.
    """
    pair_lines = _build_pair_lines(spark, root, day, instance)
    tables = CampaignTables(spark, root, day)
    campaign_lines = _build_campaign_lines(tables)
    share_lines = _build_share_lines(tables)
    site_lines = build_site_count_lines(tables.site_counts(REPORTED_SITES))

    sections = _build_campaign_sections(campaign_lines) + _build_share_sections(
        share_lines
    )
    sections += [build_site_count_section(site_lines), _build_pair_section(pair_lines)]
    path = (
        f"{resolve_output_folder(spark, out, 'campaign_report')}/campaign_overview.md"
    )
    write_report(spark, path, f"Campaign overview on {parse_day(day)}", sections)

    section_dfs = [
        campaign_lines.withColumn("section", concat(lit("campaigns_by_"), "ranking")),
        share_lines.withColumn("section", concat(lit("shares_by_"), "ranking")),
        site_lines.withColumn("section", lit("sites")),
        pair_lines.withColumn("section", lit("campaign_tiers")),
    ]
    return reduce(
        DataFrame.union,
        (df.select("section", "position", "line") for df in section_dfs),
    )
