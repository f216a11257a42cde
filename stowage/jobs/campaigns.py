"""The campaign job with its three outputs, the campaign-tier job, and the campaign-by-site matrix.

``selection`` accepts any ``dataset_filter`` criteria. If none are given, a job processes its entire input.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, expr, lit

from stowage.arguments import DEFAULT_DAY, DEFAULT_INSTANCE, parse_day, parse_instance
from stowage.functions.numbers import array_sum, total
from stowage.jobs.catalog import DATASET_TOTALS_FOLDER
from stowage.jobs.together import run_concurrently
from stowage.plans.campaigns.sites import CampaignTables, build_size_vectors
from stowage.plans.campaigns.sizes import (
    RANKING_LIMIT,
    RANKINGS,
    compute_campaign_tier_sizes,
    get_top_campaign_tiers,
    get_top_campaigns,
)
from stowage.plans.catalog.totals import compute_declared_dataset_totals
from stowage.reports.campaigns import build_site_count_lines, build_site_count_section
from stowage.sinks.csv import through_csv, write_csv
from stowage.sinks.markdown import write_report
from stowage.sources.catalog import Catalog, dataset_filter
from stowage.sources.tables import read_snapshot
from stowage.workspace import resolve_output_folder, checkpoint_frame

log = logging.getLogger(__name__)

RANKING_COLUMNS = [
    "campaign",
    "replica_size",
    "catalog_size",
    "sites",
    "mss",
    "mss_name",
    "second_mss",
    "second_mss_name",
    "position",
]

# Ranking measure for each output directory of the campaign and campaign-tier jobs.
OUTPUT_MEASURES = {
    "by_replica": "replica_size",
    "by_catalog": "catalog_size",
    "site_campaign_count": "campaign_count",
    "campaign_tier": "catalog_size + replica_size",
}


def pivot_site_sizes(df: DataFrame, id_cols: list[str], sites: list[str]) -> DataFrame:
    """Select ``id_cols`` and expand the ``sizes`` array into one column per site, using the exact site names."""
    return df.selectExpr(
        *id_cols, *(f"sizes[{index}]" for index in range(len(sites)))
    ).toDF(*id_cols, *sites)


def _report_common_campaigns(tables: CampaignTables) -> None:
    log.info(
        "%d campaigns have both valid catalog files and replicas", tables.sizes.count()
    )


def _write_ranking(tables: CampaignTables, ranking: str, out: str) -> DataFrame:
    top_campaigns_df = get_top_campaigns(tables.sizes, ranking, RANKING_LIMIT)
    sorted_df = (
        tables.with_leading_sites(top_campaigns_df)
        .coalesce(1)
        .sortWithinPartitions("position")
    )
    output_df = through_csv(
        pivot_site_sizes(sorted_df, RANKING_COLUMNS, tables.sites),
        f"{out}/by_{ranking}",
    )
    return output_df.select(*RANKING_COLUMNS)


def _write_site_counts(tables: CampaignTables, out: str) -> DataFrame:
    return through_csv(tables.site_counts(RANKING_LIMIT), f"{out}/site_campaign_count")


def _write_all(tables: CampaignTables, out: str) -> dict[str, DataFrame]:
    _report_common_campaigns(tables)
    rankings = {
        f"by_{ranking}": _write_ranking(tables, ranking, out) for ranking in RANKINGS
    }
    return {**rankings, "site_campaign_count": _write_site_counts(tables, out)}


def campaigns_by_replica_size(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    instances: str = "",
    **selection: str | None,
) -> DataFrame:
    """Return the top 100 campaigns by replicated bytes, with their catalog size and top two sites.

    Writes them to ``<out>/by_replica`` with one column per site, and logs the number of candidate campaigns.
    """
    tables = CampaignTables(spark, root, day, instances, **selection)
    _report_common_campaigns(tables)
    return _write_ranking(
        tables, "replica", resolve_output_folder(spark, out, "campaigns")
    )


def campaigns_by_catalog_size(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    instances: str = "",
    **selection: str | None,
) -> DataFrame:
    """Return the top 100 campaigns by valid catalog bytes, with their replicated size and top two sites.

    Writes them to ``<out>/by_catalog`` with one column per site.
    """
    tables = CampaignTables(spark, root, day, instances, **selection)
    return _write_ranking(
        tables, "catalog", resolve_output_folder(spark, out, "campaigns")
    )


def site_campaign_count(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    **selection: str | None,
) -> DataFrame:
    """Return the top 100 sites by campaign count.

    Writes them to ``<out>/site_campaign_count``, and the top ten to ``<out>/site_campaign_count.md``.
    """
    tables = CampaignTables(spark, root, day, **selection)
    out = resolve_output_folder(spark, out, "campaigns")
    counts_df = _write_site_counts(tables, out)
    title = f"Campaigns per site on {parse_day(day)}"
    write_report(
        spark,
        f"{out}/site_campaign_count.md",
        title,
        [build_site_count_section(build_site_count_lines(counts_df))],
    )
    return counts_df


def campaign_tier_top(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    instance: str = DEFAULT_INSTANCE,
    **selection: str | None,
) -> DataFrame:
    """Return the 100 largest campaign-tier pairs with their catalog, replicated and on-disk bytes.

    Writes ``<out>/campaign_tier`` only if ``out`` is given.
    """
    catalog = Catalog.of_instance(spark, root, instance, **selection)
    top_pairs_df = get_top_campaign_tiers(
        compute_campaign_tier_sizes(read_snapshot(spark, root, day), catalog),
        RANKING_LIMIT,
    )
    return through_csv(top_pairs_df, f"{out}/campaign_tier") if out else top_pairs_df


def campaign_jobs_run(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    instance: str = DEFAULT_INSTANCE,
    **selection: str | None,
) -> DataFrame:
    """Run the campaign and campaign-tier jobs concurrently and return control totals for their four CSV outputs.

    The campaign job covers all instances, the campaign-tier job only ``instance``. If one job fails, the
    other still finishes before the exception is raised.
    """
    parse_day(day)
    parse_instance(instance)
    dataset_filter(**selection)
    out = resolve_output_folder(spark, out, "campaigns")

    def run_campaign_job() -> dict[str, DataFrame]:
        return _write_all(CampaignTables(spark, root, day, **selection), out)

    def run_campaign_tier_job() -> dict[str, DataFrame]:
        return {
            "campaign_tier": campaign_tier_top(
                spark, root, out, day, instance, **selection
            )
        }

    results = run_concurrently(
        spark,
        {"campaign job": run_campaign_job, "campaign-tier job": run_campaign_tier_job},
    )
    control_totals = [
        output_df.agg(
            lit(output_name).alias("output"),
            count("*").alias("row_count"),
            total(expr(OUTPUT_MEASURES[output_name])).alias("total"),
        )
        for outputs in results.values()
        for output_name, output_df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, control_totals)


def selected_jobs_run(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    instance: str = DEFAULT_INSTANCE,
    **selection: str | None,
) -> DataFrame:
    """Run the catalog, campaign and campaign-tier jobs concurrently on the selected datasets and union the results.

    Writes ``<out>/datasets`` and the four outputs of ``campaign_jobs_run``. Returns the written datasets, the
    campaigns ranked by replicated bytes, and the pairs keyed by ``campaign/tier``, which is also their tie-breaker.
    """
    catalog = Catalog.of_instance(spark, root, instance, **selection)
    tables = CampaignTables(spark, root, day, **selection)
    pair_key = concat_ws("/", "campaign", "tier")
    pair_sizes_df = compute_campaign_tier_sizes(
        read_snapshot(spark, root, day), catalog
    )
    top_pairs_df = get_top_campaign_tiers(
        pair_sizes_df, RANKING_LIMIT, ties_by=[pair_key]
    )
    out = resolve_output_folder(spark, out, "selected_jobs")
    jobs = {
        "catalog job": partial(
            through_csv,
            compute_declared_dataset_totals(catalog),
            f"{out}/{DATASET_TOTALS_FOLDER}",
        ),
        "campaign job": partial(_write_all, tables, out),
        "campaign-tier job": partial(through_csv, top_pairs_df, f"{out}/campaign_tier"),
    }
    datasets_df, campaign_outputs, top_pairs_df = run_concurrently(spark, jobs).values()
    size_cols = ["catalog_size", "replica_size"]
    return (
        datasets_df.selectExpr(
            "'dataset' AS job",
            "dataset AS entry",
            "size AS catalog_size",
            "NULL AS replica_size",
        )
        .union(
            campaign_outputs["by_replica"].select(
                lit("campaign"), "campaign", *size_cols
            )
        )
        .union(top_pairs_df.select(lit("campaign_tier"), pair_key, *size_cols))
    )


def campaign_site_matrix(
    spark: SparkSession, root: str, out: str | None = None, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return each campaign's bytes per site as a zero-filled array ordered by site name.

    Writes ``<out>/campaign_site_matrix`` with one column per site.
    """
    tables = CampaignTables(spark, root, day)
    matrix_df = checkpoint_frame(build_size_vectors(tables.site_sizes, tables.sites))
    output_dir = (
        f"{resolve_output_folder(spark, out, 'campaigns')}/campaign_site_matrix"
    )
    write_csv(pivot_site_sizes(matrix_df, ["campaign"], tables.sites), output_dir)
    return matrix_df.withColumn("total", array_sum("sizes"))
