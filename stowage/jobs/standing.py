"""Presets that call the generic jobs and queries with fixed arguments for recurring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.jobs.campaigns import campaign_jobs_run, selected_jobs_run
from stowage.plans.catalog.selection import dataset_selection, era_release_selection


def recent_analysis_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Run ``dataset_selection`` for recent or reprocessed analysis data, excluding test runs."""
    tiers = "SUMMARY,COMPACT,SIM-SUMMARY,SIM-COMPACT"
    patterns = "Thaw1[5-7],-(Redo|Legacy)"
    return dataset_selection(
        spark, root, tiers=tiers, patterns=patterns, antipatterns="_test,backfill"
    )


def sixth_series_releases(spark: SparkSession, root: str) -> DataFrame:
    """Run ``era_release_selection`` for 2015-era data produced by release series 6 since April 2015."""
    return era_release_selection(
        spark, root, era="Thaw15", release="REL_6_", created_from="20150401"
    )


def sixth_series_jobs(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Run ``selected_jobs_run`` on prompt and mixed 2015 data from release series 6, excluding test runs."""
    return selected_jobs_run(
        spark,
        root,
        out,
        tiers="RAW,SIM-RAW,SIM-SUMMARY,SIM-COMPACT",
        era="Thaw15",
        release="REL_6_",
        created_from="20150302",
        patterns="Prompt,Mixed",
        antipatterns="_test,backfill",
    )


def march_campaign_jobs(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Run ``campaign_jobs_run`` on the 2017-03-01 snapshot."""
    return campaign_jobs_run(spark, root, out, "20170301")
