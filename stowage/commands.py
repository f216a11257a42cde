"""Registry of queries and jobs by name. Each takes a SparkSession and a root directory, then its own options."""

from __future__ import annotations

from stowage.jobs import campaigns as campaign_jobs
from stowage.jobs import catalog as catalog_jobs
from stowage.jobs import catalog_load, dumps, ingest, standing, state, summaries
from stowage.jobs import replicas as replica_jobs
from stowage.jobs import tiers as tier_jobs
from stowage.models import file_sizes as file_size_models
from stowage.models import growth, recommendations, removals, site_profiles
from stowage.models import tiers as tier_models
from stowage.plans.campaigns import relations, sites, sizes
from stowage.plans.catalog import audits, file_sizes, selection, totals
from stowage.plans.replicas import (
    estimates,
    history,
    quality,
    rebalancing,
    reconciliation,
    redundancy,
    sharing,
    usage,
)
from stowage.plans.storage import footprint
from stowage.reports import campaigns as campaign_reports
from stowage.reports import storage as storage_reports
from stowage.streaming import catalog as catalog_streams
from stowage.streaming import replicas as replica_streams
from stowage.streaming import storage as storage_streams

COMMANDS = {
    command.__name__: command
    for command in (
        # Jobs that write tables
        replica_jobs.site_totals,
        replica_jobs.replica_daily,
        replica_jobs.replica_daily_backfill,
        replica_jobs.csv_roundtrip_totals,
        catalog_jobs.dataset_file_totals,
        catalog_jobs.instance_union_counts,
        campaign_jobs.campaigns_by_replica_size,
        campaign_jobs.campaigns_by_catalog_size,
        campaign_jobs.site_campaign_count,
        campaign_jobs.campaign_tier_top,
        campaign_jobs.campaign_jobs_run,
        campaign_jobs.selected_jobs_run,
        campaign_jobs.campaign_site_matrix,
        catalog_load.load_catalog_exports,
        ingest.snapshot_ingest_run,
        dumps.replica_dump_load,
        dumps.csv_parts_merge,
        state.replica_state_upsert,
        summaries.approx_weekly_blocks,
        # Preset queries and jobs
        standing.recent_analysis_datasets,
        standing.sixth_series_releases,
        standing.sixth_series_jobs,
        standing.march_campaign_jobs,
        # Reports
        tier_jobs.report_tiers,
        campaign_reports.report_campaigns,
        campaign_reports.report_campaign_tier,
        campaign_reports.report_campaign_overview,
        storage_reports.storage_footprint,
        storage_reports.live_storage_footprint,
        # Catalog
        totals.dataset_file_totals_exact,
        totals.valid_dataset_sizes,
        totals.tier_catalog_totals,
        totals.catalog_growth_monthly,
        selection.dataset_parts,
        selection.dataset_selection,
        selection.era_release_selection,
        audits.catalog_integrity_checks,
        audits.block_declaration_audit,
        audits.cross_instance_files,
        file_sizes.approx_file_size_quantiles,
        file_sizes.file_size_outliers,
        # Replicas
        usage.disk_replica_filter,
        usage.dataset_disk_sizes,
        usage.readable_dataset_sizes,
        usage.tier_by_site_class,
        usage.group_usage_cube,
        usage.replica_age_profile,
        usage.dataset_concentration,
        quality.replica_snapshot_range,
        quality.replica_quality_profile,
        history.site_daily_churn,
        history.replica_lifetimes,
        history.replica_moves,
        history.group_byte_days,
        redundancy.replication_factor,
        redundancy.site_loss_impact,
        redundancy.disk_cleanup_candidates,
        rebalancing.site_fill_levels,
        rebalancing.disk_rebalance_plan,
        rebalancing.capacity_rebalance_plan,
        reconciliation.catalog_replica_reconciliation,
        reconciliation.orphan_replicas,
        reconciliation.unreplicated_blocks,
        reconciliation.retired_data_on_disk,
        reconciliation.dataset_site_completeness,
        reconciliation.tape_archival_latency,
        sharing.site_overlap,
        sharing.site_centrality,
        estimates.approx_site_distincts,
        estimates.approx_heavy_placements,
        # Campaigns
        sizes.campaign_catalog_sizes,
        sizes.campaign_catalog_sizes_scoped,
        sizes.campaign_sizes,
        sizes.common_campaign_count,
        sizes.campaign_rank_changes,
        sites.campaign_site_sizes,
        sites.campaign_top_sites,
        sites.campaign_site_share,
        relations.campaign_site_cover,
        relations.campaign_families,
        relations.similar_campaign_placement,
        # Cluster storage
        footprint.storage_directory_usage,
        # Streaming queries
        replica_streams.stream_site_daily_totals,
        replica_streams.stream_site_drop_alerts,
        replica_streams.stream_replica_dedup,
        catalog_streams.stream_valid_campaign_sizes,
        catalog_streams.stream_production_bursts,
        catalog_streams.stream_block_completion,
        storage_streams.stream_storage_growth,
        # Models
        growth.site_growth_forecast,
        site_profiles.site_profile_clusters,
        file_size_models.file_size_model,
        tier_models.dataset_tier_classifier,
        removals.replica_removal_model,
        recommendations.site_recommendations,
    )
}
