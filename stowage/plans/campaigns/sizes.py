"""Catalog and replica sizes per campaign, and the campaign rankings built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from stowage.arguments import DEFAULT_DAY
from stowage.functions.names import with_campaign, with_tier
from stowage.functions.numbers import total, to_wide_decimal
from stowage.operators.filters import filter_not_null
from stowage.operators.ranking import Ordering, top_n, with_position
from stowage.plans.catalog.totals import (
    compute_file_totals,
    sum_columns,
    compute_valid_file_totals,
)
from stowage.plans.replicas.base import build_snapshot_calendar
from stowage.plans.replicas.usage import compute_replicated_dataset_sizes
from stowage.sources.catalog import DATASET_KEY, VALID, Catalog
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import read_snapshot, read_table

RANKING_LIMIT = 100

# Maps each campaign ranking to its sort column, in report order.
RANKINGS = {"catalog": "catalog_size", "replica": "replica_size"}


def compute_catalog_sizes(catalog: Catalog) -> DataFrame:
    """Compute ``catalog_size`` for each campaign with valid files; null if all file sizes are null."""
    return (
        with_campaign(compute_valid_file_totals(catalog))
        .groupBy("campaign")
        .agg(F.sum("size").alias("catalog_size"))
    )


def compute_replica_sizes(replicas: DataFrame, *keys: str) -> DataFrame:
    """Compute ``replica_size`` across all sites, grouped by ``keys`` and campaign; null if all sizes are null."""
    return (
        with_campaign(filter_not_null(replicas, "site"))
        .groupBy(*keys, "campaign")
        .agg(F.sum("size").alias("replica_size"))
    )


def get_top_campaigns(sizes: DataFrame, ranking: str, limit: int) -> DataFrame:
    """Return the top ``limit`` campaigns of one ranking with their ``position``, sorting null sizes last."""
    return top_n(sizes, limit, [desc(RANKINGS[ranking]), "campaign"])


def get_top_campaigns_per_ranking(sizes: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` campaigns of each ``ranking``, treating null sizes as 0."""
    by_catalog, by_replica = (
        get_top_campaigns(sizes.fillna(0), ranking, limit).withColumn(
            "ranking", lit(ranking)
        )
        for ranking in RANKINGS
    )
    return by_catalog.unionByName(by_replica)


def compute_campaign_tier_sizes(replicas: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute catalog, replica and on-disk bytes per campaign and tier for datasets present in both sources."""
    catalog_sizes = (
        compute_valid_file_totals(catalog)
        .groupBy("dataset")
        .agg(F.sum("size").alias("catalog_size"))
    )
    return (
        with_tier(
            with_campaign(
                catalog_sizes.join(
                    compute_replicated_dataset_sizes(replicas), "dataset"
                )
            )
        )
        .groupBy("campaign", "tier")
        .agg(*sum_columns("catalog_size", "replica_size", "size_on_disk"))
    )


def get_top_campaign_tiers(
    sizes: DataFrame, limit: int, ties_by: Ordering = ("campaign", "tier")
) -> DataFrame:
    """Return the top ``limit`` (campaign, tier) pairs by catalog plus replica bytes, with their ``position``."""
    return top_n(
        sizes,
        limit,
        [(to_wide_decimal("catalog_size") + col("replica_size")).desc(), *ties_by],
    )


def campaign_catalog_sizes_scoped(
    spark: SparkSession, root: str, instances: str = ""
) -> DataFrame:
    """Return valid catalog bytes per campaign, joining on IDs only within the same instance."""
    return compute_catalog_sizes(Catalog(spark, root, instances)).fillna(0)


def campaign_catalog_sizes(
    spark: SparkSession, root: str, instances: str = ""
) -> DataFrame:
    """Return valid catalog bytes per campaign, both with and without the instance in the join key.

    IDs are not unique across instances, so ``unscoped_size`` overcounts files and attributes them to the wrong
    campaigns. It is kept for comparison with figures computed that way; ``scoped_size`` is the correct value.
    """
    catalog = Catalog(spark, root, instances)
    # Each side has at most one row per ID and instance, so each join's fan-out is bounded by the instance count.
    file_totals = compute_file_totals(catalog.files, *DATASET_KEY).withColumnRenamed(
        "inst", "file_inst"
    )
    valid_types = catalog.access_types.filter(
        col("access_type") == VALID
    ).withColumnRenamed("inst", "type_inst")
    same_instance = (col("inst") == col("file_inst")) & (
        col("inst") == col("type_inst")
    )
    return (
        with_campaign(catalog.datasets)
        .join(valid_types, "access_type_id")
        .join(file_totals, "dataset_id")
        .groupBy("campaign")
        .agg(
            total("size").alias("unscoped_size"),
            total(when(same_instance, col("size"))).alias("scoped_size"),
        )
    )


def campaign_sizes(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY, instances: str = ""
) -> DataFrame:
    """Compare catalog and replica bytes per campaign, including campaigns present in only one source."""
    catalog_sizes = campaign_catalog_sizes_scoped(spark, root, instances)
    replica_sizes = compute_replica_sizes(read_snapshot(spark, root, day)).fillna(0)
    found_in = (
        when(col("replica_size").isNull(), "catalog")
        .when(col("catalog_size").isNull(), "replica")
        .otherwise("both")
    )
    return catalog_sizes.join(replica_sizes, "campaign", "full").select(
        "campaign",
        found_in.alias("found_in"),
        "catalog_size",
        "replica_size",
        try_divide("replica_size", "catalog_size").alias("ratio"),
    )


def common_campaign_count(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY, instances: str = ""
) -> DataFrame:
    """Return a single row counting the campaigns with replicas, with valid files, and with both."""
    return campaign_sizes(spark, root, day, instances).agg(
        count("replica_size").alias("replica_campaigns"),
        count("catalog_size").alias("catalog_campaigns"),
        count_if(col("found_in") == "both").alias("common_campaigns"),
    )


def campaign_rank_changes(
    spark: SparkSession, root: str, limit: int = RANKING_LIMIT
) -> DataFrame:
    """Return each snapshot's top campaigns with their previous position and growth since the previous snapshot."""
    daily_sizes = compute_replica_sizes(
        read_table(spark, root, REPLICAS), "snapshot_date"
    ).fillna(0)
    # Rank all campaigns on each day, since a top campaign's previous position may be beyond the limit.
    ranked = with_position(
        daily_sizes, [desc("replica_size"), "campaign"], ["snapshot_date"]
    )
    top_campaigns = ranked.filter(col("position") <= limit)
    join_keys = ["snapshot_date", "campaign"]
    previous_ranks = (
        ranked.join(broadcast(build_snapshot_calendar(ranked)), "snapshot_date")
        .selectExpr(
            "next_day AS snapshot_date",
            "campaign",
            "position AS previous_position",
            "replica_size AS before",
        )
        .join(broadcast(top_campaigns), join_keys, "left_semi")
    )
    return top_campaigns.join(previous_ranks, join_keys, "left").selectExpr(
        *join_keys,
        "replica_size",
        "int(position) AS position",
        "int(previous_position) AS previous_position",
        "replica_size - before AS growth",
    )
