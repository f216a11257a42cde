"""Queries on relationships between campaigns and the sites needed to cover each campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    size,
    sort_array,
)

from stowage.arguments import DEFAULT_DAY
from stowage.functions.names import PRIMARY, is_disk, get_name_segment, with_campaign
from stowage.operators.bounded import collect_site_names
from stowage.operators.components import connected_components
from stowage.operators.cover import greedy_set_cover
from stowage.operators.filters import filter_not_null
from stowage.operators.joins import salted_join
from stowage.operators.neighbours import find_nearest_neighbours
from stowage.sources.catalog import Catalog
from stowage.sources.tables import read_snapshot
from stowage.workspace import checkpoint_frame


def campaign_site_cover(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return an ordered list of disk sites covering each campaign's on-disk blocks, using greedy set cover."""
    disk_replicas = with_campaign(
        filter_not_null(read_snapshot(spark, root, day), "block_name").filter(is_disk())
    )
    selected_sites = greedy_set_cover(
        disk_replicas.selectExpr("campaign AS group", "block_name AS item", "site")
    )
    return selected_sites.toDF(
        "campaign", "step", "site", "new_blocks", "remaining_blocks"
    )


def campaign_families(spark: SparkSession, root: str, instances: str = "") -> DataFrame:
    """Group campaigns into families connected by shared primaries, directly or transitively."""
    edges = checkpoint_frame(
        with_campaign(Catalog(spark, root, instances).datasets.select("dataset"))
        .withColumn("primary", get_name_segment(PRIMARY))
        .filter("primary != '' AND campaign != ''")
        .groupBy("campaign", "primary")
        .agg(count_distinct("dataset").alias("datasets"))
    )
    # Use a bipartite graph so a shared primary needs one edge per campaign instead of one per campaign pair.
    # Name segments cannot contain a slash, so the prefix prevents collisions between primary and campaign names.
    components = connected_components(
        edges.selectExpr("campaign AS a", "concat('/', primary) AS b")
    )
    members = (
        edges.groupBy("campaign")
        .agg(F.sum("datasets").alias("datasets"))
        .join(components.withColumnRenamed("node", "campaign"), "campaign")
    )
    families = members.groupBy("component").agg(
        F.min("campaign").alias("family"),
        count("*").alias("family_campaigns"),
        F.sum("datasets").alias("family_datasets"),
    )
    return salted_join(
        members, families, ["component"], "campaign", like=components
    ).drop("component", "datasets")


def similar_campaign_placement(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_DAY,
    min_sites: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """For each campaign at ``min_sites`` or more sites, find another with similar sites and thus shared failure risk.

    The reported Jaccard similarity is exact. For each campaign, the neighbour is the best match or within 0.1
    of it with at least 99% probability.
    """
    replicas = with_campaign(filter_not_null(read_snapshot(spark, root, day), "site"))
    placements = (
        replicas.select(col("campaign").alias("name"), "site")
        .distinct()
        .groupBy("name")
        .agg(sort_array(collect_list("site")).alias("sites"))
        .filter(size("sites") >= min_sites)
    )
    return find_nearest_neighbours(
        checkpoint_frame(placements), collect_site_names(replicas), min_similarity
    ).withColumnRenamed("name", "campaign")
