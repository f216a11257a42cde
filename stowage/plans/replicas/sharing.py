"""Overlap and centrality of sites, based on the data they share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from stowage.arguments import DEFAULT_DAY
from stowage.operators.bounded import create_local_dataframe, collect_site_names
from stowage.operators.cooccurrence import (
    compute_site_cooccurrence,
    to_symmetric_matrix,
)
from stowage.operators.filters import filter_not_null
from stowage.plans.replicas.base import deduplicate_by_max_size
from stowage.sources.tables import read_snapshot

TELEPORT_PROBABILITY = 0.15


def site_overlap(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Compute shared blocks, shared bytes and Jaccard similarity for each pair of sites with a block in common."""
    snapshot = read_snapshot(spark, root, day)
    replicas = deduplicate_by_max_size(
        snapshot, "block_name", "site"
    ).withColumnRenamed("size", "weight")
    # A site's co-occurrence with itself is its total block count.
    site_block_count = F.max(when(col("site_a") == col("site_b"), col("items")))
    union_count = sum(
        site_block_count.over(Window.partitionBy(column))
        for column in ("site_a", "site_b")
    ) - col("items")
    return (
        compute_site_cooccurrence(replicas, "block_name", collect_site_names(snapshot))
        .withColumn("jaccard", col("items") / union_count)
        .filter("site_a < site_b")
        .withColumnsRenamed({"items": "shared_blocks", "weight": "shared_bytes"})
    )


def site_centrality(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Compute site PageRank for a random walk from a site to one of its datasets, then to a site that hosts it.

    A single pass aggregates over datasets to get the site-to-site transition probabilities. The stationary
    distribution is then solved as a linear system with one unknown per site, without iterating over the data.
    """
    snapshot = filter_not_null(read_snapshot(spark, root, day), "site", "dataset")
    sites = collect_site_names(snapshot)
    site_probability = 1 / count("*").over(Window.partitionBy("dataset"))
    dataset_sites = (
        snapshot.select("dataset", "site")
        .distinct()
        .withColumn("weight", site_probability)
    )
    weight_matrix = to_symmetric_matrix(
        compute_site_cooccurrence(dataset_sites, "dataset", sites), "weight", sites
    )

    # Each dataset's weights sum to 1 across its sites, so the column sums are the dataset counts per site.
    dataset_counts = weight_matrix.sum(axis=0)
    teleport_vector = np.full(len(sites), TELEPORT_PROBABILITY) / len(sites)
    scores = np.linalg.solve(
        np.eye(len(sites))
        - (1 - TELEPORT_PROBABILITY) * weight_matrix / dataset_counts,
        teleport_vector,
    )
    rows = zip(sites, np.rint(dataset_counts).astype(np.int64), scores)
    return create_local_dataframe(
        spark, rows, "site string, datasets bigint, score double"
    )
