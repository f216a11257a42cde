"""Cluster sites by the data tiers they store."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stowage.arguments import DEFAULT_DAY
from stowage.functions.names import with_tier
from stowage.operators.bounded import collect_bounded, create_local_dataframe
from stowage.operators.filters import filter_not_null
from stowage.sources.tables import read_snapshot

MAX_PROFILE_CELLS = 1_000_000
RESTARTS = 20


def _compute_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def _init_centroids(points: np.ndarray, clusters: int, seed: int) -> np.ndarray:
    """Choose initial centroids with k-means++, weighting points by squared distance to the nearest chosen centroid."""
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < clusters:
        squared_distances = _compute_distances(points, centroids).min(axis=1) ** 2
        centroids = np.vstack(
            [
                centroids,
                rng.choice(points, p=squared_distances / squared_distances.sum()),
            ]
        )
    return centroids


def _run_lloyd_iterations(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return each point's cluster and distance to its centroid."""
    while True:
        distances = _compute_distances(points, centroids)
        labels, min_distances = distances.argmin(axis=1), distances.min(axis=1)
        # Reseed an empty cluster at the point farthest from its nearest centroid.
        cluster_masks = [labels == cluster for cluster in range(len(centroids))]
        means = np.array(
            [
                (
                    points[mask].mean(axis=0)
                    if mask.any()
                    else points[min_distances.argmax()]
                )
                for mask in cluster_masks
            ]
        )
        if np.array_equal(means, centroids):
            return labels, min_distances
        centroids = means


def k_means(points: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeded k-means run with the lowest inertia. No cluster is empty given enough distinct points."""
    clusters = min(clusters, len(np.unique(points, axis=0)))
    runs = (
        _run_lloyd_iterations(points, _init_centroids(points, clusters, seed))
        for seed in range(RESTARTS)
    )
    return min(runs, key=lambda run: np.square(run[1]).sum())


def site_profile_clusters(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY, clusters: int = 4
) -> DataFrame:
    """Cluster sites by their share of bytes per tier, and return each site's cluster and distance to its centroid.

    Spark aggregates the snapshot to one value per site and tier. That table does not grow with data volume, and
    is clustered in sorted order, so the result is independent of input partitioning.
    """
    tier_shares_df = (
        with_tier(
            filter_not_null(read_snapshot(spark, root, day), "site").filter("size > 0")
        )
        .groupBy("site", "tier")
        .agg(F.sum("size").alias("size"))
        .select(
            "site", "tier", col("size") / F.sum("size").over(Window.partitionBy("site"))
        )
    )
    assignments = []
    if rows := collect_bounded(
        tier_shares_df, MAX_PROFILE_CELLS, "pairs of site and tier"
    ):
        site_values, tier_values, shares = zip(*rows)
        sites, row_indices = np.unique(
            np.array(site_values, object), return_inverse=True
        )
        tiers, column_indices = np.unique(
            np.array(tier_values, object), return_inverse=True
        )
        profiles = np.zeros((len(sites), len(tiers)))
        profiles[row_indices, column_indices] = shares
        assignments = zip(sites, *k_means(profiles, clusters))
    return create_local_dataframe(
        spark, assignments, "site string, cluster int, distance double"
    )
