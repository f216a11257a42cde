"""Recommend additional disk sites for each campaign."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit

from stowage.arguments import DEFAULT_DAY, parse_day
from stowage.functions.names import is_disk, with_campaign
from stowage.functions.numbers import integer_divide
from stowage.operators.bounded import collect_site_names
from stowage.operators.cooccurrence import (
    compute_site_cooccurrence,
    suggest_sites,
    to_symmetric_matrix,
)
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import read_table
from stowage.workspace import checkpoint_frame

# Probabilities are fixed-point millionths, so sums and ties do not depend on summation order.
PROBABILITY_SCALE = 1_000_000
# Sites that share few campaigns give noisy estimates, so smooth towards popular sites by this many campaigns.
POPULARITY_PRIOR = 0.5


def compute_site_affinity(cooccurrence: np.ndarray) -> np.ndarray:
    """Convert co-occurrence weights to the probability that a campaign at one site is also at another."""
    off_diagonal = cooccurrence - np.diag(np.diag(cooccurrence))
    smoothed = (
        off_diagonal
        + POPULARITY_PRIOR
        * PROBABILITY_SCALE
        * cooccurrence.sum(axis=0)
        / cooccurrence.sum()
    )
    return np.rint(PROBABILITY_SCALE * smoothed / smoothed.sum(axis=1, keepdims=True))


def site_recommendations(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` disk sites for each campaign, excluding sites that hosted it on or before ``day``.

    Sites rank higher if they tend to host the same campaigns as the campaign's existing sites. A campaign hosted
    nearly everywhere is weak evidence of affinity between any two sites, and is down-weighted accordingly.
    """
    is_up_to_day = col("snapshot_date") <= parse_day(day)
    campaign_sites_df = checkpoint_frame(
        with_campaign(
            read_table(spark, root, REPLICAS).filter(is_up_to_day & is_disk())
        )
        .select("campaign", "site")
        .distinct()
        .withColumn(
            "weight",
            integer_divide(
                lit(PROBABILITY_SCALE), count("*").over(Window.partitionBy("campaign"))
            ),
        )
    )
    sites = collect_site_names(campaign_sites_df)
    cooccurrence = to_symmetric_matrix(
        compute_site_cooccurrence(campaign_sites_df, "campaign", sites), "weight", sites
    )
    return suggest_sites(
        campaign_sites_df, "campaign", sites, compute_site_affinity(cooccurrence), limit
    )
