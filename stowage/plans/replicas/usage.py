"""Site storage usage in a single snapshot."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    desc,
    grouping,
    try_divide,
    when,
)

from stowage.arguments import DEFAULT_DAY
from stowage.functions.formatting import format_readable_size
from stowage.functions.names import is_disk, site_class, with_tier
from stowage.functions.numbers import total
from stowage.functions.times import epoch_to_utc_date
from stowage.operators.filters import filter_not_null
from stowage.operators.ranking import with_running_total
from stowage.plans.replicas.base import aggregate_replica_entries
from stowage.plans.tiers import rank_tiers
from stowage.sources.tables import read_snapshot

REPORTED_SITE_CLASSES = ("T1", "T2", "T3")

# Inclusive lower bound of each age bucket, in days.
AGE_BUCKET_LOWER_BOUNDS = (0, 30, 180, 365, 730)


def compute_replicated_dataset_sizes(snapshot: DataFrame) -> DataFrame:
    """Compute ``replica_size`` and ``size_on_disk`` per dataset name. A sum is null if all its inputs are null."""
    disk_size = when(is_disk(), col("size")).otherwise(0)
    return (
        filter_not_null(snapshot, "site", "dataset")
        .groupBy("dataset")
        .agg(
            F.sum("size").alias("replica_size"), F.sum(disk_size).alias("size_on_disk")
        )
    )


def rank_tiers_by_site_class(entries: DataFrame) -> DataFrame:
    """Rank the tiers of replica entries within each reported site class."""
    classified_entries = entries.withColumn("site_class", site_class())
    return rank_tiers(
        classified_entries.filter(col("site_class").isin(*REPORTED_SITE_CLASSES)),
        "site_class",
    )


def disk_replica_filter(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return the disk replicas in a snapshot, excluding tape and transfer buffers."""
    return read_snapshot(spark, root, day).filter(is_disk())


def dataset_disk_sizes(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Compute each dataset's total and on-disk bytes across all its replicas."""
    return compute_replicated_dataset_sizes(read_snapshot(spark, root, day))


def readable_dataset_sizes(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return each dataset's replicated and on-disk bytes, with human-readable sizes such as ``1.5 GB`` for listings."""
    return dataset_disk_sizes(spark, root, day).withColumns(
        {
            "readable_size": format_readable_size("replica_size"),
            "readable_on_disk": format_readable_size("size_on_disk"),
        }
    )


def tier_by_site_class(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Rank the tiers on disk at T1, T2 and T3 sites by entry count, and include their sizes."""
    return rank_tiers_by_site_class(
        aggregate_replica_entries(disk_replica_filter(spark, root, day))
    )


def group_usage_cube(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Aggregate disk bytes and dataset counts by site class, tier and user group, with all subtotals.

    ``level`` is a grouping bitmask that distinguishes a rolled-up column from a null value: 4 for site class,
    2 for tier and 1 for group.
    """
    replicas = with_tier(disk_replica_filter(spark, root, day)).withColumn(
        "site_class", site_class()
    )
    # A dataset has one tier, so dataset counts are additive over tiers. Only class and group are expanded per dataset.
    dataset_subtotals = (
        replicas.groupBy("dataset", "tier", "site_class", "groupid")
        .agg(total("size").alias("bytes"))
        .groupingSets(
            [
                ["dataset", "tier", *dimensions]
                for dimensions in (
                    ["site_class", "groupid"],
                    ["site_class"],
                    ["groupid"],
                    [],
                )
            ],
            *("dataset", "tier", "site_class", "groupid"),
        )
        .agg(
            (grouping("site_class") * 4 + grouping("groupid")).alias("outer_level"),
            F.sum("bytes").alias("bytes"),
        )
    )
    group_keys = ["outer_level", "site_class", "groupid"]
    return (
        dataset_subtotals.groupingSets(
            [[*group_keys, "tier"], group_keys], *group_keys, "tier"
        )
        .agg(
            grouping("tier").alias("all_tiers"),
            F.sum("bytes").alias("bytes"),
            count("*").alias("datasets"),
        )
        .selectExpr(
            "outer_level + 2 * all_tiers AS level",
            "site_class",
            "tier",
            "groupid",
            "bytes",
            "datasets",
        )
    )


def age_bucket() -> Column:
    """Return a replica's age bucket as of its snapshot date, or ``unknown`` for a missing or invalid creation time."""
    age_days = when(
        col("created") > 0, date_diff("snapshot_date", epoch_to_utc_date("created"))
    )
    bucket = when(
        age_days >= AGE_BUCKET_LOWER_BOUNDS[-1], f"{AGE_BUCKET_LOWER_BOUNDS[-1]}+"
    )
    for start, end in reversed(list(pairwise(AGE_BUCKET_LOWER_BOUNDS))):
        bucket = bucket.when(age_days >= start, f"{start}-{end - 1}")
    return bucket.otherwise("unknown")


def replica_age_profile(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Compute the row count, bytes and share of the site's disk bytes for each site and age bucket."""
    return (
        disk_replica_filter(spark, root, day)
        .groupBy("site", age_bucket().alias("age_band"))
        .agg(count("*").alias("row_count"), total("size").alias("bytes"))
        .withColumn(
            "share",
            try_divide("bytes", F.sum("bytes").over(Window.partitionBy("site"))),
        )
    )


def dataset_concentration(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Rank all datasets by disk bytes with their cumulative share, to show how concentrated disk usage is."""
    disk_replicas = filter_not_null(disk_replica_filter(spark, root, day), "dataset")
    sizes = disk_replicas.groupBy("dataset").agg(total("size").alias("size"))
    return with_running_total(sizes, "size", [desc("size"), "dataset"]).select(
        "dataset",
        "size",
        "position",
        col("running_total").alias("cumulative_size"),
        try_divide("running_total", "group_total").alias("cumulative_share"),
    )
