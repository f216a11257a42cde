"""Replica redundancy: replication factors, site loss impact and cleanup candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col, count, count_if, when

from stowage.arguments import DEFAULT_DAY
from stowage.functions.names import is_disk, is_tape, with_tier
from stowage.functions.numbers import (
    null_to_zero,
    integer_divide,
    total,
    to_wide_decimal,
)
from stowage.functions.times import SECONDS_PER_DAY
from stowage.operators.bounded import broadcast_if_small
from stowage.operators.filters import filter_not_null
from stowage.operators.ranking import with_running_total
from stowage.plans.replicas.base import deduplicate_by_max_size
from stowage.sources.tables import read_snapshot
from stowage.workspace import checkpoint_frame


def replication_factor(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Aggregate block counts and bytes by tier and number of disk and tape copies."""
    blocks = (
        deduplicate_by_max_size(
            read_snapshot(spark, root, day), "block_name", "dataset", "site"
        )
        .groupBy("block_name", "dataset")
        .agg(
            count_if(is_disk()).cast("int").alias("disk_copies"),
            count_if(is_tape()).cast("int").alias("tape_copies"),
            F.max("size").alias("size"),
        )
    )
    return (
        with_tier(blocks)
        .groupBy("tier", "disk_copies", "tape_copies")
        .agg(count("*").alias("blocks"), F.sum("size").alias("bytes"))
    )


def site_loss_impact(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Compute the data loss if each site failed: its single-copy blocks and the datasets partly or fully lost."""
    # Both windows have at most one row per site in each partition.
    is_sole_copy = count("*").over(Window.partitionBy("block_name", "dataset")) == 1
    is_only_holder = count("*").over(Window.partitionBy("dataset")) == 1
    dataset_site_stats = (
        deduplicate_by_max_size(
            read_snapshot(spark, root, day), "block_name", "dataset", "site"
        )
        .withColumn("sole", is_sole_copy)
        .groupBy("dataset", "site")
        .agg(
            count("*").alias("blocks"),
            count_if("sole").alias("sole_blocks"),
            total(when(col("sole"), col("size"))).alias("sole_bytes"),
        )
        .withColumn("only_holder", is_only_holder)
    )
    return dataset_site_stats.groupBy("site").agg(
        F.sum("blocks").alias("blocks"),
        F.sum("sole_blocks").alias("sole_blocks"),
        F.sum("sole_bytes").alias("sole_bytes"),
        count_if(col("sole_blocks") > 0).alias("datasets_damaged"),
        count_if("only_holder").alias("datasets_lost"),
    )


def _is_below_cleanup_target(freed_bytes: Column, percent: int) -> Column:
    return to_wide_decimal(freed_bytes) * 100 < to_wide_decimal("site_size") * percent


def _compute_cleanup_targets(replicas: DataFrame, percent: int) -> DataFrame:
    """Compute each site's total bytes and a creation time ``cutoff`` after which no replica needs to be deleted.

    Replicas that must be retained have a null ``created``. The cutoff is derived from totals per creation day,
    so that only the oldest replicas have to be sorted.
    """
    site_window = Window.partitionBy("site")
    freed_bytes = F.sum("size").over(
        site_window.orderBy(asc_nulls_last("cutoff"))
    ) - col("size")
    return (
        replicas.groupBy("site", integer_divide("created", SECONDS_PER_DAY))
        .agg(F.sum("size").alias("size"), F.max("created").alias("cutoff"))
        .withColumns(
            {"site_size": F.sum("size").over(site_window), "freed": freed_bytes}
        )
        .filter(_is_below_cleanup_target(col("freed"), percent))
        .groupBy("site", "site_size")
        .agg(F.max("cutoff").alias("cutoff"))
    )


def disk_cleanup_candidates(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY, percent: int = 10
) -> DataFrame:
    """Select the replicas each disk site should delete to free ``percent`` of its bytes.

    Only blocks with a tape copy are eligible, oldest first. A site with too few eligible replicas frees less.
    """
    replicas = (
        filter_not_null(read_snapshot(spark, root, day), "site", "block_name")
        .filter(is_disk() | is_tape())
        .groupBy("block_name", "site")
        .agg(
            null_to_zero(F.max("size")).alias("size"),
            F.min(when(col("created") > 0, col("created"))).alias("created"),
        )
    )
    has_tape_copy = bool_or(is_tape()).over(Window.partitionBy("block_name"))
    disk_replicas = checkpoint_frame(
        replicas.withColumn("created", when(has_tape_copy, col("created"))).filter(
            is_disk()
        )
    )

    candidates = disk_replicas.join(
        broadcast_if_small(_compute_cleanup_targets(disk_replicas, percent)), "site"
    ).filter("created <= cutoff")
    return (
        with_running_total(candidates, "size", ["created", "block_name"], ["site"])
        .filter(_is_below_cleanup_target(col("running_total") - col("size"), percent))
        .select(
            "site",
            "block_name",
            "created",
            "size",
            col("running_total").alias("freed_bytes"),
        )
    )
