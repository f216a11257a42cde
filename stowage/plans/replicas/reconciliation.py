"""Reconciliation of snapshots with the catalog. They share no IDs, so the join keys are dataset and block name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from stowage.arguments import DEFAULT_DAY, DEFAULT_INSTANCE, parse_day
from stowage.functions.names import is_disk, is_tape, with_tier
from stowage.functions.numbers import null_to_zero, total
from stowage.functions.times import day_to_epoch_seconds
from stowage.operators.filters import filter_not_null
from stowage.operators.joins import salted_join
from stowage.operators.ranking import quantile, rank_distinct_values
from stowage.plans.replicas.base import deduplicate_by_max_size
from stowage.sources.catalog import ACCESS_TYPE_KEY, BLOCK_KEY, DATASET_KEY, Catalog
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import read_snapshot, read_table

RETIRED_ACCESS_TYPES = ("INVALID", "DEPRECATED", "DELETED")


def catalog_replica_reconciliation(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Compare the catalog size of each dataset name with the total size of its deduplicated stored blocks."""
    catalog = Catalog(spark, root)
    dataset_sizes = (
        catalog.distinct_files("dataset_id", "size")
        .groupBy(*DATASET_KEY)
        .agg(F.sum("size").alias("size"))
    )
    catalog_sizes = (
        filter_not_null(catalog.datasets, "dataset")
        .join(dataset_sizes, DATASET_KEY, "left")
        .groupBy("dataset")
        .agg(null_to_zero(F.max("size")).alias("catalog_size"))
    )
    stored_sizes = (
        deduplicate_by_max_size(
            read_snapshot(spark, root, day), "block_name", "dataset"
        )
        .groupBy("dataset")
        .agg(F.sum("size").alias("stored_size"))
    )
    expected_size = col("catalog_size")
    actual_size = col("stored_size")
    status = (
        when(actual_size.isNull(), "catalog_only")
        .when(expected_size.isNull(), "replica_only")
        .when(actual_size < expected_size, "short")
        .when(actual_size > expected_size, "excess")
        .otherwise("match")
    )
    return catalog_sizes.join(stored_sizes, "dataset", "full").withColumn(
        "status", status
    )


def orphan_replicas(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Summarize stored blocks that are missing from every catalog instance, per site and dataset."""
    snapshot = read_snapshot(spark, root, day)
    replicas = deduplicate_by_max_size(snapshot, "block_name", "dataset", "site")
    catalog_blocks = (
        Catalog(spark, root)
        .blocks.select("block_name", lit(True).alias("known"))
        .distinct()
    )
    is_orphan = col("known").isNull()
    return (
        salted_join(
            replicas,
            catalog_blocks,
            ["block_name"],
            struct("dataset", "site"),
            "left",
            like=snapshot,
        )
        .groupBy("site", "dataset")
        .agg(
            count("*").alias("blocks"),
            count_if(is_orphan).alias("orphan_blocks"),
            F.sum(when(is_orphan, col("size"))).alias("orphan_bytes"),
        )
        .filter("orphan_blocks > 0")
    )


def unreplicated_blocks(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return blocks that have no replica on ``day``, with the date each was last seen.

    Only blocks that belong to valid datasets and were created before ``day`` are included.
    """
    snapshot_date = parse_day(day)
    catalog = Catalog(spark, root)
    last_seen_dates = (
        filter_not_null(read_table(spark, root, REPLICAS), "site", "block_name")
        .filter(col("snapshot_date") <= snapshot_date)
        .groupBy("block_name")
        .agg(F.max("snapshot_date").alias("last_seen"))
    )
    expected_blocks = filter_not_null(catalog.blocks, "block_name").filter(
        col("created") < day_to_epoch_seconds(snapshot_date)
    )
    blocks_with_last_seen = salted_join(
        expected_blocks, last_seen_dates, ["block_name"], "block_id", "left"
    )
    missing_blocks = blocks_with_last_seen.filter(
        ~col("last_seen").eqNullSafe(snapshot_date)
    )
    valid_datasets = catalog.valid_datasets.select(*DATASET_KEY, "dataset")
    return salted_join(
        missing_blocks, valid_datasets, DATASET_KEY, "block_id", like=catalog.blocks
    ).select(*BLOCK_KEY, "dataset", col("declared_bytes").alias("size"), "last_seen")


def flag_retired_datasets(catalog: Catalog) -> DataFrame:
    """Flag each catalog dataset name as ``retired`` if all its entries have a retired access type."""
    is_retired = coalesce(col("access_type").isin(*RETIRED_ACCESS_TYPES), lit(False))
    return (
        filter_not_null(catalog.datasets, "dataset")
        .join(catalog.access_types, ACCESS_TYPE_KEY, "left")
        .groupBy("dataset")
        .agg(bool_and(is_retired).alias("retired"))
    )


def retired_data_on_disk(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Compute the disk space each site could reclaim from invalidated, deprecated and deleted datasets."""
    return (
        read_snapshot(spark, root, day)
        .filter(is_disk())
        .groupBy("dataset", "site")
        .agg(F.sum("size").alias("size"))
        .join(
            flag_retired_datasets(Catalog(spark, root)).filter("retired"),
            "dataset",
            "left",
        )
        .groupBy("site")
        .agg(
            total("size").alias("disk_bytes"),
            total(when(col("retired"), col("size"))).alias("retired_bytes"),
            count("retired").alias("retired_datasets"),
        )
        .withColumn("share", try_divide("retired_bytes", "disk_bytes"))
    )


def dataset_site_completeness(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Compute the fraction of each dataset's catalog blocks at each site, to distinguish full and partial copies."""
    catalog = Catalog(spark, root)
    dataset_names = filter_not_null(catalog.datasets, "dataset").select(
        *DATASET_KEY, "dataset"
    )
    named_blocks = salted_join(
        filter_not_null(catalog.blocks, "block_name"),
        dataset_names,
        DATASET_KEY,
        "block_id",
    )
    expected_blocks = named_blocks.select("block_name", "dataset").distinct()
    stored_counts = (
        filter_not_null(read_snapshot(spark, root, day), "site")
        .select("block_name", "dataset", "site")
        .distinct()
        .join(expected_blocks, ["block_name", "dataset"])
        .groupBy("dataset", "site")
        .agg(count("*").alias("held_blocks"))
    )
    return stored_counts.join(
        expected_blocks.groupBy("dataset").agg(count("*").alias("expected_blocks")),
        "dataset",
    ).selectExpr(
        "dataset",
        "site",
        "expected_blocks",
        "held_blocks",
        "held_blocks / expected_blocks AS completeness",
    )


def compute_tape_latencies(blocks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute each archived block's latency (``wait``) to its first tape copy, ignoring copies that predate it.

    The snapshots are first deduplicated to distinct copy times per block name, leaving only a few per tape site.
    """
    tape_replicas = filter_not_null(snapshots, "block_name", "created").filter(
        is_tape()
    )
    copy_times = tape_replicas.selectExpr("block_name", "created AS copied").distinct()
    return (
        salted_join(blocks, copy_times, ["block_name"], "block_id")
        .filter("copied >= created")
        .groupBy("block_name", *BLOCK_KEY, "dataset_id")
        .agg(F.min(col("copied") - col("created")).alias("wait"))
    )


def tape_archival_latency(
    spark: SparkSession, root: str, instance: str = DEFAULT_INSTANCE
) -> DataFrame:
    """Count blocks archived to tape per tier, with their exact median, 90th percentile and maximum latency."""
    catalog = Catalog.of_instance(spark, root, instance)
    tiers = with_tier(catalog.datasets).select(*DATASET_KEY, "tier")
    blocks = filter_not_null(catalog.blocks, "block_name", "created")
    counts_per_dataset = blocks.groupBy(*DATASET_KEY).count().join(tiers, DATASET_KEY)
    block_counts = counts_per_dataset.groupBy("tier").agg(
        F.sum("count").alias("blocks")
    )

    latencies = compute_tape_latencies(blocks, read_table(spark, root, REPLICAS))
    latency_stats = (
        rank_distinct_values(
            salted_join(latencies, tiers, DATASET_KEY, "block_id", like=catalog.blocks),
            "wait",
            ["tier"],
        )
        .groupBy("tier")
        .agg(
            F.sum("count").alias("archived"),
            quantile("wait", 50).alias("p50_seconds"),
            quantile("wait", 90).alias("p90_seconds"),
            F.max("wait").alias("max_seconds"),
        )
    )
    return block_counts.join(latency_stats, "tier", "left").fillna(0, ["archived"])
