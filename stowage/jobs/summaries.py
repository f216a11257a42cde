"""Daily HyperLogLog (HLL) sketches for estimating distinct block counts over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, hll_sketch_estimate, hll_union_agg, unix_date

from stowage.arguments import parse_day
from stowage.functions.names import is_disk, with_tier
from stowage.functions.sketches import distinct_sketch, hash_text
from stowage.operators.filters import filter_not_null
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import read_table
from stowage.workspace import resolve_output_folder

SUMMARY_SCHEMA = "snapshot_date date, tier string, blocks binary"
WEEK_DAYS = 7


def store_block_summaries(replicas: DataFrame, folder: str) -> None:
    """Write a sketch of the blocks on disk per day and tier, overwriting only the date partitions in ``replicas``."""
    summaries = (
        with_tier(filter_not_null(replicas, "block_name").filter(is_disk()))
        .groupBy("snapshot_date", "tier")
        .agg(distinct_sketch(hash_text(col("block_name"))).alias("blocks"))
        .repartition("snapshot_date")
    )
    writer = summaries.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("snapshot_date").parquet(folder)


def estimate_rolling_block_counts(
    spark: SparkSession, folder: str, days: int
) -> DataFrame:
    """Estimate distinct blocks per tier for each day and its trailing ``days`` days, using only the stored sketches."""
    window = (
        Window.partitionBy("tier")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(1 - days, 0)
    )
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(folder)
    return summaries.select(
        "snapshot_date",
        "tier",
        hll_sketch_estimate("blocks").alias("day_blocks"),
        hll_sketch_estimate(hll_union_agg("blocks").over(window)).alias(
            "period_blocks"
        ),
    )


def approx_weekly_blocks(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    refresh_from: str | None = None,
) -> DataFrame:
    """Estimate distinct blocks on disk per tier, by day and trailing week. Updates ``<out>/block_summaries``.

    For an incremental run, pass ``refresh_from`` to reprocess only the snapshots on or after that day.
    """
    replicas = read_table(spark, root, REPLICAS)
    if refresh_from:
        replicas = replicas.filter(col("snapshot_date") >= parse_day(refresh_from))
    folder = f"{resolve_output_folder(spark, out, 'block_summaries')}/block_summaries"
    store_block_summaries(replicas, folder)
    return estimate_rolling_block_counts(spark, folder, WEEK_DAYS).withColumnRenamed(
        "period_blocks", "week_blocks"
    )
