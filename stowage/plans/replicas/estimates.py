"""Approximate aggregations over the full snapshot history, shuffling fixed-size sketches instead of raw names."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hll_sketch_estimate, lit

from stowage.functions.names import CAMPAIGN, get_name_segment
from stowage.functions.sketches import distinct_sketch, hash_text
from stowage.operators.filters import filter_not_null
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import read_table

# Partial sketches are first merged in this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def approx_site_distincts(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the number of distinct campaigns, datasets and blocks per site across all snapshots."""
    columns = {
        "campaigns": get_name_segment(CAMPAIGN),
        "datasets": col("dataset"),
        "blocks": col("block_name"),
    }
    return (
        filter_not_null(read_table(spark, root, REPLICAS), "site")
        .select(
            "site", *(hash_text(column).alias(name) for name, column in columns.items())
        )
        .groupBy("site")
        .agg(
            *(
                hll_sketch_estimate(distinct_sketch(name)).alias(name)
                for name in columns
            )
        )
    )


def approx_heavy_placements(
    spark: SparkSession, root: str, min_share: float = 0.002
) -> DataFrame:
    """Find (site, dataset) pairs that make up at least ``min_share`` of all rows, using a frequent-items sketch.

    There are no false negatives, and no pair below half of ``min_share`` is returned.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, got {min_share}")
    # The sketch's count error is at most 3.5 / max_tracked of all rows, within a quarter of min_share.
    max_tracked = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = (
        filter_not_null(read_table(spark, root, REPLICAS), "site", "dataset")
        .selectExpr(
            "concat(hex(site), ' ', dataset) AS pair",
            f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {max_tracked}) AS sketch"),
            count("*").alias("all_rows"),
        )
        .groupBy(lit("everything"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("all_rows").alias("all_rows"),
        )
    )
    return (
        sketch.selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "all_rows")
        .filter(col("count") >= col("all_rows") * (0.75 * min_share))
        .selectExpr("split(item, ' ', 2) AS pair", "count")
        .selectExpr(
            "string(unhex(pair[0])) AS site",
            "pair[1] AS dataset",
            "count AS estimated_rows",
        )
    )
