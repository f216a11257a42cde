"""Tier ranking shared by the catalog and replica reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number

from stowage.functions.formatting import TERABYTE
from stowage.functions.names import with_tier
from stowage.functions.numbers import total


def rank_tiers(df: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the row count and total ``size`` per tier, and rank tiers by row count within each group."""
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("tier_count"), "tier")
    return (
        with_tier(df)
        .groupBy(*group_keys, "tier")
        .agg(count("*").alias("tier_count"), total("size").alias("sum_size"))
        .withColumns(
            {
                "size_tb": col("sum_size") / TERABYTE,
                "position": row_number().over(rank_window),
            }
        )
    )
