"""Completeness and data quality checks for the replica snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    lit,
    rank,
    when,
    xxhash64,
)

from stowage.arguments import parse_day_range
from stowage.functions.names import is_well_formed
from stowage.functions.numbers import total
from stowage.functions.times import is_late, epoch_to_utc_date
from stowage.operators.copies import partition_and_split_hot_keys
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import read_table

REPLICA_KEY = ["snapshot_date", "site", "block_name"]


def replica_snapshot_range(
    spark: SparkSession,
    root: str,
    first_day: str = "20170222",
    last_day: str = "20170301",
) -> DataFrame:
    """Return daily row, site, dataset and byte counts for an inclusive range, with zeros for missing snapshots."""
    start_date, end_date = parse_day_range(first_day, last_day)
    daily_totals = (
        read_table(spark, root, REPLICAS)
        .filter(col("snapshot_date").between(start_date, end_date))
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("site").alias("sites"),
            count_distinct("dataset").alias("datasets"),
            F.sum("size").alias("bytes"),
        )
    )
    date_spine = spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        date_add(lit(start_date), col("id").cast("int")).alias("snapshot_date")
    )
    return date_spine.join(daily_totals, "snapshot_date", "left").fillna(0)


def _count_issues_per_row(
    replicas: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Compute per-row quality metrics with a single sort. A size conflict is flagged on the replica's first row."""
    # Sorting by a hash first resolves nearly all comparisons without reading the long, similar names.
    replica_window = Window.partitionBy("_hash", *REPLICA_KEY).orderBy(
        *replicas.drop(*REPLICA_KEY).columns
    )
    full_window = replica_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(replica_window)
    return replicas.withColumn("_hash", xxhash64(*REPLICA_KEY)).select(
        *REPLICA_KEY,
        *(
            condition.cast("bigint").alias(name)
            for name, condition in conditions.items()
        ),
        (row_number > rank().over(replica_window))
        .cast("bigint")
        .alias("repeated_rows"),
        (
            (row_number == 1)
            & (F.min("size").over(full_window) < F.max("size").over(full_window))
        ).alias("sizes_differ"),
    )


def _count_issues_per_replica(
    replicas: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Compute per-replica quality metrics. This takes two shuffles but spreads a hot key's rows across tasks."""
    return (
        replicas.groupBy(*replicas.columns)
        .count()
        .groupBy(*REPLICA_KEY)
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in conditions.items()
            ),
            F.sum(col("count") - 1).alias("repeated_rows"),
            (F.min("size") < F.max("size")).alias("sizes_differ"),
        )
    )


def replica_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count missing values, malformed names, invalid timestamps, duplicates and size conflicts per snapshot."""
    is_valid_time = (col("created") > 0) & (
        epoch_to_utc_date("created") <= col("snapshot_date")
    )
    conditions = {
        "row_count": lit(True),
        "no_site": col("site").isNull(),
        "no_size": col("size").isNull(),
        "bad_name": ~is_well_formed(),
        "late_rows": is_late(),
        "bad_time": ~coalesce(is_valid_time, lit(False)),
    }
    replicas = read_table(spark, root, REPLICAS)
    # Omit site from the partition key to co-locate a block's replicas, so their long names compress in the shuffle.
    regular_rows, hot_key_rows = partition_and_split_hot_keys(
        replicas, ["snapshot_date", "block_name"]
    )
    issues = _count_issues_per_row(regular_rows, conditions).unionByName(
        _count_issues_per_replica(hot_key_rows, conditions)
    )
    has_conflict = (
        col("sizes_differ") & col("site").isNotNull() & col("block_name").isNotNull()
    )
    return issues.groupBy("snapshot_date").agg(
        *(total(name).alias(name) for name in [*conditions, "repeated_rows"]),
        count_if(has_conflict).alias("conflicting_replicas"),
    )
