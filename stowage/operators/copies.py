"""Skew-aware partitioning and deduplication by key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when, xxhash64

from stowage.operators.bounded import create_local_dataframe
from stowage.operators.joins import is_estimated_small

ROWS_PER_TASK = 200_000
# Approximate number of rows sampled per ROWS_PER_TASK input rows to estimate row counts.
PROBES_PER_TASK = 100


def _get_hot_keys_and_partition_count(
    rows: DataFrame, key: list[str]
) -> tuple[list[int], int]:
    """Return the hashes of keys large enough to fill a partition, and the partition count for the remaining rows."""
    sample = rows.select(*key).sample(PROBES_PER_TASK / ROWS_PER_TASK, seed=0)
    key_counts = sample.groupBy(xxhash64(*key).alias("_hash")).count()
    hot_key_hash = when(col("count") > PROBES_PER_TASK, col("_hash"))
    sample_counts = dict(key_counts.groupBy(hot_key_hash).sum("count").collect())
    num_partitions = sample_counts.pop(None, 0) // PROBES_PER_TASK + 1
    return list(sample_counts), num_partitions


def keep_greatest(
    rows: DataFrame, key: list[str], precedence: list[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate by ``key``, returning the greatest ``precedence`` tuple (nulls sort lowest) and ``aggregates``.

    Spark uses sort-based aggregation for structs, and a compressed input split can hold millions of rows, so large
    inputs are first repartitioned by key to about ``ROWS_PER_TASK`` rows per partition. Only hot keys, which exceed
    that size, are aggregated map-side so that their duplicates are dropped before the shuffle. Sizes are estimated
    from a sample, which is evaluated eagerly and affects only the partitioning.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        # Grouping by the hash first resolves most sort comparisons without reading the long, similar key strings.
        aggregated_df = df.groupBy("_hash", *key).agg(
            F.max(struct(*precedence)).alias("_winner"), *aggregates
        )
        return aggregated_df.select("*", "_winner.*").drop("_hash", "_winner")

    spark = rows.sparkSession
    hashed_df = rows.withColumn("_hash", xxhash64(*key))
    hot_hashes, num_partitions = (
        ([], 1)
        if is_estimated_small(rows, ROWS_PER_TASK)
        else _get_hot_keys_and_partition_count(rows, key)
    )
    if num_partitions == 1:
        return aggregate_by_key(hashed_df)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    if not hot_hashes:
        return aggregate_by_key(hashed_df.repartition(num_partitions, "_hash"))
    hot_keys_df = broadcast(
        create_local_dataframe(spark, zip(hot_hashes), "_hash bigint")
    )
    regular_df = hashed_df.join(hot_keys_df, "_hash", "left_anti").repartition(
        num_partitions, "_hash"
    )
    return aggregate_by_key(regular_df).unionByName(
        aggregate_by_key(hashed_df.join(hot_keys_df, "_hash", "left_semi"))
    )


def partition_and_split_hot_keys(
    rows: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into regular rows, repartitioned by key to about ``ROWS_PER_TASK`` per partition, and hot-key rows.

    A hot key would fill a partition by itself; its rows are not shuffled. As in ``keep_greatest``, sizes come
    from an eagerly evaluated sample. If there are no hot keys, Spark prunes the second DataFrame from the plan.
    """
    hot_hashes, num_partitions = (
        ([], 1)
        if is_estimated_small(rows, ROWS_PER_TASK)
        else _get_hot_keys_and_partition_count(rows, key)
    )
    num_partitions = max(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    is_hot_key = xxhash64(*key).isin(hot_hashes)
    return rows.filter(~is_hot_key).repartition(num_partitions, *key), rows.filter(
        is_hot_key
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(stream: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a stream by ``key`` over its entire history.

    Spark's streaming deduplication has no map-side step, so all duplicates of a hot key would reach one task.
    Identical rows are therefore dropped within each Arrow batch before the shuffle.
    """
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates(key)
