"""Test deduplication of record versions when one input split is too large for a single task to sort."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from stowage.operators import copies
from stowage.operators.copies import partition_and_split_hot_keys, keep_greatest
from stowage.plans.replicas.quality import replica_quality_profile
from tests.checking import assert_matches_sql, get_executed_plan, collect_sorted

SKEWED_ROW_COUNT = 600_000


def versions(spark, num_rows, key):
    """Return a single-partition DataFrame with one row per ``id`` below ``num_rows``."""
    return spark.range(num_rows, numPartitions=1).selectExpr(
        f"string({key}) AS key", "id"
    )


def test_large_split_is_repartitioned_before_sorting(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    deduplicated = keep_greatest(
        versions(spark, 3_000_000, "id % 1000"),
        ["key"],
        ["id"],
        count("*").alias("rows"),
    )
    assert "Sort" not in get_executed_plan(deduplicated).rpartition("Exchange")[2]

    deduplicated = deduplicated.withColumn("task", spark_partition_id()).toPandas()
    assert deduplicated.groupby("task")["rows"].sum().max() <= 400_000
    assert sorted(
        zip(deduplicated["id"], deduplicated["key"], deduplicated["rows"])
    ) == [(2_999_000 + n, str(n), 3000) for n in range(1000)]


@pytest.mark.parametrize("flooded", ["x", None])
def test_hot_key_is_deduplicated_in_separate_partition(spark, flooded):
    df = versions(spark, 2 * SKEWED_ROW_COUNT, "id % 1000")
    df = df.withColumn(
        "key", when(col("id") < SKEWED_ROW_COUNT, flooded).otherwise(col("key"))
    )
    deduplicated = keep_greatest(
        df, ["key"], ["id"], F.min("id").alias("first"), count("*").alias("rows")
    )
    expected_regular_rows = [
        (
            str(n),
            2 * SKEWED_ROW_COUNT - 1000 + n,
            SKEWED_ROW_COUNT + n,
            SKEWED_ROW_COUNT // 1000,
        )
        for n in range(1000)
    ]

    actual = collect_sorted(
        deduplicated, "key", "id", "first", "rows", spark_partition_id()
    )
    assert [row[:-1] for row in actual] == [
        *sorted(expected_regular_rows),
        (flooded, SKEWED_ROW_COUNT - 1, 0, SKEWED_ROW_COUNT),
    ]
    assert actual[-1][-1] not in {row[-1] for row in actual[:-1]}


@pytest.mark.parametrize("flooded", ["x", None])
def test_colocates_keys_in_bounded_partitions_and_isolates_hot_key(spark, flooded):
    df = versions(spark, 10 * SKEWED_ROW_COUNT, "id % 1000")
    df = df.withColumn(
        "key", when(col("id") < SKEWED_ROW_COUNT, flooded).otherwise(col("key"))
    )
    regular_df, hot_key_df = partition_and_split_hot_keys(df, ["key"])
    assert collect_sorted(hot_key_df.groupBy("key").count()) == [
        (flooded, SKEWED_ROW_COUNT)
    ]

    key_partition_counts = (
        regular_df.groupBy("key", spark_partition_id().alias("task")).count().toPandas()
    )
    assert list(key_partition_counts["count"]) == [9 * SKEWED_ROW_COUNT // 1000] * 1000
    assert key_partition_counts.groupby("task")["count"].sum().max() <= 400_000


def test_quality_profile_is_exact_with_hot_keys(
    spark, awkward_root, many_tasks, monkeypatch
):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 3)
    monkeypatch.setattr(copies, "PROBES_PER_TASK", 3)
    profile = replica_quality_profile(spark, awkward_root)
    assert "Union" in get_executed_plan(profile)
    assert_matches_sql(profile, replica_quality_profile, awkward_root)
