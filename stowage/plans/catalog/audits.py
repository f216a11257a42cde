"""Data quality checks for catalog issues that cause size reports to undercount or double-count bytes."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from stowage.functions.numbers import array_sum, null_to_zero
from stowage.operators.bounded import collect_distinct_values
from stowage.operators.joins import salted_join
from stowage.sources.catalog import (
    ACCESS_TYPE_KEY,
    BLOCK_KEY,
    DATASET_KEY,
    FILE_KEY,
    Catalog,
)

MAX_INSTANCES = 100


def _aggregate_by_instance(
    df: DataFrame, key: str, agg_func: Callable[[Column], Column], value: Column
) -> DataFrame:
    """Return one row per ``key`` with a ``found`` array of (``inst``, aggregated ``value``), omitting null values.

    There are few instances, so using one conditional aggregate per instance shuffles the rows only once.
    """
    instance_aggs = [
        struct(lit(instance), agg_func(when(col("inst") == instance, value)))
        for instance in collect_distinct_values(df, "inst", MAX_INSTANCES)
    ]
    entries = array(*instance_aggs).cast("array<struct<inst: string, value: bigint>>")
    return df.groupBy(key).agg(
        F.filter(entries, lambda entry: entry["value"].isNotNull()).alias("found")
    )


def count_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Count each instance's rows, distinct IDs, and IDs shared with another instance."""
    return (
        _aggregate_by_instance(df, id_column, F.sum, lit(1))
        .select(inline("found"), (size("found") > 1).alias("shared"))
        .groupBy("inst")
        .agg(
            F.sum("value").alias("row_count"),
            count("*").alias("distinct_ids"),
            count_if("shared").alias("shared_ids"),
        )
    )


def _find_rule_violations(
    df: DataFrame, id_column: str, rules: dict[str, Column]
) -> DataFrame:
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    violations = df.select(
        explode(violated_rules).alias("rule"), "inst", col(id_column).alias("id")
    )
    return violations.filter(col("rule").isNotNull())


def _find_file_violations(catalog: Catalog) -> DataFrame:
    files = catalog.files.groupBy(*FILE_KEY, "block_id", "dataset_id").count()
    blocks = catalog.blocks.select(
        *BLOCK_KEY, col("dataset_id").alias("block_dataset"), lit(1).alias("block")
    )
    datasets = catalog.datasets.select(*DATASET_KEY, lit(1).alias("dataset"))
    files = salted_join(files, blocks, BLOCK_KEY, "file_id", "left", like=catalog.files)
    files = salted_join(
        files, datasets, DATASET_KEY, "file_id", "left", like=catalog.files
    )
    rules = {
        "file_without_block": col("block").isNull(),
        "file_without_dataset": col("dataset").isNull(),
        "file_dataset_mismatch": col("block_dataset") != col("dataset_id"),
        "file_repeated": col("count") > 1,
    }
    return _find_rule_violations(files, "file_id", rules)


def catalog_integrity_checks(
    spark: SparkSession, root: str, instances: str = ""
) -> DataFrame:
    """Find orphaned datasets, blocks and files, duplicate files, and files whose dataset differs from their block's."""
    catalog = Catalog(spark, root, instances)
    untyped_datasets = catalog.datasets.join(
        catalog.access_types, ACCESS_TYPE_KEY, "left_anti"
    )
    orphaned_blocks = salted_join(
        catalog.blocks, catalog.datasets, DATASET_KEY, "block_id", "left_anti"
    )
    violations = [
        untyped_datasets.selectExpr(
            "'dataset_without_type' AS rule", "inst", "dataset_id AS id"
        ),
        orphaned_blocks.selectExpr(
            "'block_without_dataset' AS rule", "inst", "block_id AS id"
        ),
        _find_file_violations(catalog),
    ]
    return reduce(DataFrame.unionByName, violations)


def block_declaration_audit(
    spark: SparkSession, root: str, instances: str = ""
) -> DataFrame:
    """Find blocks whose declared file count or size is null or differs from the actual file totals."""
    catalog = Catalog(spark, root, instances)
    actual_totals = (
        catalog.distinct_files("block_id", "size")
        .groupBy(*BLOCK_KEY)
        .agg(count("*").alias("actual_files"), F.sum("size").alias("actual_bytes"))
    )
    return (
        catalog.blocks.join(actual_totals, BLOCK_KEY, "left")
        .fillna(0, ["actual_files", "actual_bytes"])
        .filter(
            "NOT (declared_files <=> actual_files AND declared_bytes <=> actual_bytes)"
        )
        .select(
            *BLOCK_KEY,
            "declared_files",
            "actual_files",
            "declared_bytes",
            "actual_bytes",
        )
    )


def cross_instance_files(
    spark: SparkSession, root: str, instances: str = ""
) -> DataFrame:
    """Find files listed in multiple instances, with the surplus bytes they add to a cross-instance total."""
    named_files = Catalog(spark, root, instances).files.filter(
        col("file_name").isNotNull()
    )
    max_size = array_max("found.value")
    return (
        _aggregate_by_instance(named_files, "file_name", F.max, null_to_zero("size"))
        .filter(size("found") > 1)
        .select(
            "file_name",
            col("found.inst").alias("instances"),
            max_size.alias("size"),
            (array_sum("found.value") - max_size).alias("surplus_bytes"),
        )
    )
