"""File, event and byte totals per dataset, tier and month.

Files are pre-aggregated by block or dataset before any join, so that large datasets do not cause join skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    trunc,
    when,
)

from stowage.arguments import DEFAULT_INSTANCE
from stowage.functions.names import with_tier
from stowage.functions.times import epoch_to_utc_date
from stowage.plans.tiers import rank_tiers
from stowage.sources.catalog import BLOCK_KEY, DATASET_KEY, Catalog

DATASET_TOTALS_SCHEMA = "dataset string, nfiles bigint, nevents bigint, size bigint"
FILE_MEASURES = ["nfiles", "nevents", "size"]


def compute_file_totals(files: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate file rows into ``nfiles``, ``nevents`` and ``size`` per key. A sum is null if all inputs are null."""
    return files.groupBy(*keys).agg(
        count("*").alias("nfiles"),
        F.sum("events").alias("nevents"),
        F.sum("size").alias("size"),
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def compute_declared_dataset_totals(catalog: Catalog) -> DataFrame:
    """Compute file totals per dataset name, joining files to datasets through their blocks.

    ``nfiles`` adds a block's declared file count once per file row, matching what the tier reports have
    historically shown. Use ``dataset_file_totals_exact`` for the correct count.
    """
    per_dataset = (
        compute_file_totals(catalog.files, *BLOCK_KEY)
        .join(catalog.blocks, BLOCK_KEY)
        .withColumn("nfiles", col("nfiles") * col("declared_files"))
        .groupBy(*DATASET_KEY)
        .agg(*sum_columns(*FILE_MEASURES))
    )
    return (
        per_dataset.join(catalog.datasets, DATASET_KEY)
        .groupBy("dataset")
        .agg(*sum_columns(*FILE_MEASURES))
    )


def compute_valid_file_totals(catalog: Catalog) -> DataFrame:
    """Compute file totals for each valid dataset that has files."""
    return compute_file_totals(catalog.files, *DATASET_KEY).join(
        catalog.valid_datasets, DATASET_KEY
    )


def dataset_file_totals_exact(
    spark: SparkSession, root: str, instance: str = DEFAULT_INSTANCE
) -> DataFrame:
    """Return exact block, file, event and byte totals per dataset, counting each block declaration and file once."""
    catalog = Catalog.of_instance(spark, root, instance)
    per_block = compute_file_totals(
        catalog.distinct_files("block_id", "events", "size"), *BLOCK_KEY
    )
    per_dataset = (
        catalog.blocks.join(per_block, BLOCK_KEY, "left")
        .groupBy(*DATASET_KEY)
        .agg(
            count("*").alias("nblocks"), *sum_columns("declared_files", *FILE_MEASURES)
        )
    )
    return (
        catalog.datasets.join(per_dataset, DATASET_KEY, "left")
        .select("dataset_id", "dataset", "nblocks", "declared_files", *FILE_MEASURES)
        .fillna(0)
    )


def valid_dataset_sizes(
    spark: SparkSession, root: str, instances: str = ""
) -> DataFrame:
    """Return the file row count and catalog bytes per instance and valid dataset name."""
    return (
        compute_valid_file_totals(Catalog(spark, root, instances))
        .filter(col("dataset").isNotNull())
        .groupBy("inst", "dataset")
        .agg(F.sum("nfiles").alias("nfiles"), F.sum("size").alias("catalog_size"))
    )


def tier_catalog_totals(
    spark: SparkSession, root: str, instance: str = DEFAULT_INSTANCE
) -> DataFrame:
    """Rank the data tiers of one instance by their number of datasets with files, and include their sizes."""
    return rank_tiers(
        compute_declared_dataset_totals(Catalog.of_instance(spark, root, instance))
    )


def catalog_growth_monthly(
    spark: SparkSession, root: str, instance: str = DEFAULT_INSTANCE
) -> DataFrame:
    """Return each tier's monthly new and cumulative bytes from its first month on, including inactive months."""
    catalog = Catalog.of_instance(spark, root, instance)
    files = catalog.distinct_files("dataset_id", "size", "created").filter(
        col("created").isNotNull()
    )
    per_dataset = files.groupBy(
        *DATASET_KEY, trunc(epoch_to_utc_date("created"), "month").alias("active_month")
    ).agg(count("*").alias("nfiles"), F.sum("size").alias("size"))
    monthly_totals = (
        per_dataset.join(with_tier(catalog.datasets), DATASET_KEY)
        .groupBy("tier", "active_month")
        .agg(*sum_columns("nfiles", "size"))
        .fillna(0)
    )

    # There is now one row per tier and active month. Forward-fill the running total over the inactive months.
    month_window = Window.partitionBy("tier").orderBy("active_month")
    fill_until = coalesce(
        add_months(lead("active_month").over(month_window), -1),
        F.max("active_month").over(Window.partitionBy()),
    )
    is_active = col("month") == col("active_month")
    return (
        monthly_totals.withColumns(
            {"until": fill_until, "total_bytes": F.sum("size").over(month_window)}
        )
        .withColumn(
            "month", explode(expr("sequence(active_month, until, INTERVAL 1 MONTH)"))
        )
        .select(
            "tier",
            "month",
            when(is_active, col("nfiles")).otherwise(0).alias("new_files"),
            when(is_active, col("size")).otherwise(0).alias("new_bytes"),
            "total_bytes",
        )
    )
