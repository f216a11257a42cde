"""File size distributions and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from stowage.functions.names import with_tier
from stowage.functions.numbers import integer_divide, to_wide_decimal
from stowage.operators.joins import salted_join
from stowage.operators.ranking import quantile, rank_distinct_values
from stowage.sources.catalog import DATASET_KEY, FILE_KEY, Catalog
from stowage.workspace import checkpoint_frame

PERCENTILES = (10, 50, 90, 99)
# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 1_000


def approx_file_size_quantiles(
    spark: SparkSession, root: str, instances: str = ""
) -> DataFrame:
    """Estimate file size percentiles per tier to identify tiers dominated by small files."""
    catalog = Catalog(spark, root, instances)
    files_with_size = catalog.files.filter(col("size").isNotNull())
    tiers = with_tier(catalog.datasets).select(*DATASET_KEY, "tier")
    estimates = percentile_approx(
        "size", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        salted_join(files_with_size, tiers, DATASET_KEY, "file_id", like=catalog.files)
        .groupBy("tier")
        .agg(
            count("*").alias("nfiles"),
            *(
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )


def file_size_outliers(
    spark: SparkSession,
    root: str,
    instances: str = "",
    factor: int = 10,
    min_files: int = 5,
) -> DataFrame:
    """Find files whose bytes per event are more than ``factor`` times above or below their dataset's exact median.

    Such files are likely truncated or miscounted. Datasets with fewer than ``min_files`` files have no
    reliable baseline and are skipped.
    """
    catalog = Catalog(spark, root, instances)
    bytes_per_event = col("bytes_per_event")
    median = col("dataset_median")
    file_metrics = catalog.files.filter("size > 0 AND events > 0").select(
        *FILE_KEY,
        "dataset_id",
        integer_divide("size", col("events")).alias("bytes_per_event"),
    )
    # The median lies between the min and max, so only datasets with max > min * factor need to be ranked.
    candidate_datasets = (
        file_metrics.groupBy(*DATASET_KEY)
        .agg(
            (
                F.max(bytes_per_event)
                > to_wide_decimal(F.min(bytes_per_event)) * factor
            ).alias("spread_out")
        )
        .filter("spread_out")
    )
    files = checkpoint_frame(
        salted_join(
            file_metrics.distinct(),
            candidate_datasets,
            DATASET_KEY,
            "file_id",
            like=catalog.files,
        )
    )
    medians = (
        rank_distinct_values(files, "bytes_per_event", DATASET_KEY)
        .filter(col("group_total") >= min_files)
        .groupBy(*DATASET_KEY)
        .agg(quantile("bytes_per_event", 50).alias("dataset_median"))
    )
    return (
        salted_join(files, medians, DATASET_KEY, "file_id")
        .filter(
            (bytes_per_event > to_wide_decimal(median) * factor)
            | (median > to_wide_decimal(bytes_per_event) * factor)
        )
        .select(*FILE_KEY, "dataset_id", "bytes_per_event", "dataset_median")
    )
