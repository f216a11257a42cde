"""Dataset selection by name and catalog metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stowage.arguments import DEFAULT_INSTANCE
from stowage.functions.names import (
    CAMPAIGN,
    PRIMARY,
    TIER,
    is_well_formed,
    get_name_segment,
)
from stowage.operators.filters import filter_not_null
from stowage.plans.catalog.totals import FILE_MEASURES, compute_file_totals, sum_columns
from stowage.sources.catalog import DATASET_KEY, Catalog


def compute_selected_dataset_totals(catalog: Catalog) -> DataFrame:
    """Return the catalog's selected datasets with their file totals, defaulting to 0."""
    totals = compute_file_totals(catalog.files, *DATASET_KEY)
    return catalog.datasets.join(totals, DATASET_KEY, "left").fillna(0, FILE_MEASURES)


def dataset_parts(spark: SparkSession, root: str, instances: str = "") -> DataFrame:
    """Split each dataset name into primary, campaign and tier, and flag whether it is well formed."""
    return Catalog(spark, root, instances).datasets.select(
        *DATASET_KEY,
        get_name_segment(PRIMARY).alias("primary_name"),
        get_name_segment(CAMPAIGN).alias("campaign"),
        get_name_segment(TIER).alias("tier"),
        is_well_formed().alias("well_formed"),
    )


def dataset_selection(
    spark: SparkSession,
    root: str,
    instance: str = DEFAULT_INSTANCE,
    **selection: str | None,
) -> DataFrame:
    """Return the file count and size of each dataset matching ``selection``, excluding null names."""
    selected = compute_selected_dataset_totals(
        Catalog.of_instance(spark, root, instance, **selection)
    )
    return filter_not_null(selected, "dataset").select(
        "dataset_id", "dataset", "nfiles", "size"
    )


def era_release_selection(
    spark: SparkSession,
    root: str,
    instance: str = DEFAULT_INSTANCE,
    **selection: str | None,
) -> DataFrame:
    """Aggregate the datasets matching ``selection`` by release."""
    return (
        compute_selected_dataset_totals(
            Catalog.of_instance(spark, root, instance, **selection)
        )
        .groupBy("release")
        .agg(count("*").alias("datasets"), *sum_columns(*FILE_MEASURES))
    )
