"""Predict file size from event count and tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, log, rint, trim, upper

from stowage.arguments import parse_day
from stowage.functions.names import with_tier
from stowage.functions.times import day_to_epoch_seconds
from stowage.operators.bounded import MAX_TIERS, collect_bounded, create_local_dataframe
from stowage.operators.filters import filter_not_null
from stowage.operators.joins import salted_join
from stowage.sources.catalog import DATASET_KEY, FILE_KEY, Catalog

# Log-scale bin width of the bytes-per-event histogram; bins are about 0.5% apart.
BIN_WIDTH = 0.005
UNTRAINED_BYTES_PER_EVENT = 1.0


def median_bytes_per_event(
    training_df: DataFrame, datasets_df: DataFrame
) -> dict[str | None, float]:
    """Return the median bytes per event for each ``tier_kind``, with the overall median under the key None.

    The median is robust to outlier file sizes. Computing it from a histogram bounds the row count
    per dataset and tier, and makes the model independent of input partitioning.
    """
    histogram_df = (
        training_df.groupBy(
            *DATASET_KEY,
            rint(log(col("size") / col("events")) / BIN_WIDTH).alias("bin"),
        )
        .count()
        .join(datasets_df, DATASET_KEY)
        .groupingSets([["tier_kind", "bin"], ["bin"]], "tier_kind", "bin")
        .agg(F.sum("count").alias("files"))
    )
    tier_window = Window.partitionBy("tier_kind")
    reaches_median = 2 * F.sum("files").over(tier_window.orderBy("bin")) >= F.sum(
        "files"
    ).over(tier_window)
    upper_bins_by_tier = (
        histogram_df.withColumn("past_half", reaches_median)
        .filter("past_half")
        .groupBy("tier_kind")
    )
    return dict(
        collect_bounded(
            upper_bins_by_tier.agg(exp(F.min("bin") * BIN_WIDTH)), MAX_TIERS, "tiers"
        )
    )


def file_size_model(
    spark: SparkSession, root: str, train_before: str = "20160701", instances: str = ""
) -> DataFrame:
    """Predict sizes for files created on or after ``train_before``, and for older files with a null size.

    The prediction is the file's event count times its tier's median bytes per event. Tiers are matched ignoring
    case and surrounding spaces, and unseen tiers fall back to the overall median.
    """
    is_before_cutoff = col("created") < day_to_epoch_seconds(parse_day(train_before))
    catalog = Catalog(spark, root, instances)
    datasets_df = with_tier(catalog.datasets).select(
        *DATASET_KEY, "tier", upper(trim("tier")).alias("tier_kind")
    )
    files_df = filter_not_null(
        catalog.distinct_files("dataset_id", "events", "size", "created"), "created"
    ).filter("events > 0")

    rates = median_bytes_per_event(
        files_df.filter(is_before_cutoff & (col("size") > 0)), datasets_df
    )
    overall_rate = rates.pop(None, UNTRAINED_BYTES_PER_EVENT)
    tier_rates_df = broadcast(
        create_local_dataframe(spark, rates.items(), "tier_kind string, rate double")
    )
    dataset_rates_df = datasets_df.join(tier_rates_df, "tier_kind", "left").fillna(
        overall_rate, ["rate"]
    )

    inference_df = files_df.filter(~is_before_cutoff | col("size").isNull())
    return salted_join(
        inference_df, dataset_rates_df, DATASET_KEY, "file_id", like=catalog.files
    ).selectExpr(
        *FILE_KEY, "tier", "size AS actual_size", "events * rate AS predicted_size"
    )
