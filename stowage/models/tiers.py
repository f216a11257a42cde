"""Predict a dataset's tier from its file statistics, for datasets whose names do not include one."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nullif

from stowage.arguments import parse_day
from stowage.functions.names import TIER, get_name_segment
from stowage.functions.times import day_to_epoch_seconds
from stowage.operators.filters import filter_not_null
from stowage.sources.catalog import DATASET_KEY, Catalog
from stowage.workspace import checkpoint_frame

# Sizes are roughly log-normal within a tier, so the features are log-transformed.
FEATURES = {
    "log_bytes_per_event": "avg(ln(size / events))",
    "log_file_size": "avg(ln(size))",
}


def dataset_tier_classifier(
    spark: SparkSession, root: str, train_before: str = "20160701", instances: str = ""
) -> DataFrame:
    """Predict the tier of datasets created on or after ``train_before``, and of older datasets with no tier.

    Uses Gaussian naive Bayes on mean log file size and mean log bytes per event, which trains in a single pass.
    Dataset names are used only to derive the labels.
    """
    is_training = (
        col("created") < day_to_epoch_seconds(parse_day(train_before))
    ) & col("tier").isNotNull()
    catalog = Catalog(spark, root, instances)
    datasets = checkpoint_frame(
        catalog.distinct_files("dataset_id", "events", "size")
        .filter("size > 0 AND events > 0")
        .groupBy(*DATASET_KEY)
        .agg(*(expr(expression).alias(name) for name, expression in FEATURES.items()))
        .join(filter_not_null(catalog.datasets, "created"), DATASET_KEY)
        .select(
            *DATASET_KEY,
            *FEATURES,
            "created",
            nullif(get_name_segment(TIER), lit("")).alias("tier"),
        )
    )
    train_df = datasets.filter(is_training).withColumnRenamed("tier", "known_tier")
    predict_df = datasets.filter(~is_training)
    if train_df.isEmpty():
        return predict_df.select(
            *DATASET_KEY, "tier", lit(None).cast("string").alias("predicted_tier")
        )

    stages = [
        StringIndexer(inputCol="known_tier", outputCol="label"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        NaiveBayes(modelType="gaussian", probabilityCol="", rawPredictionCol=""),
    ]
    label_indexer, assembler, classifier = Pipeline(stages=stages).fit(train_df).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_tier", labels=label_indexer.labels
    )
    predictions = classifier.transform(assembler.transform(predict_df))
    return label_decoder.transform(predictions).select(
        *DATASET_KEY, "tier", "predicted_tier"
    )
