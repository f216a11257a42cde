"""Predict which datasets will be removed from a site's disks."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, xxhash64

from stowage.arguments import DEFAULT_DAY, parse_day_range
from stowage.functions.names import TIER, is_disk, get_name_segment, site_class
from stowage.operators.bounded import broadcast_if_small
from stowage.operators.filters import filter_not_null
from stowage.plans.replicas.usage import age_bucket
from stowage.sources.catalog import ACCESS_TYPE_KEY, Catalog
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import read_table
from stowage.workspace import checkpoint_frame

FEATURE_COLUMNS = [
    "tier",
    "site_class",
    "groupid",
    "age_band",
    "access_type",
    "single_block",
]
NUM_HASHED_FEATURES = 8_192
# L2 penalty, in units of training rows. Prevents rare feature values from getting large weights.
PRIOR_STRENGTH = 10.0


def _next_snapshot(*key: str) -> Column:
    return lead("snapshot_date").over(Window.partitionBy(*key).orderBy("snapshot_date"))


def build_daily_holdings(replicas_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per snapshot date, site and dataset, with its ``FEATURE_COLUMNS`` and ``next_seen`` date."""
    access_types_df = (
        catalog.datasets.join(catalog.access_types, ACCESS_TYPE_KEY)
        .groupBy("dataset")
        .agg(F.min("access_type").alias("access_type"))
    )
    block_hash = xxhash64("block_name")
    return (
        replicas_df.groupBy("dataset", "site", "snapshot_date")
        .agg(
            F.max("groupid").alias("groupid"),
            F.max("created").alias("created"),
            (F.min(block_hash) == F.max(block_hash)).alias("single_block"),
        )
        .join(access_types_df, "dataset", "left")
        .withColumns(
            {
                "tier": get_name_segment(TIER),
                "site_class": site_class(),
                "age_band": age_bucket(),
            }
        )
        .select(
            "snapshot_date",
            "site",
            "dataset",
            *FEATURE_COLUMNS,
            _next_snapshot("dataset", "site").alias("next_seen"),
        )
    )


def build_removal_history(holdings_df: DataFrame) -> DataFrame:
    """Return the ``count`` of holdings removed (``label`` 1) or retained at the next snapshot, per feature combination.

    Labels use the site's own next snapshot, so a day missing for an entire site is not counted as a removal.
    """
    snapshots_df = (
        holdings_df.select("site", "snapshot_date")
        .distinct()
        .withColumn("next_look", _next_snapshot("site"))
    )
    return (
        holdings_df.join(
            broadcast_if_small(filter_not_null(snapshots_df, "next_look")),
            ["site", "snapshot_date"],
        )
        .groupBy(*FEATURE_COLUMNS, expr("double(NOT next_seen <=> next_look) AS label"))
        .count()
    )


def with_daily_risk(holdings_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of removal by the next snapshot, using logistic regression on weighted history."""
    label_counts = dict(history_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return holdings_df.withColumn("risk", lit(max(label_counts, default=0.0)))

    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS,
        categoricalCols=FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    l2_penalty = PRIOR_STRENGTH / sum(label_counts.values())
    regression = LogisticRegression(
        weightCol="count", regParam=l2_penalty, standardization=False, tol=1e-4
    )
    model = regression.fit(hasher.transform(history_df))
    return model.transform(hasher.transform(holdings_df)).withColumn(
        "risk", vector_to_array(col("probability"))[1]
    )


def replica_removal_model(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_DAY,
    outcome_day: str = "20170303",
) -> DataFrame:
    """Predict the probability that each dataset on a site's disks on ``day`` is removed by ``outcome_day``.

    ``score`` comes from a model trained on the catalog and the snapshots up to ``day``. ``removed`` is the ground
    truth from the ``outcome_day`` snapshot, for evaluation. The regression is fitted on counts per feature
    combination, so the cost of an iteration does not grow with the snapshots.
    """
    as_of_date, outcome_date = parse_day_range(day, outcome_day)
    replicas_df = filter_not_null(read_table(spark, root, REPLICAS), "dataset").filter(
        is_disk()
    )
    holdings_df = checkpoint_frame(
        build_daily_holdings(
            replicas_df.filter(col("snapshot_date") <= as_of_date), Catalog(spark, root)
        )
    )
    scored_df = with_daily_risk(
        holdings_df.filter(col("snapshot_date") == as_of_date),
        checkpoint_frame(build_removal_history(holdings_df)),
    )

    retained_df = (
        replicas_df.filter(col("snapshot_date") == outcome_date)
        .select("site", "dataset", lit(1).alias("kept"))
        .distinct()
    )
    return (
        scored_df.select(
            "site",
            "dataset",
            (1 - F.pow(1 - col("risk"), (outcome_date - as_of_date).days)).alias(
                "score"
            ),
        )
        .join(retained_df, ["site", "dataset"], "left")
        .select(
            "site",
            "dataset",
            col("kept").isNull().alias("removed"),
            F.round("score", 6).alias("score"),
        )
    )
