"""Forecast storage growth per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, expr

from stowage.functions.numbers import total, to_wide_decimal
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import read_table

MIN_SNAPSHOTS = 3


def site_growth_forecast(
    spark: SparkSession, root: str, days_ahead: int = 30
) -> DataFrame:
    """Fit a least-squares storage trend per site and evaluate it at the latest snapshot and ``days_ahead`` later."""
    x = col("days_after_latest")
    y = to_wide_decimal("size")
    latest_date = F.max("snapshot_date").over(Window.partitionBy())
    sums_df = (
        read_table(spark, root, REPLICAS)
        .groupBy("site", "snapshot_date")
        .agg(total("size").alias("size"))
        # Only one row per site and day remains. Rows with a null site still count towards the latest snapshot date.
        .withColumn("days_after_latest", date_diff("snapshot_date", latest_date))
        .filter(col("site").isNotNull())
        .groupBy("site")
        .agg(
            count("*").alias("n"),
            F.sum(x).alias("x"),
            F.sum(x.cast("bigint") * x).alias("xx"),
            F.sum(y).alias("y"),
            F.sum(x * y).alias("xy"),
        )
        .filter(col("n") >= MIN_SNAPSHOTS)
    )
    # Use exact integer arithmetic until the final division, so cancellation cannot erase a small trend on a large base.
    denominator = expr("double(n * xx - x * x)")
    intercept_numerator = expr("xx * y - x * xy")
    slope_numerator = expr("n * xy - x * y")
    return sums_df.select(
        "site",
        col("n").cast("int").alias("snapshots"),
        (intercept_numerator / denominator).alias("fitted_bytes"),
        ((intercept_numerator + slope_numerator * days_ahead) / denominator).alias(
            "forecast_bytes"
        ),
    )
