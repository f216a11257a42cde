"""Replica changes between consecutive snapshots. Days without a snapshot do not break continuity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    explode,
    expr,
    lit,
    max_by,
    nullif,
    sequence,
    struct,
    when,
)

from stowage.functions.names import is_disk
from stowage.functions.numbers import integer_divide, total, to_wide_decimal
from stowage.operators.filters import filter_not_null
from stowage.plans.replicas.base import build_snapshot_calendar
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import read_table

DAYS_PER_SPAN = 14
# Sentinel for a replica that exists but has a null size; real sizes are never negative.
UNKNOWN_SIZE = -1


def compute_replica_transitions(replicas: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each replica's size ``before`` and ``after`` the transition to snapshot ``day_no``; null if absent.

    Includes transitions into the first snapshot and out of the last. Each span of days is pivoted into
    columns in one aggregation, which deduplicates rows and aligns the days with a single shuffle.
    Adjacent spans overlap by one day, so that no transition is lost at a boundary.
    """
    day_no = col("day_no")
    spans = sequence(
        integer_divide(day_no - 1, DAYS_PER_SPAN), integer_divide(day_no, DAYS_PER_SPAN)
    )
    slots = range(DAYS_PER_SPAN + 1)
    pivoted = (
        filter_not_null(replicas, "site", "block_name")
        .join(
            broadcast(
                calendar.select("snapshot_date", "day_no", explode(spans).alias("span"))
            ),
            "snapshot_date",
        )
        .withColumns(
            {
                "slot": day_no - col("span") * DAYS_PER_SPAN,
                "size": coalesce("size", lit(UNKNOWN_SIZE)),
            }
        )
        .groupBy("block_name", "site", "span")
        .agg(
            *(
                expr(f"max(if(slot = {slot}, size, NULL)) AS size_{slot}")
                for slot in slots
            )
        )
    )
    stack_args = ", ".join(
        f"{slot}, size_{slot - 1}, size_{slot}" for slot in slots[1:]
    )
    unpivot_expr = f"stack({DAYS_PER_SPAN}, {stack_args}) AS (slot, before, after)"
    return (
        pivoted.selectExpr("site", "block_name", "span", unpivot_expr)
        .filter("before IS NOT NULL OR after IS NOT NULL")
        .selectExpr(
            "site",
            "block_name",
            f"int(span * {DAYS_PER_SPAN} + slot) AS day_no",
            "before",
            "after",
        )
    )


def site_daily_churn(spark: SparkSession, root: str) -> DataFrame:
    """Return each site's added and removed blocks and bytes, and net resized bytes, since the previous snapshot."""
    replicas = read_table(spark, root, REPLICAS)
    calendar = build_snapshot_calendar(replicas)
    before, after = col("before"), col("after")
    churn = (
        compute_replica_transitions(replicas.fillna(0, ["size"]), calendar)
        .filter("day_no > 1")
        .groupBy("day_no", "site")
        .agg(
            count_if(before.isNull()).alias("added_blocks"),
            total(when(before.isNull(), after)).alias("added_bytes"),
            count_if(after.isNull()).alias("removed_blocks"),
            total(when(after.isNull(), before)).alias("removed_bytes"),
            total(after - before).alias("resized_bytes"),
        )
    )
    return broadcast(calendar).join(churn, "day_no").drop("day_no", "next_day")


def replica_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Collapse the snapshots into one row per contiguous period in which a site held a block."""
    replicas = read_table(spark, root, REPLICAS)
    calendar = build_snapshot_calendar(replicas)
    period_id = count_if(col("before").isNull()).over(
        Window.partitionBy("block_name", "site").orderBy("day_no")
    )
    periods = (
        compute_replica_transitions(replicas, calendar)
        .filter("NOT before <=> after")
        .withColumn("period", period_id)
        .groupBy("block_name", "site", "period")
        .agg(
            F.min("day_no").alias("first_no"),
            (F.max("day_no") - 1).alias("last_no"),
            nullif(F.max("after"), lit(UNKNOWN_SIZE)).alias("max_bytes"),
        )
    )
    start_dates = calendar.selectExpr(
        "day_no AS first_no", "snapshot_date AS first_day"
    )
    end_dates = calendar.selectExpr(
        "day_no AS last_no", "snapshot_date AS last_day", "next_day AS gone_on"
    )
    return (
        periods.join(broadcast(start_dates), "first_no")
        .join(broadcast(end_dates), "last_no")
        .withColumn("snapshots", col("last_no") - col("first_no") + 1)
        .select(
            "site",
            "block_name",
            "first_day",
            "last_day",
            "snapshots",
            "max_bytes",
            "gone_on",
        )
    )


def replica_moves(spark: SparkSession, root: str) -> DataFrame:
    """Infer daily transfers between disk sites from blocks removed from exactly one site and added to exactly one."""
    replicas = read_table(spark, root, REPLICAS)
    calendar = build_snapshot_calendar(replicas)
    is_removed = col("after").isNull()
    is_added = col("before").isNull()
    block_changes = (
        compute_replica_transitions(
            replicas.filter(is_disk()).fillna(0, ["size"]), calendar
        )
        .filter((is_removed | is_added) & (col("day_no") > 1))
        .join(broadcast(calendar), "day_no")
        .groupBy("block_name", "snapshot_date")
        .agg(
            count_if(is_removed).alias("losses"),
            count_if(is_added).alias("gains"),
            F.max(when(is_removed, col("site"))).alias("from_site"),
            F.max(when(is_added, col("site"))).alias("to_site"),
            F.max("after").alias("size"),
        )
    )
    return (
        block_changes.filter("losses = 1 AND gains = 1")
        .groupBy("snapshot_date", "from_site", "to_site")
        .agg(count("*").alias("blocks"), F.sum("size").alias("bytes"))
    )


def group_byte_days(spark: SparkSession, root: str) -> DataFrame:
    """Return disk usage per site and user group over all snapshots, weighting each by the days until the next."""
    replicas = read_table(spark, root, REPLICAS)
    weights = (
        build_snapshot_calendar(replicas)
        .withColumn("days", coalesce(date_diff("next_day", "snapshot_date"), lit(1)))
        .withColumn("period_days", F.sum("days").over(Window.partitionBy()))
    )
    byte_days = F.sum(to_wide_decimal("usage") * col("days"))
    return (
        replicas.filter(is_disk())
        .groupBy("site", "groupid", "snapshot_date")
        .agg(total("size").alias("usage"))
        .join(broadcast(weights), "snapshot_date")
        .groupBy("site", "groupid")
        .agg(
            byte_days.alias("byte_days"),
            (byte_days.cast("double") / F.max("period_days")).alias("mean_bytes"),
            F.max("usage").alias("peak_bytes"),
            max_by("snapshot_date", struct("usage", -col("day_no"))).alias("peak_day"),
        )
    )
