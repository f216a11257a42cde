"""Persistent table of each replica's latest known state, maintained by upserts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stowage.arguments import parse_day
from stowage.functions.times import arrival_date
from stowage.operators.bounded import MAX_DAYS, collect_bounded, create_local_dataframe
from stowage.operators.copies import keep_greatest
from stowage.operators.filters import filter_not_null
from stowage.sinks.versions import LayeredTable
from stowage.sources.schemas import REPLICAS
from stowage.sources.tables import read_table
from stowage.workspace import resolve_output_folder

STATE_SCHEMA = (
    "site string, block_name string, dataset string, size bigint, groupid bigint, "
    "first_seen date, last_seen date, loaded_at timestamp_ntz"
)
# Deduplication keeps the greatest row in this order, so a late row for an older day never overwrites newer state.
PRECEDENCE_COLUMNS = ["last_seen", "loaded_at", "size", "groupid", "dataset"]
# The calendar partition holds a single row with a null key, whose ``last_seen`` is the latest snapshot date.
REPLICA_PART, CALENDAR_PART = 0, 1


def _get_latest_state(sightings: DataFrame) -> DataFrame:
    return keep_greatest(
        sightings,
        ["site", "block_name"],
        PRECEDENCE_COLUMNS,
        F.min("first_seen").alias("first_seen"),
    )


def open_state_table(spark: SparkSession, out: str) -> LayeredTable:
    """Open the replica state table under ``out``. It is empty until the first merge."""
    partition = when(col("site").isNull(), CALENDAR_PART).otherwise(REPLICA_PART)
    return LayeredTable(
        spark, f"{out}/replica_state", STATE_SCHEMA, _get_latest_state, partition
    )


def merge_load(
    state: LayeredTable, df: DataFrame, last_snapshot: date | None = None
) -> None:
    """Upsert a batch of replica rows into the state table. Merges are idempotent and order-independent.

    If the latest ``snapshot_date`` in ``df`` is known, pass it as ``last_snapshot`` to avoid a second scan.
    """
    day = col("snapshot_date")
    replicas = filter_not_null(df, "site", "block_name").withColumns(
        {"first_seen": day, "last_seen": day}
    )
    if last_snapshot is None:
        watermark = df.agg(F.max(day).alias("last_seen"))
    else:
        watermark = create_local_dataframe(
            df.sparkSession, [(last_snapshot,)], "last_seen date"
        )
    updates = replicas.drop("snapshot_date", "created").unionByName(
        watermark, allowMissingColumns=True
    )
    state.merge(state.next_version(), updates)


def get_current_state(state: LayeredTable) -> DataFrame:
    """Return each replica's state, with ``present`` set if it appears in the latest snapshot merged so far."""
    latest_snapshot = state.read([CALENDAR_PART]).agg(F.max("last_seen")).first()[0]
    is_present = col("last_seen") == lit(latest_snapshot)
    return (
        state.read([REPLICA_PART]).drop("loaded_at").withColumn("present", is_present)
    )


def _collect_arrival_days(df: DataFrame) -> list[Row]:
    """Collect the arrival days in ascending order, each with its minimum and maximum snapshot date."""
    days = df.groupBy(arrival_date().alias("day")).agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
    )
    return sorted(collect_bounded(days, MAX_DAYS, "loading days"))


def _build_arrival_filter(batch: list[Row]) -> Column:
    """Build a filter for consecutive arrival days. The snapshot date range lets the scan prune other snapshots."""
    first = min(arrival.first_snapshot for arrival in batch)
    last = max(arrival.last_snapshot for arrival in batch)
    return arrival_date().between(batch[0].day, batch[-1].day) & col(
        "snapshot_date"
    ).between(first, last)


def replica_state_upsert(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    loaded_from: str | None = None,
    days_per_load: int = 7,
) -> DataFrame:
    """Upsert snapshot rows into ``<out>/replica_state`` in arrival order and return the resulting state.

    Each batch covers ``days_per_load`` arrival days and commits independently. For an incremental run, pass the
    date of the previous run as ``loaded_from``; reprocessing overlapping days is safe.
    """
    if days_per_load < 1:
        raise ValueError(f"days_per_load must be at least 1, got {days_per_load}")
    df = read_table(spark, root, REPLICAS)
    if loaded_from:
        df = df.filter(
            col("loaded_at") >= lit(parse_day(loaded_from)).cast("timestamp_ntz")
        )
    arrivals = _collect_arrival_days(df)

    state = open_state_table(spark, resolve_output_folder(spark, out, "replica_state"))
    for offset in range(0, len(arrivals), days_per_load):
        batch = arrivals[offset : offset + days_per_load]
        merge_load(
            state,
            df.filter(_build_arrival_filter(batch)),
            max(arrival.last_snapshot for arrival in batch),
        )
    return get_current_state(state)
