"""Streaming queries over file and block registrations. Files are deduplicated, so each is counted once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, pmod, when

from stowage.functions.names import with_campaign, with_tier
from stowage.functions.numbers import null_to_zero, integer_divide
from stowage.operators.bounded import broadcast_if_small
from stowage.operators.copies import deduplicate_stream, keep_greatest
from stowage.operators.filters import filter_not_null
from stowage.operators.joins import salted_join
from stowage.operators.ranking import nth_smallest, rank_distinct_values
from stowage.plans.catalog.totals import FILE_MEASURES, compute_file_totals, sum_columns
from stowage.sinks.versions import LayeredTable, VersionedTable
from stowage.sources.catalog import BLOCK_KEY, DATASET_KEY, FILE_KEY, Catalog
from stowage.sources.schemas import BLOCKS, FILES
from stowage.sources.tables import stream_table
from stowage.streaming.runner import (
    FILES_PER_BATCH,
    process_available_input,
    create_large_state_session,
)
from stowage.workspace import resolve_output_folder, checkpoint_frame

DATASET_SCHEMA = (
    "inst string, dataset_id bigint, nfiles bigint, nevents bigint, size bigint"
)
SIZES_SCHEMA = (
    "campaign string, tier string, nfiles bigint, nevents bigint, catalog_size bigint"
)
ACTIVITY_SCHEMA = "inst string, dataset_id bigint, slot bigint, first_time bigint, last_time bigint, nfiles bigint, size bigint"
REGISTRATION_SCHEMA = "inst string, block_id bigint, declared_files bigint, file_id bigint, created bigint"
COMPLETION_SCHEMA = (
    "inst string, block_id bigint, declared_files bigint, seen_files bigint, state string, completed_at bigint, "
    "batch bigint"
)

BURST_GAP_SECONDS = 21_600

# Registrations are partitioned by block id range, because new ones are concentrated in the latest ranges.
# Ranges are assigned round-robin to a fixed number of partitions.
BLOCKS_PER_RANGE = 1_000_000
REGISTRATION_PARTITIONS = 4096


def _deduplicate_files(files_df: DataFrame, *columns: str) -> DataFrame:
    """Keep the first record received for each file, with its key and the given columns."""
    return deduplicate_stream(files_df.select(*FILE_KEY, *columns), FILE_KEY)


def stream_valid_campaign_sizes(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain valid datasets' file, event and byte totals per campaign and tier in ``<out>/valid_campaign_sizes``.

    Each batch upserts the file totals of the datasets it affects, and the run ends by joining the totals to the
    valid datasets. A very large dataset therefore enters the join as a single row, and a dataset that has become
    valid since the last run is counted with all of its files.
    """
    out = resolve_output_folder(spark, out, "stream")
    # A dataset's file count only increases, so the row with the highest count is the latest.
    keep_latest = partial(keep_greatest, key=DATASET_KEY, precedence=FILE_MEASURES)
    totals_table = LayeredTable(
        spark, f"{out}/dataset_file_totals", DATASET_SCHEMA, keep_latest
    )
    files_df = _deduplicate_files(
        stream_table(create_large_state_session(spark), root, FILES, files_per_batch),
        "dataset_id",
        "events",
        "size",
    )
    dataset_totals_df = process_available_input(
        compute_file_totals(files_df, *DATASET_KEY),
        "update",
        totals_table,
        totals_table.merge,
    )

    valid_datasets_df = with_tier(with_campaign(Catalog(spark, root).valid_datasets))
    campaign_totals_df = (
        valid_datasets_df.join(dataset_totals_df, DATASET_KEY)
        .groupBy("campaign", "tier")
        .agg(*sum_columns(*FILE_MEASURES))
    )
    sizes_table = VersionedTable(spark, f"{out}/valid_campaign_sizes", SIZES_SCHEMA)
    sizes_table.replace(
        sizes_table.next_version(),
        campaign_totals_df.fillna(0).withColumnRenamed("size", "catalog_size"),
    )
    return sizes_table.read()


def _to_activity_intervals(files_df: DataFrame) -> DataFrame:
    """Convert each distinct file to its own activity interval, with the start of its time bucket in ``slot``."""
    created = col("created")
    return _deduplicate_files(
        filter_not_null(files_df, "dataset_id", "created"),
        "dataset_id",
        "created",
        "size",
    ).select(
        *DATASET_KEY,
        (created - pmod(created, lit(BURST_GAP_SECONDS))).alias("slot"),
        created.alias("first_time"),
        created.alias("last_time"),
        lit(1).alias("nfiles"),
        null_to_zero("size").alias("size"),
    )


def _merge_intervals(activity: DataFrame, key: str) -> DataFrame:
    """Merge activity intervals into one per dataset and ``key``."""
    return activity.groupBy(*DATASET_KEY, key).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("nfiles").alias("nfiles"),
        F.sum("size").alias("size"),
    )


def stream_production_bursts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each dataset's files into production bursts, starting a new burst after a gap of over six hours.

    ``<out>/production_activity`` stores one row per dataset and six-hour slot. Such a gap cannot occur within a slot,
    so bursts consist of consecutive slots, and a dataset needs at most four rows a day regardless of its file count.
    """
    folder = f"{resolve_output_folder(spark, out, 'stream')}/production_activity"
    table = LayeredTable(
        spark, folder, ACTIVITY_SCHEMA, partial(_merge_intervals, key="slot")
    )
    files_df = stream_table(
        create_large_state_session(spark), root, FILES, files_per_batch
    )
    slots_df = process_available_input(
        _to_activity_intervals(files_df), "append", table, table.merge
    )

    dataset_window = Window.partitionBy(*DATASET_KEY).orderBy("slot")
    flagged_df = slots_df.withColumn(
        "paused",
        col("first_time") - lag("last_time").over(dataset_window) > BURST_GAP_SECONDS,
    )
    return _merge_intervals(
        flagged_df.withColumn("burst", count_if("paused").over(dataset_window)), "burst"
    ).drop("burst")


def compute_block_completion(registrations_df: DataFrame) -> DataFrame:
    """Compute each declared block's completion state from block registrations and deduplicated file registrations."""
    seen_files = col("seen_files")
    declared_files = col("declared_files")
    blocks_df = checkpoint_frame(
        registrations_df.groupBy(*BLOCK_KEY)
        .agg(
            F.max("declared_files").alias("declared_files"),
            count("file_id").alias("seen_files"),
            F.max("created").alias("latest"),
        )
        .filter(declared_files.isNotNull())
        .withColumn(
            "state",
            when(seen_files < declared_files, "open")
            .when(seen_files > declared_files, "overfull")
            .otherwise("complete"),
        )
    )
    # A complete block's completion time comes from its latest file. Only overfull blocks need their files ranked.
    open_or_complete_df = blocks_df.filter(seen_files <= declared_files).withColumn(
        "completed_at", when(seen_files == declared_files, col("latest"))
    )
    overfull_files_df = salted_join(
        registrations_df.drop("declared_files"),
        broadcast_if_small(blocks_df.filter(seen_files > declared_files)),
        BLOCK_KEY,
        "file_id",
    )
    status_columns = [*BLOCK_KEY, "declared_files", "seen_files", "state"]
    overfull_df = (
        rank_distinct_values(overfull_files_df, "created", status_columns)
        .groupBy(*status_columns)
        .agg(nth_smallest("created", declared_files).alias("completed_at"))
    )
    return open_or_complete_df.drop("latest").unionByName(overfull_df)


def stream_block_completion(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track whether and when each block received all its declared files in ``<out>/block_completion``.

    Blocks and files may arrive out of order. Any late file can change which file completed a block, so all
    registrations are retained in ``<out>/block_registrations``. Each batch reads only the affected block id ranges,
    and recomputes and upserts only the affected blocks.
    """
    out = resolve_output_folder(spark, out, "stream")
    partition_expr = pmod(
        integer_divide("block_id", BLOCKS_PER_RANGE), lit(REGISTRATION_PARTITIONS)
    )
    registrations_table = LayeredTable(
        spark,
        f"{out}/block_registrations",
        REGISTRATION_SCHEMA,
        lambda df: df.distinct(),
        partition_expr,
    )
    order_columns = ["batch", "declared_files", "seen_files", "state", "completed_at"]
    keep_latest = partial(keep_greatest, key=BLOCK_KEY, precedence=order_columns)
    completion_table = LayeredTable(
        spark, f"{out}/block_completion", COMPLETION_SCHEMA, keep_latest, partition_expr
    )

    def commit_batch(version: int, batch_df: DataFrame) -> None:
        registrations_table.merge(version, batch_df)
        if version == 0:
            history_df = registrations_table.read()
        else:
            affected_blocks_df = broadcast_if_small(
                batch_df.select(*BLOCK_KEY).distinct()
            )
            history_df = salted_join(
                registrations_table.read_unresolved(
                    registrations_table.parts_of(affected_blocks_df)
                ),
                affected_blocks_df,
                BLOCK_KEY,
                "file_id",
            )
            history_df = checkpoint_frame(history_df.distinct())
        completion_table.merge(
            version,
            checkpoint_frame(
                compute_block_completion(history_df).withColumn(
                    "batch", lit(version).cast("bigint")
                )
            ),
        )

    blocks_df = stream_table(spark, root, BLOCKS, files_per_batch).filter(
        "declared_files >= 1"
    )
    files_df = filter_not_null(
        stream_table(spark, root, FILES, files_per_batch), "block_id", "created"
    )
    registrations_df = blocks_df.select(*BLOCK_KEY, "declared_files").unionByName(
        files_df.select(*BLOCK_KEY, "file_id", "created"), allowMissingColumns=True
    )
    return process_available_input(
        registrations_df, "append", completion_table, commit_batch, stateless=True
    ).drop("batch")
