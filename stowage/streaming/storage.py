"""Streaming query over the storage file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stowage.functions.times import explode_window_ends
from stowage.plans.storage.footprint import with_stream
from stowage.sinks.versions import VersionedTable
from stowage.sources.schemas import STORAGE_FILES, STORAGE_STREAMS
from stowage.sources.tables import read_table, stream_table
from stowage.streaming.runner import (
    FILES_PER_BATCH,
    process_available_input,
    create_small_state_session,
)
from stowage.workspace import resolve_output_folder

GROWTH_SCHEMA = "stream string, last_day date, files bigint, bytes bigint"


def stream_storage_growth(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    days: int = 7,
) -> DataFrame:
    """Maintain rolling ``days``-day totals of files and bytes written per data stream in ``<out>/storage_growth``.

    State is one row per data stream and day. These daily totals, not individual files, are exploded into windows.
    """
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, out, 'stream')}/storage_growth",
        GROWTH_SCHEMA,
    )

    def commit_batch(version: int, batch_df: DataFrame) -> None:
        grouped_by_window = batch_df.withColumn(
            "last_day", explode_window_ends("day", days)
        ).groupBy("stream", "last_day")
        table.replace(
            version,
            grouped_by_window.agg(
                F.sum("files").alias("files"), F.sum("bytes").alias("bytes")
            ),
        )

    files_df = stream_table(
        create_small_state_session(spark), root, STORAGE_FILES, files_per_batch
    )
    daily_totals_df = (
        with_stream(files_df, read_table(spark, root, STORAGE_STREAMS))
        .groupBy("stream", col("modified_at").cast("date").alias("day"))
        .agg(count("*").alias("files"), F.sum("size").alias("bytes"))
    )
    return process_available_input(daily_totals_df, "complete", table, commit_batch)
