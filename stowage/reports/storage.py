"""Storage usage report for the named data streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when

from stowage import filesystem
from stowage.functions.formatting import format_markdown_row
from stowage.operators.bounded import collect_bounded, create_local_dataframe
from stowage.plans.storage.footprint import (
    MAX_STREAMS,
    rank_stream_sizes,
    compute_stream_footprint,
)
from stowage.sinks.markdown import Section, collect_lines, write_report
from stowage.sources.schemas import STORAGE_FILES, STORAGE_STREAMS
from stowage.sources.tables import read_table
from stowage.workspace import resolve_output_folder


def read_stream_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Compute stream sizes from the stored file listing."""
    return compute_stream_footprint(
        read_table(spark, root, STORAGE_FILES), read_table(spark, root, STORAGE_STREAMS)
    )


def build_footprint_section(footprint: DataFrame) -> Section:
    """Build a report section of human-readable stream sizes, with the total in bold."""

    def format_cell(column: str) -> Column:
        return when(col("is_total"), format_string("**%s**", column)).otherwise(
            col(column)
        )

    lines = collect_lines(
        footprint.withColumn(
            "line", format_markdown_row(format_cell("stream"), format_cell("readable"))
        )
    )
    return Section("Storage used by each data stream", ("Stream", "Size"), lines)


def _publish(spark: SparkSession, footprint: DataFrame, out: str | None) -> DataFrame:
    path = (
        f"{resolve_output_folder(spark, out, 'storage_footprint')}/storage_footprint.md"
    )
    write_report(spark, path, "Storage footprint", [build_footprint_section(footprint)])
    return footprint.drop("is_total")


def storage_footprint(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Bytes of each data stream, largest first, and their total. Writes ``<out>/storage_footprint.md``."""
    return _publish(spark, read_stream_footprint(spark, root), out)


def live_storage_footprint(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Write the ``storage_footprint`` report from file system folder sizes, for clusters without a file listing."""
    streams = collect_bounded(
        read_table(spark, root, STORAGE_STREAMS), MAX_STREAMS, "storage streams"
    )
    sizes = [
        (name, filesystem.size(spark, path) if filesystem.exists(spark, path) else 0)
        for name, path in streams
    ]
    return _publish(
        spark,
        rank_stream_sizes(
            create_local_dataframe(spark, sizes, "stream string, bytes bigint")
        ),
        out,
    )
