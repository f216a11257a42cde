"""Storage usage by named data stream and by folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    row_number,
    sequence,
    when,
)

from stowage.functions.formatting import format_readable_size
from stowage.functions.numbers import total
from stowage.operators.bounded import collect_bounded
from stowage.sources.schemas import STORAGE_FILES
from stowage.sources.tables import read_table
from stowage.workspace import checkpoint_frame

MAX_STREAMS = 1_000
SMALL_FILE_BYTES = 1024**2
TOTAL_LABEL = "Total"


def with_stream(files: DataFrame, streams: DataFrame) -> DataFrame:
    """Return one row per file and ``stream`` whose folder contains it. ``files`` may be a streaming DataFrame.

    The short list of streams is inlined in the expression to avoid joining or shuffling the files.
    """
    path = col("path")
    matches = [
        when(path.startswith(f"{row.folder}/"), row.stream)
        for row in collect_bounded(streams, MAX_STREAMS, "storage streams")
    ]
    candidates = explode(array(*matches).cast("array<string>"))
    return files.withColumn("stream", candidates).filter(col("stream").isNotNull())


def compute_stream_footprint(files: DataFrame, streams: DataFrame) -> DataFrame:
    """Sum the listed file sizes per stream and rank the totals with ``rank_stream_sizes``."""
    stream_sizes = (
        with_stream(files, streams).groupBy("stream").agg(F.sum("size").alias("bytes"))
    )
    return rank_stream_sizes(
        checkpoint_frame(
            streams.select("stream").join(stream_sizes, "stream", "left").fillna(0)
        )
    )


def rank_stream_sizes(sizes: DataFrame) -> DataFrame:
    """Rank streams by ``bytes``, largest first, and append a grand total row flagged by ``is_total``."""
    grand_total = sizes.agg(
        lit(TOTAL_LABEL).alias("stream"), total("bytes").alias("bytes")
    )
    position = row_number().over(Window.orderBy("is_total", desc("bytes"), "stream"))
    return (
        sizes.withColumn("is_total", lit(False))
        .unionByName(grand_total.withColumn("is_total", lit(True)))
        .select(
            position.alias("position"),
            "stream",
            "bytes",
            format_readable_size("bytes").alias("readable"),
            "is_total",
        )
    )


def storage_directory_usage(spark: SparkSession, root: str) -> DataFrame:
    """Compute each folder's recursive file count, bytes, small file count and last modification date."""
    # Pre-aggregate by parent folder, so that only one row per folder is rolled up to its ancestors.
    parent = expr("left(path, length(path) - length(substring_index(path, '/', -1)))")
    parent_totals = (
        read_table(spark, root, STORAGE_FILES)
        .groupBy(parent.alias("parent"))
        .agg(
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
            count_if(col("size") < SMALL_FILE_BYTES).alias("small_files"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    # The prefix before the nth slash is an ancestor folder. Index 0 is the root, which must be counted only once.
    ancestors = (
        parent_totals.withColumn(
            "slash", explode(sequence(lit(0), regexp_count("parent", lit("/"))))
        )
        .withColumn(
            "folder", expr("if(slash = 0, '/', substring_index(parent, '/', slash))")
        )
        .filter("slash = 0 OR folder NOT IN ('', '/')")
    )
    return ancestors.groupBy(
        "folder", greatest(col("slash") - 1, lit(0)).alias("depth")
    ).agg(
        F.sum("files").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum("small_files").alias("small_files"),
        F.max("modified_at").cast("date").alias("last_modified"),
    )
