"""Readers for raw snapshot dump lines, from the dump lines table or directly from the dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage import filesystem
from stowage.operators.ranking import with_running_total
from stowage.sources.schemas import DUMP_LINES
from stowage.sources.tables import read_table

DUMP_FOLDER = "replica_dumps"


def read_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files ``<folder>/YYYY-MM-DD/<name>`` as numbered lines. Large files are split across tasks."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True).selectExpr(
        # Spark reports the file name URI-encoded. Plus signs are literal there, so escape them before decoding.
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "date(split_part(_metadata.file_path, '/', -2)) AS dump_date",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS order_in_split",
        "value AS line",
        "1 AS lines",
    )
    numbered_df = with_running_total(
        lines_df, "lines", ["split_start", "order_in_split"], ["dump_date", "file_name"]
    )
    return numbered_df.withColumnRenamed("running_total", "line_no").select(
        *DUMP_LINES.stored_names
    )


def read_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``<root>/replica_dumps`` if that folder exists, otherwise the dump lines table."""
    folder = f"{root}/{DUMP_FOLDER}"
    return (
        read_dump_files(spark, folder)
        if filesystem.exists(spark, folder)
        else read_table(spark, root, DUMP_LINES)
    )
