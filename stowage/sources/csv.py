"""Readers for CSV folders in which every part file has a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowage import filesystem

# Marker file in a table's folder indicating that records may contain quoted line breaks.
MULTILINE_MARKER = "_MULTILINE"
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    # An unquoted empty field is null regardless of nullValue. A sentinel that never occurs in the data
    # (a Unicode noncharacter) prevents the quoted empty string "" from being read as null too.
    "nullValue": "\uffff",
    "mode": "FAILFAST",
}


def get_read_options(spark: SparkSession, path: str) -> dict:
    """Return a CSV table's read options. Without the multiline marker, lines are records and files are splittable."""
    is_multiline = not filesystem.is_file(spark, path) and filesystem.exists(
        spark, f"{path}/{MULTILINE_MARKER}"
    )
    return {**READ_OPTIONS, "multiLine": is_multiline}


def read_csv(
    spark: SparkSession, folders: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read this library's CSV output folders, whose part files are bounded in size, as one table, skipping headers."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS, multiLine=True, lineSep="\n")
        .csv(folders)
    )
