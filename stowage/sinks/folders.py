"""Helpers for output folders that are fully overwritten and marked complete with a success marker."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stowage import filesystem

SUCCESS_MARKER = "_SUCCESS"


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its folder, then writes the success marker, regardless of session defaults."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed write."""
    return filesystem.exists(spark, f"{folder}/{SUCCESS_MARKER}")


def get_dated_folder(out: str, day: date) -> str:
    """Return the path ``<out>/YYYY/MM/DD`` for ``day``."""
    return f"{out}/{day.year:04}/{day.month:02}/{day.day:02}"
