"""CSV writers whose output round-trips losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stowage.sinks.folders import create_overwrite_writer
from stowage.sources.csv import read_csv

# Multiline CSV is not splittable, so limit each part file to a row count that a single task can read.
ROWS_PER_PART = 1_000_000


def write_csv(frame: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with standard CSV: a header per part file, doubled quotes and no whitespace trimming."""
    create_overwrite_writer(frame).option("maxRecordsPerFile", ROWS_PER_PART).csv(
        folder,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def through_csv(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` as CSV and read it back.

    Spark cannot read columns whose names differ only in case, so later duplicates are suffixed with their index.
    """
    write_csv(frame, folder)
    lowercase_names = [name.lower() for name in frame.columns]
    unique_names = [
        name if lowercase_names.index(name.lower()) == i else f"{name}#{i}"
        for i, name in enumerate(frame.columns)
    ]
    return read_csv(frame.sparkSession, folder, frame.toDF(*unique_names).schema)
