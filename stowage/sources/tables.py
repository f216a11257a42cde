"""Batch and streaming readers for the tables under a root folder.

A table is read from ``<root>/<name>.parquet``, falling back to ``<root>/<name>.csv`` with a header. Either may be
a single file or a folder. A folder may be partitioned (``snapshot_date=...``, ``inst=...``), in which case
date and instance filters benefit from partition pruning.

A root may extend a base root. Each table is then the union of its own rows and those of the base root.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowage import filesystem
from stowage.arguments import parse_day
from stowage.sources.csv import get_read_options
from stowage.sources.schemas import REPLICAS, TABLES, Table

# Pointer file in a root that holds the path of its base root.
BASE_POINTER = "_EXTENDS"


def _get_own_locations(spark: SparkSession, root: str, table: Table) -> list[dict]:
    for file_format in ("parquet", "csv"):
        if filesystem.exists(spark, path := f"{root}/{table.name}.{file_format}"):
            options = get_read_options(spark, path) if file_format == "csv" else {}
            return [
                {"path": path, "format": file_format, "schema": table.schema, **options}
            ]
    return []


def _read_base_root(spark: SparkSession, root: str) -> str:
    pointer_path = f"{root}/{BASE_POINTER}"
    return (
        filesystem.read_text(spark, pointer_path)
        if filesystem.exists(spark, pointer_path)
        else ""
    )


def _resolve_root_chain(spark: SparkSession, root: str) -> list[str]:
    """Return ``root`` and every root it transitively extends, base roots first."""
    return (
        [*_resolve_root_chain(spark, base_root), root]
        if (base_root := _read_base_root(spark, root))
        else [root]
    )


def _get_locations(spark: SparkSession, root: str, table: Table) -> list[dict]:
    """Return the batch or streaming ``load`` arguments for each of the table's locations in the root chain."""
    locations = [
        location
        for source_root in _resolve_root_chain(spark, root)
        for location in _get_own_locations(spark, source_root, table)
    ]
    if not locations:
        raise FileNotFoundError(
            f"{root} holds neither {table.name}.parquet nor {table.name}.csv"
        )
    return locations


def _union_with_column_aliases(dfs: Iterable[DataFrame], table: Table) -> DataFrame:
    alias_exprs = [f"{field.stored_name} AS {field.name}" for field in table.fields]
    return reduce(DataFrame.union, (df.selectExpr(*alias_exprs) for df in dfs))


def extend_root(spark: SparkSession, root: str, base_root: str) -> None:
    """Make ``root`` extend ``base_root``, so that reads include rows from both. No data is copied."""
    base_root = filesystem.qualify_path(spark, base_root)
    if filesystem.qualify_path(spark, root) in _resolve_root_chain(spark, base_root):
        raise ValueError(f"{root} cannot extend itself; choose another output folder")
    if (current_base := _read_base_root(spark, root)) not in ("", base_root):
        raise ValueError(f"{root} already extends {current_base}")
    if not current_base:
        filesystem.write_text(spark, f"{root}/{BASE_POINTER}", base_root)


def read_table(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read all rows of a table and apply the library's column aliases."""
    return _union_with_column_aliases(
        (
            spark.read.load(**location)
            for location in _get_locations(spark, root, table)
        ),
        table,
    )


def read_own_rows(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read the rows of a table stored directly under ``root``, excluding those of its base roots."""
    return _union_with_column_aliases(
        (
            spark.read.load(**location)
            for location in _get_own_locations(spark, root, table)
        ),
        table,
    )


def get_table_size_bytes(spark: SparkSession, root: str, table: Table) -> int:
    """Return the total size of a table's files in bytes."""
    return sum(
        filesystem.size(spark, location["path"])
        for location in _get_locations(spark, root, table)
    )


def read_snapshot(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Read the replica rows for one snapshot date, given as ``YYYYMMDD``."""
    date_filter = col("snapshot_date") == parse_day(day)
    return read_table(spark, root, REPLICAS).filter(date_filter)


def stream_table(
    spark: SparkSession, root: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream that processes each file once."""

    def read_stream(path: str, **options) -> DataFrame:
        if filesystem.is_file(spark, path):
            # The file stream source accepts only folders and globs, so pass a single file as a glob.
            folder, file_name = path.rsplit("/", 1)
            path = f"{folder}/{{{file_name}}}"
        # Raise maxFileAge: by default Spark ignores new files timestamped over a week before the latest file.
        return spark.readStream.load(
            path, **options, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )

    return _union_with_column_aliases(
        (read_stream(**location) for location in _get_locations(spark, root, table)),
        table,
    )


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register each table under ``root`` as a temp view with its stored column names, and return the view names."""
    root_chain = _resolve_root_chain(spark, root)
    existing_tables = [
        table
        for table in TABLES
        if any(
            _get_own_locations(spark, source_root, table) for source_root in root_chain
        )
    ]
    for table in existing_tables:
        read_table(spark, root, table).toDF(
            *table.stored_names
        ).createOrReplaceTempView(table.name)
    return [table.name for table in existing_tables]
