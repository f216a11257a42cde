"""Load and merge raw snapshot dumps: multiple CSV files per day, with repeated headers and malformed lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from stowage import filesystem
from stowage.functions.csv_lines import (
    CSV_FIELD_PATTERN,
    matches_field_patterns,
    unquote_field,
    split_fields,
)
from stowage.jobs.together import run_concurrently
from stowage.operators.bounded import MAX_DAYS, collect_distinct_values
from stowage.operators.ranking import with_position
from stowage.sinks.folders import create_overwrite_writer
from stowage.sources.dumps import read_dump_lines
from stowage.sources.schemas import REPLICAS
from stowage.workspace import resolve_output_folder, checkpoint_frame

TEXT_FIELDS = ("node_name", "dataset_name", "block_name")
NUMBER_FIELDS = ("block_bytes", "replica_time_create", "br_user_group_id")
FIELDS = (*TEXT_FIELDS, *NUMBER_FIELDS)
HEADER = ",".join(FIELDS)

_NUMBER_FIELD_PATTERN = r'(?:[0-9]{0,18}|null|"(?:[0-9]{0,18}|null)")'
_NULL_VALUES = ("", "null", '""', '"null"')


def parse_dump_lines(lines_df: DataFrame) -> DataFrame:
    """Add a parse ``status`` and six typed columns, which are null unless the status is ``ok``."""
    line = col("line")
    status = (
        when(line == "", "blank")
        .when(line == HEADER, "header")
        .when(
            matches_field_patterns(
                line,
                [CSV_FIELD_PATTERN] * len(TEXT_FIELDS)
                + [_NUMBER_FIELD_PATTERN] * len(NUMBER_FIELDS),
            ),
            "ok",
        )
        .when(
            matches_field_patterns(line, [CSV_FIELD_PATTERN] * len(FIELDS)),
            "bad_number",
        )
        .otherwise("bad_fields")
    )
    typed_cols = [
        unquote_field(get("fields", index), _NULL_VALUES)
        .cast("bigint" if name in NUMBER_FIELDS else "string")
        .alias(name)
        for index, name in enumerate(FIELDS)
    ]
    return (
        lines_df.withColumn("status", status)
        .withColumn("fields", when(col("status") == "ok", split_fields(line)))
        .select(*lines_df.columns, "status", *typed_cols)
    )


def _append_new_lines(rows: DataFrame, folder: str, day_column: str) -> None:
    """Append rows whose (day, file name, line number) key is not yet in the table, so interrupted loads can resume."""
    spark = rows.sparkSession
    if filesystem.exists(spark, folder):
        days = collect_distinct_values(rows, day_column, MAX_DAYS)
        existing_df = (
            spark.read.schema(rows.schema)
            .parquet(folder)
            .filter(col(day_column).isin(days))
        )
        rows = rows.join(existing_df, [day_column, "file_name", "line_no"], "left_anti")
    rows.write.mode("append").partitionBy(day_column).parquet(folder)


def replica_dump_load(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Load the raw dump lines into a typed snapshot table, and return every line's status and fields.

    Writes valid records to ``<out>/block_replicas.parquet``, partitioned by day, so ``out`` works as an input root.
    Writes malformed lines to ``<out>/quarantine`` with their raw text and reject reason. Skips lines already loaded.
    """
    out = resolve_output_folder(spark, out, "replica_dump_load")
    parsed_df = checkpoint_frame(parse_dump_lines(read_dump_lines(spark, root)))
    valid_df = parsed_df.filter("status = 'ok'").selectExpr(
        "dump_date AS snapshot_date",
        *FIELDS,
        "convert_timezone('UTC', localtimestamp()) AS loaded_at",
        "file_name",
        "line_no",
    )
    rejected_df = parsed_df.filter("status IN ('bad_fields', 'bad_number')").selectExpr(
        "dump_date", "file_name", "line_no", "line", "status AS reason"
    )
    run_concurrently(
        spark,
        {
            "records": partial(
                _append_new_lines,
                valid_df,
                f"{out}/{REPLICAS.name}.parquet",
                "snapshot_date",
            ),
            "quarantine": partial(
                _append_new_lines, rejected_df, f"{out}/quarantine", "dump_date"
            ),
        },
    )
    return parsed_df.select("dump_date", "file_name", "line_no", "status", *FIELDS)


def csv_parts_merge(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Merge each day's files into one ordered CSV with a single header, and return the numbered lines.

    Writes to ``<out>/merged/dump_date=<day>``. A day too large for one task is split into part files that
    form the full CSV when concatenated in file name order; only the first contains the header.
    """
    lines_df = read_dump_lines(spark, root)
    # Header rows have a null file name, so they sort first.
    headers_df = lines_df.select("dump_date").distinct().withColumn("line", lit(HEADER))
    merged_df = headers_df.unionByName(
        lines_df.filter(col("line") != HEADER), allowMissingColumns=True
    )
    numbered_df = with_position(
        merged_df, ["file_name", "line_no"], ["dump_date"]
    ).select("dump_date", "position", "line")

    sorted_df = numbered_df.sortWithinPartitions("dump_date", "position").drop(
        "position"
    )
    create_overwrite_writer(sorted_df).partitionBy("dump_date").text(
        f"{resolve_output_folder(spark, out, 'csv_parts_merge')}/merged"
    )
    return numbered_df
