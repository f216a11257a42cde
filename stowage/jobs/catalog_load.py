"""Load catalog CSV exports. Large files are split across tasks, and malformed lines are quarantined."""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from stowage import filesystem
from stowage.arguments import INSTANCES, parse_instance
from stowage.functions.csv_lines import (
    CSV_FIELD_PATTERN,
    matches_field_patterns,
    unquote_field,
    split_fields,
)
from stowage.functions.numbers import total
from stowage.jobs.together import run_concurrently
from stowage.sinks.folders import create_overwrite_writer
from stowage.sources.schemas import ACCESS_TYPES, BLOCKS, DATASETS, FILES, Table
from stowage.sources.tables import read_table
from stowage.workspace import resolve_output_folder, checkpoint_frame

# The name column and byte size expression used for each table's control totals.
CONTROL_TOTAL_COLUMNS = {
    DATASETS: ("dataset", "0"),
    BLOCKS: ("block_name", "declared_bytes"),
    FILES: ("file_name", "size"),
    ACCESS_TYPES: ("access_type", "0"),
}


def _infer_malformed_line_instance() -> Column:
    """Infer the catalog instance from the source file path, falling back to a matching field in the line."""
    instance_pattern = "|".join(map(parse_instance, INSTANCES))
    patterns = [
        ("file", r".*/inst=([^/]+)/"),
        ("file", rf".*/({instance_pattern})[/.]"),
        ("line", rf'(?:^|,)"?({instance_pattern})"?(?:,|$)'),
    ]
    return coalesce(
        *(
            nullif(regexp_extract(column, pattern, 1), lit(""))
            for column, pattern in patterns
        )
    )


def parse_export(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse each non-header row of ``file`` and ``line`` into a typed ``record`` if valid, or a ``reject`` if not.

    Empty fields become null and quoted empty fields become empty strings. The reject reason is ``bad_fields`` for a
    wrong field count or malformed quoting, and ``bad_number`` for a non-null numeric field that is not a valid bigint.
    """
    line = col("line")
    field_values = {
        field: unquote_field(get("fields", index))
        for index, field in enumerate(table.fields)
    }
    numeric_values = (
        value for field, value in field_values.items() if field.type == "bigint"
    )
    numeric_checks = (
        value.isNull()
        | value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull()
        for value in numeric_values
    )
    reason = when(col("fields").isNull(), "bad_fields").when(
        ~reduce(operator.and_, numeric_checks), "bad_number"
    )

    record = struct(
        *(
            value.try_cast(field.type).alias(field.stored_name)
            for field, value in field_values.items()
        )
    )
    lineage_cols = lit(table.name).alias(
        "table_name"
    ), _infer_malformed_line_instance().alias("inst")
    return (
        lines_df.filter(line != ",".join(table.stored_names))
        .withColumn(
            "fields",
            when(
                matches_field_patterns(line, [CSV_FIELD_PATTERN] * len(field_values)),
                split_fields(line),
            ),
        )
        .withColumn("reason", reason)
        .select(
            when(col("reason").isNull(), record).alias("record"),
            when(
                col("reason").isNotNull(),
                struct(*lineage_cols, "file", "line", "reason"),
            ).alias("reject"),
        )
    )


def _load_table(spark: SparkSession, root: str, out: str, table: Table) -> DataFrame:
    raw_df = spark.read.text(f"{root}/{table.name}.csv", recursiveFileLookup=True)
    parsed_df = checkpoint_frame(
        parse_export(
            raw_df.selectExpr("_metadata.file_path AS file", "value AS line"), table
        )
    )
    valid_df, rejected_df = (
        parsed_df.filter(col(column).isNotNull()).select(f"{column}.*")
        for column in ("record", "reject")
    )
    quarantine_dir = f"{out}/quarantine/{table.name}"
    create_overwrite_writer(valid_df).partitionBy("inst").parquet(
        f"{out}/{table.name}.parquet"
    )
    create_overwrite_writer(rejected_df).parquet(quarantine_dir)

    name_col, size_expr = CONTROL_TOTAL_COLUMNS[table]
    loaded_df = read_table(spark, out, table).selectExpr(
        "inst", "'ok' AS status", f"{name_col} AS name", f"{size_expr} AS size"
    )
    quarantined_df = (
        spark.read.schema(rejected_df.schema)
        .parquet(quarantine_dir)
        .selectExpr("inst", "reason AS status")
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True).withColumn(
        "table_name", lit(table.name)
    )


def load_catalog_exports(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Load the CSV exports at ``<root>/<table>.csv`` into typed catalog tables and return control totals.

    An export is a single file or a directory read recursively, with all columns and one record per line. Tables are
    written to ``out``, which can be used as an input root, and malformed lines to ``<out>/quarantine/<table>``.
    A rerun overwrites both; tables with no export are left unchanged.
    """
    exported_tables = [
        table
        for table in CONTROL_TOTAL_COLUMNS
        if filesystem.exists(spark, f"{root}/{table.name}.csv")
    ]
    if not exported_tables:
        raise FileNotFoundError(f"{root} holds no CSV export of a catalog table")
    out = resolve_output_folder(spark, out, "catalog_load")
    results = run_concurrently(
        spark,
        {
            table.name: partial(_load_table, spark, root, out, table)
            for table in exported_tables
        },
    )
    return (
        reduce(DataFrame.unionByName, results.values())
        .groupBy("table_name", "inst", "status")
        .agg(
            count("*").alias("row_count"),
            total("size").alias("bytes"),
            count("name").alias("names"),
            total(length("name")).alias("name_chars"),
        )
    )
