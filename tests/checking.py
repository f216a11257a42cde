"""Helpers for reading results and comparing them with DuckDB's results on the same files."""

import csv
import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from stowage.operators.joins import ROWS_PER_SALT_SETTING
from stowage.plain_sql import get_equivalent_sql

# Make small inputs execute like large ones: multiple tasks, salted keys and no automatic broadcast joins.
MANY_TASKS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    ROWS_PER_SALT_SETTING: "5",
}

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def get_sample_data_folder(name):
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect(root):
    """Open a DuckDB connection with one view per table.

    An additional ``replicas`` view enriches the snapshot rows with campaign, tier and site type.
    """
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(root).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    connection.execute(r"""CREATE VIEW replicas AS
        SELECT *, node_name AS site, dataset_name AS dataset, snapshot_date = DATE '2017-02-28' AS today,
               string_split(dataset_name, '/')[3] AS campaign, string_split(dataset_name, '/')[4] AS tier,
               NOT regexp_matches(node_name, '_(MSS|Buffer|Export)\z') AS disk
        FROM block_replicas WHERE node_name IS NOT NULL""")
    return connection


def run_sql(root, sql):
    with connect(root) as connection:
        return connection.sql(sql).fetchall()


def sort_rows(rows):
    """Return rows as sorted tuples, excluding floating-point values from the sort key."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)],
    )


def collect_sorted(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(df, query, root):
    """Assert that the DataFrame's schema and rows match the query's equivalent SQL run in DuckDB."""
    with connect(root) as connection:
        relation = connection.sql(get_equivalent_sql(query))
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types))
        expected = sort_rows(relation.fetchall())
    actual = collect_sorted(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def read_csv_parts(folder):
    """Read a folder of CSV part files without Spark and return their common header and all records."""
    headers, records = set(), []
    for part in sorted(Path(folder).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *part_records = csv.reader(csv_file)
        headers.add(tuple(header))
        records += part_records
    (header,) = headers
    return list(header), records


def count_parquet_rows(folder):
    """Count the rows in all Parquet part files under a folder, recursively."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )
