"""Test sources, sinks, Spark sessions and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from stowage.operators.bounded import create_local_dataframe
from stowage.session import derive_session
from stowage.sinks.csv import through_csv
from stowage.sinks.versions import LayeredTable, VersionedTable
from stowage.sources.dumps import read_dump_lines
from stowage.sources.schemas import ACCESS_TYPES, REPLICAS, TABLES
from stowage.sources.tables import read_snapshot, read_table, register_views
from stowage.workspace import resolve_output_folder, get_shared_folder
from tests.checking import read_csv_parts, collect_sorted, count_parquet_rows
from tests.tables import DAY, replica, write_tables

TEXTS = [
    *("a", " a ", "", None, "null", "text", "#c", "\t", "é\U0001d518"),
    *('a,"b"', '"', "x\ny", "x\r\ny", "\r", "\\", 'a\\"'),
]


def test_csv_round_trips_any_text_and_is_readable_by_other_tools(spark, tmp_path):
    rows = [(text, number, text) for number, text in enumerate(TEXTS)]
    df = create_local_dataframe(
        spark, rows, "text string, number bigint, again string"
    ).repartition(3)
    assert (
        sorted(through_csv(df, str(tmp_path)).collect(), key=lambda row: row[1]) == rows
    )
    header, records = read_csv_parts(tmp_path)
    assert header == df.columns
    assert sorted(records) == sorted(
        [text or "", str(number), text or ""] for text, number, _ in rows
    )


def test_csv_preserves_column_names_differing_only_in_case(spark, tmp_path):
    df = spark.range(1).selectExpr("1 AS site", "2 AS Site")
    assert collect_sorted(through_csv(df, str(tmp_path))) == [(1, 2)]
    assert read_csv_parts(tmp_path)[0] == ["site", "Site"]


def test_read_snapshot_prunes_other_partitions(spark, tmp_path):
    replicas = spark.read.parquet(
        f"{write_tables(tmp_path / 'flat', replica())}/{REPLICAS.name}.parquet"
    )
    table_path = tmp_path / f"{REPLICAS.name}.parquet"
    replicas.write.partitionBy("snapshot_date").parquet(str(table_path))
    # Add an invalid Parquet file to another day's partition, so the query fails if it is scanned.
    (table_path / "snapshot_date=2017-03-01").mkdir()
    (table_path / "snapshot_date=2017-03-01" / "part-0.parquet").write_text(
        "not parquet"
    )
    assert collect_sorted(
        read_snapshot(spark, str(tmp_path), "20170228"), "snapshot_date", "site"
    ) == [(DAY, "T2_A")]


def test_raw_dump_line_numbers_are_contiguous_across_splits(
    spark, tmp_path, configure, many_tasks
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "part 1+é": [f"line {number}" * (number % 3) for number in range(120)],
        "part-2": ["only"],
    }
    (tmp_path / "replica_dumps/2017-02-28").mkdir(parents=True)
    for name, lines in files.items():
        (tmp_path / "replica_dumps/2017-02-28" / name).write_text(
            "\n".join(lines) + "\n"
        )
    expected = [
        (name, DAY, number, line)
        for name in files
        for number, line in enumerate(files[name], start=1)
    ]
    assert collect_sorted(read_dump_lines(spark, str(tmp_path))) == expected


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="block_replicas"):
        read_table(spark, str(tmp_path), REPLICAS)


def test_tables_can_be_queried_in_sql(spark, tmp_path):
    assert register_views(spark, write_tables(tmp_path, replica(size=5))) == [
        table.name for table in TABLES
    ]
    assert collect_sorted(
        spark.sql("SELECT node_name, block_bytes FROM block_replicas")
    ) == [("T2_A", 5)]


def test_default_outputs_are_unique_subfolders_of_shared_folder(spark):
    first, second = (Path(resolve_output_folder(spark, None, "job")) for _ in range(2))
    assert first != second and first.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_derived_session_inherits_config_and_isolates_overrides(spark, configure):
    configure({"spark.sql.ansi.enabled": "false", "spark.stowage.example": "inherited"})
    SparkSession.builder.config("spark.executor.memory", "2g").getOrCreate()
    derived = derive_session(spark, {"spark.sql.ansi.enabled": "true"})
    assert derived.conf.get("spark.stowage.example") == "inherited"
    assert [
        session.conf.get("spark.sql.ansi.enabled") for session in (spark, derived)
    ] == ["false", "true"]


def test_cluster_without_shared_folder_raises_error():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_layers_merge_idempotently_and_compact_without_rewriting_large_base(
    spark, tmp_path
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = LayeredTable(
        spark, str(tmp_path), "id bigint, n bigint", sum_by_id, part=col("id") % 2
    )
    assert collect_sorted(table.read()) == []
    table.merge(0, spark.range(20_000).withColumn("n", lit(1)))
    for version in (1, 1, 2, 3, 4, 5):
        table.merge(version, spark.range(3, 4).withColumn("n", lit(10**version)))
    assert collect_sorted(table.read().filter("id IN (2, 3)")) == [(2, 1), (3, 111_111)]
    assert table.read([1]).count() == 10_000 and count_parquet_rows(tmp_path) == 20_005
    compacted = {Path(folder).parent.parent.name for folder in table.superseded()}
    assert {"version=1", "version=2"} <= compacted and not compacted & {
        "version=0",
        "version=5",
    }


def test_large_csv_file_is_read_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [
        ",".join(ACCESS_TYPES.stored_names),
        *(f'{number},GLOBAL,"a,""b"""' for number in range(500)),
    ]
    (tmp_path / "access_types.csv").write_text("\n".join(lines))
    df = read_table(spark, str(tmp_path), ACCESS_TYPES)
    assert len(set(collect_sorted(df, spark_partition_id()))) > 3
    assert collect_sorted(df) == [(number, "GLOBAL", 'a,"b"') for number in range(500)]


def test_failed_or_partially_committed_version_is_ignored_and_can_be_retried(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(0, spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            1, spark.range(8).selectExpr("if(id = 7, raise_error('stopped'), id) AS id")
        )
    assert collect_sorted(table.read()) == [(0,)]

    table.replace(1, spark.range(5, 6))
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert collect_sorted(table.read()) == [(0,)]
    table.replace(1, spark.range(6, 7))
    assert collect_sorted(table.read()) == [(6,)]


def test_table_can_be_replaced_with_empty_dataframe(spark, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(0, spark.range(3))
    table.replace(1, spark.range(0))
    assert table.versions() == [0, 1] and collect_sorted(table.read()) == []
    assert table.superseded() == [f"{tmp_path}/version=0"]
