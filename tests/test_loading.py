"""Test ingestion of catalog exports and snapshot dumps. The malformed lines are synthetic test data."""

from datetime import date

import pytest

from stowage.jobs import replicas
from stowage.jobs.catalog_load import load_catalog_exports
from stowage.jobs.ingest import snapshot_ingest_run
from stowage.plans.catalog.selection import dataset_parts
from stowage.plans.replicas.usage import dataset_disk_sizes
from stowage.sources.schemas import ACCESS_TYPES
from stowage.sources.tables import read_table
from tests.checking import read_csv_parts, collect_sorted
from tests.tables import DAY, dataset, dump_line, replica, write_tables

NEXT_DAY = date(2017, 3, 1)
TYPE_HEADER = ",".join(ACCESS_TYPES.stored_names)


def test_catalog_load_preserves_text_and_quarantines_malformed_lines(spark, tmp_path):
    valid = [
        "1,GLOBAL,",
        '2,GLOBAL,""',
        '3,GLOBAL,"a,""b"""',
        '"-4",PHYS01, \\é\U0001d518 ',
    ]
    valid.append(f"{2**63 - 1},GLOBAL,null")
    malformed = [
        '5,GLOBAL,"open',
        "6,PHYS01",
        f"{2**63},GLOBAL,x",
        "1.0,GLOBAL,x",
        " 7,GLOBAL,x",
        "junk",
    ]
    (tmp_path / "access_types.csv").write_text(
        "\n".join([TYPE_HEADER, *malformed, TYPE_HEADER, *valid]), encoding="utf-8"
    )
    out = str(tmp_path / "out")

    assert collect_sorted(
        load_catalog_exports(spark, str(tmp_path), out).drop("table_name")
    ) == [
        ("GLOBAL", "bad_fields", 1, 0, 0, 0),
        ("GLOBAL", "bad_number", 3, 0, 0, 0),
        ("GLOBAL", "ok", 4, 0, 3, 9),
        ("PHYS01", "bad_fields", 1, 0, 0, 0),
        ("PHYS01", "ok", 1, 0, 1, 5),
        (None, "bad_fields", 1, 0, 0, 0),
    ]
    loaded = collect_sorted(
        read_table(spark, out, ACCESS_TYPES), "access_type_id", "access_type"
    )
    assert loaded == [
        (-4, " \\é\U0001d518 "),
        (1, None),
        (2, ""),
        (3, 'a,"b"'),
        (2**63 - 1, "null"),
    ]
    quarantine = collect_sorted(
        spark.read.parquet(f"{out}/quarantine/access_types"), "line", "file"
    )
    assert quarantine == [
        (line, f"file:{tmp_path}/access_types.csv") for line in sorted(malformed)
    ]


def test_large_export_loads_in_parallel_and_rerun_overwrites_output(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    export = tmp_path / "access_types.csv"
    out = tmp_path / "out"
    export.write_text(
        "\n".join([TYPE_HEADER, "broken", *(f"{i},GLOBAL,VALID" for i in range(500))])
    )
    load_catalog_exports(spark, str(tmp_path), str(out))
    assert len(list(out.glob("access_types.parquet/inst=GLOBAL/part-*"))) > 3

    export.write_text("1,PHYS02,VALID")
    totals_df = load_catalog_exports(spark, str(tmp_path), str(out))
    assert collect_sorted(totals_df) == [("access_types", "PHYS02", "ok", 1, 0, 1, 5)]


@pytest.fixture
def nightly_root(tmp_path):
    late_rows = [
        dump_line(1, "T2_A,/p/c/RAW,late,2,,"),
        dump_line(2, "T1_MSS,/p/c/RAW,b,4,,"),
        dump_line(3, "broken"),
    ]
    new_row = dump_line(1, "T2_B,/p/c/RAW,b,8,0,1", day=NEXT_DAY)
    return write_tables(
        tmp_path / "in",
        replica(),
        replica(day=date(2017, 2, 1)),
        dataset(1),
        *late_rows,
        new_row,
    )


def test_ingest_extends_history_and_rewrites_only_changed_partitions(
    spark, nightly_root, tmp_path
):
    out = tmp_path / "out"
    expected = [(DAY, "T2_A", 1, 1, 1, 3), (NEXT_DAY, "T2_B", 0, 0, 1, 8)]
    assert (
        collect_sorted(snapshot_ingest_run(spark, nightly_root, str(out))) == expected
    )
    assert collect_sorted(dataset_disk_sizes(spark, str(out))) == [("/p/c/RAW", 7, 3)]
    assert collect_sorted(dataset_disk_sizes(spark, nightly_root)) == [
        ("/p/c/RAW", 1, 1)
    ]
    assert dataset_parts(spark, str(out)).count() == 1
    assert read_csv_parts(out / "replicas/2017/03/01")[1] == [
        ["20170301", "T2_B", "/p/c/RAW", "8", "19700101", "1"]
    ]
    assert not (out / "replicas/2017/02/01").exists()

    files_before = sorted((out / "replicas/2017/03/01").iterdir())
    write_tables(nightly_root, dump_line(1, "T2_A,/p/c/RAW,later,16,5,", "part-00001"))
    assert collect_sorted(snapshot_ingest_run(spark, nightly_root, str(out))) == [
        (DAY, "T2_A", 1, 1, 2, 19),
        expected[1],
    ]
    assert sorted((out / "replicas/2017/03/01").iterdir()) == files_before


def test_failed_ingest_completes_on_rerun(spark, nightly_root, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(replicas, "write_csv", None)
        snapshot_ingest_run(spark, nightly_root, out)
    assert collect_sorted(snapshot_ingest_run(spark, nightly_root, out), "size") == [
        (3,),
        (8,),
    ]


def test_ingest_rejects_input_path_as_output(spark, nightly_root):
    with pytest.raises(ValueError, match="cannot extend itself"):
        snapshot_ingest_run(spark, nightly_root, f"{nightly_root}/")
