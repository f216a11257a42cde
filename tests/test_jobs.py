"""Test job outputs, reruns, failure recovery and argument validation."""

import inspect
import logging
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from stowage.commands import COMMANDS
from stowage.jobs import campaigns, replicas
from stowage.jobs.catalog import dataset_file_totals, instance_union_counts
from stowage.jobs.dumps import HEADER, csv_parts_merge, replica_dump_load
from stowage.jobs.state import merge_load, replica_state_upsert, open_state_table
from stowage.plans.replicas.usage import dataset_disk_sizes
from stowage.sources.schemas import FILES, REPLICAS
from stowage.sources.tables import read_snapshot, read_table
from tests.checking import (
    assert_matches_sql,
    read_csv_parts,
    get_executed_plan,
    collect_sorted,
)
from tests.tables import (
    DAY,
    access_type,
    block,
    dataset,
    dump_line,
    file,
    replica,
    write_tables,
)

NEXT_DAY = date(2017, 3, 1)


def fail(*_, **__):
    raise OSError("stopped on purpose")


@pytest.fixture
def small_root(tmp_path):
    rows = [replica("T1_A.b", size=3, day=day) for day in (DAY, NEXT_DAY)] + [
        replica("T2_B ", "/p/other/RAW")
    ]
    catalog = [
        access_type(),
        dataset(1),
        block(1, declared_files=1),
        file(1, size=2, block_id=1),
    ]
    return write_tables(tmp_path / "in", *rows, *catalog)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def replica_scans(monkeypatch, configure):
    """Return a function that counts scans of a root's replica table across the test's collects and writes."""
    plans = []

    def record_plan(action):
        def wrapper(df):
            plans.append(get_executed_plan(df))
            return action(df)

        return wrapper

    configure({"spark.sql.maxMetadataStringLength": "10000"})
    monkeypatch.setattr(DataFrame, "collect", record_plan(DataFrame.collect))
    monkeypatch.setattr(DataFrame, "write", property(record_plan(DataFrame.write.fget)))
    return lambda root: "".join(plans).count(f"{root}/{REPLICAS.name}.")


@pytest.mark.parametrize(
    ("option", "value"),
    [("day", "2017-02-28"), ("instance", "x"), ("instances", "global,x")],
)
def test_commands_reject_invalid_arguments_before_writing(
    spark, small_root, out, option, value
):
    for command in COMMANDS.values():
        parameters = inspect.signature(command).parameters
        if option in parameters:
            with pytest.raises(ValueError):
                command(
                    spark,
                    small_root,
                    **{option: value},
                    **({"out": str(out)} if "out" in parameters else {}),
                )
    assert not out.exists()


@pytest.mark.parametrize(
    "job", [replicas.replica_daily, dataset_file_totals, campaigns.campaign_tier_top]
)
def test_no_spark_jobs_run_without_output_path(spark, small_root, job):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job.__name__)
    job(spark, small_root)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(job.__name__)


def test_daily_job_overwrites_only_its_date_partition(spark, small_root, out):
    replicas.replica_daily(spark, small_root, str(out))
    replicas.replica_daily(spark, small_root, str(out), "20170301")
    write_tables(
        small_root,
        *(replica("T1_A.b", created=second, groupid=4) for second in (1, 2)),
        replica("T1_A_MSS"),
    )
    replicas.replica_daily(spark, small_root, str(out))

    header, records = read_csv_parts(out / "2017/02/28")
    assert header == ["date", "site", "dataset", "size", "replica_date", "groupid"]
    assert sorted(records) == [
        *[["20170228", "T1_A.b", "/p/c/RAW", "1", "19700101", "4"]] * 2,
        ["20170228", "T1_A.b", "/p/c/RAW", "3", "", ""],
        ["20170228", "T2_B ", "/p/other/RAW", "1", "", ""],
    ]
    assert len(read_csv_parts(out / "2017/03/01")[1]) == 1


def test_resumed_backfill_skips_completed_days_and_reprocesses_the_rest(
    spark, small_root, out, monkeypatch
):
    daily_job = replicas.replica_daily
    with monkeypatch.context() as patch, pytest.raises(
        ExceptionGroup, match="20170301"
    ):
        patch.setattr(
            replicas,
            "replica_daily",
            lambda *args: fail() if args[-1] == "20170301" else daily_job(*args),
        )
        replicas.replica_daily_backfill(spark, small_root, str(out))
    committed_files = sorted((out / "2017/02/28").iterdir())
    # Simulate a stale part file left by a write that failed during commit.
    (out / "2017/03/01").mkdir(parents=True)
    (out / "2017/03/01/part-0.csv").write_text(
        "date,site,dataset,size,replica_date,groupid\n20170301,stale,,9,,\n"
    )

    resumed_df = replicas.replica_daily_backfill(spark, small_root, str(out))
    assert collect_sorted(resumed_df) == [("20170228", 2, 2, 4), ("20170301", 1, 1, 3)]
    write_tables(small_root, replica(size=10, day=NEXT_DAY))
    rerun_df = replicas.replica_daily_backfill(spark, small_root, str(out))
    assert collect_sorted(rerun_df) == [("20170228", 2, 2, 4), ("20170301", 2, 2, 13)]
    assert sorted((out / "2017/02/28").iterdir()) == committed_files
    replicas.replica_daily_backfill(spark, small_root, str(out), redo="20170228")
    assert sorted((out / "2017/02/28").iterdir()) != committed_files


def test_snapshot_round_trips_through_csv(spark, awkward_root, out):
    replicas.csv_roundtrip_totals(spark, awkward_root, str(out))
    assert collect_sorted(read_table(spark, str(out), REPLICAS)) == collect_sorted(
        read_snapshot(spark, awkward_root, "20170228")
    )


def test_rerun_overwrites_dataset_totals(spark, small_root, out):
    dataset_file_totals(spark, small_root, str(out))
    assert read_csv_parts(out / "datasets") == (
        ["dataset", "nfiles", "nevents", "size"],
        [["/p/c/RAW", "1", "", "2"]],
    )
    dataset_file_totals(spark, small_root, str(out), "phys01")
    assert read_csv_parts(out / "datasets")[1] == []


def test_union_preserves_all_rows_of_selected_instances(spark, tmp_path, out):
    root = write_tables(
        tmp_path / "in",
        file(1),
        file(1),
        file(2),
        file(1, inst="PHYS01"),
        file(2, inst="PHYS02"),
    )
    counts_df = instance_union_counts(spark, root, str(out), "global,phys01")
    assert collect_sorted(counts_df) == [
        ("catalog_files", "GLOBAL", 3, 2, 1),
        ("catalog_files", "PHYS01", 1, 1, 1),
    ]
    expected_df = read_table(spark, root, FILES).filter("inst != 'PHYS02'")
    assert collect_sorted(
        read_table(spark, str(out / "catalog"), FILES)
    ) == collect_sorted(expected_df)


def test_ranking_output_has_one_column_per_site(spark, small_root, out, caplog):
    with caplog.at_level(logging.INFO, "stowage"):
        campaigns.campaigns_by_replica_size(spark, small_root, str(out))
    assert "1 campaigns have both" in caplog.text
    assert read_csv_parts(out / "by_replica") == (
        [*campaigns.RANKING_COLUMNS, "T1_A.b", "T2_B "],
        [["c", "3", "2", "1", "3", "T1_A.b", "0", "T2_B ", "1", "3", "0"]],
    )


def test_matrix_header_preserves_exact_site_names(spark, awkward_root, out):
    matrix = collect_sorted(
        campaigns.campaign_site_matrix(spark, awkward_root, str(out))
    )
    header, records = read_csv_parts(out / "campaign_site_matrix")
    sites = {
        site
        for (site,) in collect_sorted(
            COMMANDS["campaign_site_sizes"](spark, awkward_root), "site"
        )
    }
    assert header == ["campaign", *sorted(sites)]
    assert sorted(records) == [
        [campaign, *map(str, sizes)] for campaign, sizes, _ in matrix
    ]


def test_campaign_jobs_rerun_leaves_no_stale_rows(spark, small_root, out):
    campaigns.campaign_jobs_run(spark, small_root, str(out))
    summary_df = campaigns.campaign_jobs_run(spark, small_root, str(out), "20170301")
    expected = [
        ("by_catalog", 1, 2),
        ("by_replica", 1, 3),
        ("campaign_tier", 1, 5),
        ("site_campaign_count", 1, 1),
    ]
    assert collect_sorted(summary_df) == expected
    assert read_csv_parts(out / "site_campaign_count") == (
        ["site", "campaign_count", "position"],
        [["T1_A.b", "1", "1"]],
    )
    assert read_csv_parts(out / "by_catalog")[1] == [
        ["c", "3", "2", "1", "3", "T1_A.b", "", "", "1", "3"]
    ]


@pytest.mark.parametrize(
    ("broken", "written"),
    [
        ("CampaignTables", ["campaign_tier"]),
        ("campaign_tier_top", ["by_catalog", "by_replica", "site_campaign_count"]),
    ],
)
def test_one_failing_campaign_job_does_not_stop_the_other(
    spark, small_root, out, monkeypatch, broken, written
):
    monkeypatch.setattr(campaigns, broken, fail)
    with pytest.raises(ExceptionGroup):
        campaigns.campaign_jobs_run(spark, small_root, str(out))
    assert sorted(marker.parent.name for marker in out.glob("*/_SUCCESS")) == written


def test_dump_load_rerun_appends_only_new_files(spark, tmp_path, out):
    # Synthetic dump lines; the third has an unterminated quote.
    lines = [
        HEADER,
        "T2_A,/p/c/RAW,b,5,,null",
        'T2_A,"/p/c/RAW,b,5,1,1',
        "",
        "T2_A,/p/c/RAW,b,5,,null",
        "a,b,c,x,1,1",
    ]
    root = write_tables(
        tmp_path / "in",
        *(dump_line(line_no, line) for line_no, line in enumerate(lines, start=1)),
    )
    replica_dump_load(spark, root, str(out))
    write_tables(
        root,
        dump_line(1, "T1_B_MSS,/p/c/RAW,b,7,1,1", "part-00001"),
        dump_line(1, ",,,,,", day=NEXT_DAY),
    )
    replica_dump_load(spark, root, str(out))
    replica_dump_load(spark, root, str(out))

    assert collect_sorted(dataset_disk_sizes(spark, str(out))) == [("/p/c/RAW", 17, 10)]
    partitions = sorted(
        path.name for path in (out / "block_replicas.parquet").glob("snapshot_date=*")
    )
    assert partitions == ["snapshot_date=2017-02-28", "snapshot_date=2017-03-01"]
    assert collect_sorted(
        spark.read.parquet(str(out / "quarantine")),
        "file_name",
        "line_no",
        "line",
        "reason",
    ) == [
        ("part-00000", 3, lines[2], "bad_fields"),
        ("part-00000", 6, lines[5], "bad_number"),
    ]


def test_merged_csv_parts_preserve_line_order(
    spark, awkward_root, sample_root, out, many_tasks
):
    csv_parts_merge(spark, sample_root, str(out))
    rows = collect_sorted(csv_parts_merge(spark, awkward_root, str(out)))
    parts = sorted((out / "merged").glob("dump_date=*/part-*"))
    assert len(parts) > len({day for day, *_ in rows})
    assert "".join(part.read_text(encoding="utf-8") for part in parts) == "".join(
        f"{line}\n" for *_, line in rows
    )


def test_late_arriving_row_only_updates_first_seen_date(spark, tmp_path, out):
    root = write_tables(
        tmp_path / "in", replica(size=None, day=NEXT_DAY), replica(block="gone")
    )
    replica_state_upsert(spark, root, str(out))
    write_tables(
        root,
        replica(
            size=9,
            groupid=1,
            day=DAY - timedelta(days=1),
            loaded_at=datetime(2017, 3, 9),
        ),
    )
    assert collect_sorted(
        replica_state_upsert(spark, root, str(out), loaded_from="20170309")
    ) == [
        ("T2_A", "b", "/p/c/RAW", None, None, DAY - timedelta(days=1), NEXT_DAY, True),
        ("T2_A", "gone", "/p/c/RAW", 1, None, DAY, DAY, False),
    ]


def test_upsert_is_idempotent_and_order_independent(spark, awkward_root, out):
    replicas_df = read_table(spark, awkward_root, REPLICAS)
    merge_load(
        open_state_table(spark, str(out)),
        replicas_df.filter("snapshot_date >= '2017-02-27' OR size = 5"),
    )
    state_df = replica_state_upsert(spark, awkward_root, str(out), days_per_load=11)
    assert_matches_sql(state_df, replica_state_upsert, awkward_root)


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_present_flag_reflects_latest_snapshot_regardless_of_load_order(
    spark, tmp_path, out, order
):
    write_tables(tmp_path / "a", replica(block="current"))
    write_tables(tmp_path / "b", replica(block="old", day=DAY - timedelta(days=3)))
    for input_dir in order:
        state_df = replica_state_upsert(spark, str(tmp_path / input_dir), str(out))
    assert collect_sorted(state_df, "block_name", "present") == [
        ("current", True),
        ("old", False),
    ]
    state_df = replica_state_upsert(
        spark, write_tables(tmp_path / "c", replica(None, day=NEXT_DAY)), str(out)
    )
    assert collect_sorted(state_df, "block_name", "present") == [
        ("current", False),
        ("old", False),
    ]


def test_small_load_upsert_avoids_extra_scans(spark, small_root, out, replica_scans):
    state_df = replica_state_upsert(spark, small_root, str(out), days_per_load=1)
    assert collect_sorted(state_df, "site", "present") == [
        ("T1_A.b", True),
        ("T2_B ", False),
    ]
    # One scan to list the load dates, plus one to write each of the two loads.
    assert replica_scans(small_root) == 3


@pytest.mark.parametrize("days_per_load", [1, 3])
def test_null_key_rows_advance_latest_snapshot_date_but_late_rows_do_not(
    result, days_per_load
):
    first, last = DAY - timedelta(days=1), NEXT_DAY
    rows = [replica(dataset=None, size=None)] * 2 + [replica("", block="", day=first)]
    rows += [
        replica(None, day=last),
        replica(block=None, day=last),
        replica(day=first, loaded_at=datetime(2017, 3, 9)),
    ]
    assert result("replica_state_upsert", rows, days_per_load=days_per_load) == [
        ("", "", "/p/c/RAW", 1, None, first, first, False),
        ("T2_A", "b", None, None, None, first, DAY, False),
    ]


@pytest.fixture
def selectable_root(tmp_path):
    """Dataset 1 passes all six filters, datasets 2-7 each fail one, and one more is missing from the catalog."""
    matching_attrs = {"era": "E", "release": "R_1", "created": 86_400}
    names = {1: "/in/c1/RAW", 2: "/in/c2/USER", 3: "/out/c3/RAW", 4: "/in_test/c4/RAW"}
    rows = [
        dataset(dataset_id, name, **matching_attrs)
        for dataset_id, name in names.items()
    ]
    for dataset_id, override in enumerate(
        [{"era": None}, {"release": "RX1"}, {"created": 86_399}], start=5
    ):
        names[dataset_id] = f"/in/c{dataset_id}/RAW"
        rows.append(dataset(dataset_id, names[dataset_id], **matching_attrs | override))
    for n, name in names.items():
        rows += [
            block(n, n),
            file(n, n, size=n, block_id=n),
            replica(dataset=name, size=10 * n),
        ]
    return write_tables(
        tmp_path / "in", access_type(), replica("T2_B", "/in/c1/OTHER", size=500), *rows
    )


def test_selected_jobs_process_only_matching_datasets(spark, selectable_root, out):
    filters = {
        "tiers": "RAW,X",
        "patterns": "^/in",
        "antipatterns": "_test",
        "era": "E",
        "release": "R_",
    }
    result_df = campaigns.selected_jobs_run(
        spark, selectable_root, str(out), created_from="19700102", **filters
    )
    expected = [
        ("campaign", "c1", 1, 10),
        ("campaign_tier", "c1/RAW", 1, 10),
        ("dataset", "/in/c1/RAW", 1, None),
    ]
    assert collect_sorted(result_df) == expected
    assert read_csv_parts(out / "site_campaign_count")[1] == [["T2_A", "1", "1"]]
    assert len(list(out.glob("*/_SUCCESS"))) == 5

    unfiltered = collect_sorted(
        campaigns.selected_jobs_run(
            spark, selectable_root, str(out), tiers="", era=None
        )
    )
    assert len(unfiltered) == 21 and ("campaign", "c1", 1, 510) in unfiltered


@pytest.mark.parametrize(
    "name", ["dataset_file_totals", "campaigns_by_catalog_size", "campaign_tier_top"]
)
def test_job_accepts_single_filter_and_rejects_invalid_date(
    spark, selectable_root, out, name
):
    with pytest.raises(ValueError):
        COMMANDS[name](spark, selectable_root, str(out), created_from="1970-01-02")
    assert not out.exists()
    assert COMMANDS[name](spark, selectable_root, str(out), release="R_").count() == 6
