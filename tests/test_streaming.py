"""Tests that streaming queries match batch results regardless of micro-batch boundaries and restarts."""

import os
from datetime import datetime, timedelta
from functools import partial

import pytest

from stowage.commands import COMMANDS
from stowage.sinks.versions import VersionedTable
from stowage.streaming.catalog import (
    stream_block_completion,
    stream_production_bursts,
    stream_valid_campaign_sizes,
)
from stowage.streaming.replicas import (
    get_clean_replica_table,
    stream_replica_dedup,
    stream_site_daily_totals,
    stream_site_drop_alerts,
)
from stowage.streaming.runner import LARGE_STATE_DEFAULTS
from tests.checking import collect_sorted, count_parquet_rows
from tests.tables import DAY, access_type, block, dataset, file, replica, write_tables

STATIC_TABLES = ("catalog_datasets", "access_types", "storage_streams")


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that appends input rows, runs a streaming query and returns its result."""

    def append_and_run(query, *rows):
        return query(spark, write_tables(tmp_path / "in", *rows), str(tmp_path / "out"))

    return append_and_run


@pytest.mark.parametrize(
    "name",
    [
        "stream_block_completion",
        "stream_production_bursts",
        "stream_replica_dedup",
        "stream_valid_campaign_sizes",
        "replica_state_upsert",
    ],
)
def test_output_tables_are_written_incrementally(spark, feed, tmp_path, name):
    rows = [replica(block=f"b{n}") for n in range(2000)] + [
        block(n, declared_files=2) for n in range(2000)
    ]
    feed(
        COMMANDS[name], *rows, *(file(n, n, block_id=n, created=n) for n in range(2000))
    )
    initial_count = count_parquet_rows(tmp_path / "out")

    late_rows = replica(block="b7", loaded_at=datetime(2017, 3, 9)), file(
        2000, 7, block_id=7, created=8
    )
    options = {} if name.startswith("stream_") else {"loaded_from": "20170309"}
    feed(partial(COMMANDS[name], **options), *late_rows)
    assert (
        initial_count >= 2000
        and 1 <= count_parquet_rows(tmp_path / "out") - initial_count <= 2
    )


def test_micro_batch_prunes_registration_partitions_by_block_range(feed, tmp_path):
    high_block_id = 5_000_000
    feed(
        stream_block_completion,
        block(1, declared_files=1),
        block(high_block_id, declared_files=1),
    )
    # Corrupt the other block range's partition so the micro-batch fails if it reads it.
    for part_file in (tmp_path / "out/block_registrations").glob(
        "version=0/part=0/*/part-*"
    ):
        part_file.write_text("not parquet")
    states_df = feed(
        stream_block_completion, file(1, block_id=high_block_id, created=5)
    )
    assert collect_sorted(states_df, "block_id", "state") == [
        (1, "open"),
        (high_block_id, "complete"),
    ]


def test_earlier_files_are_included_when_dataset_becomes_valid(feed):
    assert (
        collect_sorted(feed(stream_valid_campaign_sizes, dataset(1), file(1, size=4)))
        == []
    )
    assert collect_sorted(feed(stream_valid_campaign_sizes, access_type())) == [
        ("c", "RAW", 1, 0, 4)
    ]


def test_backlog_is_processed_in_micro_batches_including_files_with_old_mtime(
    spark, feed, tmp_path
):
    feed(stream_site_daily_totals, replica(size=1))
    for size in (2, 4):
        root = write_tables(tmp_path / "in", replica(size=size))
    os.utime(max((tmp_path / "in/block_replicas.parquet").iterdir()), (10**9, 10**9))
    totals_df = stream_site_daily_totals(
        spark, root, str(tmp_path / "out"), files_per_batch=1
    )
    assert collect_sorted(totals_df, "row_count", "size") == [(3, 7)]
    assert len(list((tmp_path / "out/site_daily_totals").glob("version=*"))) == 3


def test_resume_fails_when_checkpoint_is_missing(spark, feed, tmp_path):
    VersionedTable(spark, str(tmp_path / "out/site_daily_totals"), "id bigint").replace(
        0, spark.range(1)
    )
    with pytest.raises(ValueError, match="lost its checkpoint"):
        feed(stream_site_daily_totals, replica())


def test_late_rows_retract_all_remaining_alerts(feed):
    previous_day = DAY - timedelta(days=1)
    rows = [replica(site, size=100, day=previous_day) for site in ("T2_A", "T2_B")]
    alerts_df = feed(stream_site_drop_alerts, *rows, replica("T2_A", size=79))
    assert collect_sorted(alerts_df) == [
        (DAY, "T2_A", "drop", 79, 100),
        (DAY, "T2_B", "missing", 0, 100),
    ]
    assert (
        collect_sorted(
            feed(
                stream_site_drop_alerts,
                replica("T2_A", size=1),
                replica("T2_B", size=90),
            )
        )
        == []
    )


def test_replica_dedup_upserts_corrected_row(spark, feed, tmp_path):
    loaded_at = replica()[1]["loaded_at"]
    feed(stream_replica_dedup, replica(size=9), replica(size=9))
    feed(
        stream_replica_dedup,
        replica(size=2, groupid=7, loaded_at=loaded_at + timedelta(days=30)),
        replica(size=9),
    )
    assert collect_sorted(
        get_clean_replica_table(spark, str(tmp_path / "out")).read(), "size", "groupid"
    ) == [(2, 7)]


def test_late_file_merges_two_bursts(spark, feed):
    bursts_df = feed(
        stream_production_bursts,
        file(1, created=0),
        file(2, created=21_600),
        file(3, created=43_201),
    )
    assert collect_sorted(bursts_df, "first_time", "last_time", "nfiles") == [
        (0, 21_600, 2),
        (43_201, 43_201, 1),
    ]
    bursts_df = feed(
        stream_production_bursts, file(4, created=21_601), file(1, created=0)
    )
    assert collect_sorted(bursts_df, "first_time", "last_time", "nfiles") == [
        (0, 43_201, 4)
    ]
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in LARGE_STATE_DEFAULTS
    )


def test_block_state_transitions_from_open_to_overfull(feed):
    def ingest_and_get_status(*rows):
        return collect_sorted(
            feed(stream_block_completion, *rows), "seen_files", "state", "completed_at"
        )

    assert ingest_and_get_status(file(1, block_id=1, created=30)) == []
    assert ingest_and_get_status(block(1, declared_files=2)) == [(1, "open", None)]
    assert ingest_and_get_status(
        file(2, block_id=1, created=20), file(1, block_id=1, created=30)
    ) == [(2, "complete", 30)]
    assert ingest_and_get_status(file(3, block_id=1, created=10)) == [
        (3, "overfull", 20)
    ]
