"""Tests for snapshot queries using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

from tests.tables import (
    DAY,
    access_type,
    block,
    dataset,
    file,
    replica,
    storage_stream,
    stored_file,
)

MIDNIGHT = 1_488_240_000
DAY_SECONDS = 86_400


def day(offset):
    return DAY + timedelta(days=offset)


def test_site_totals_count_distinct_entries_but_sum_all_rows(result):
    rows = [
        replica(size=2),
        replica(size=2),
        replica(block="other", size=None),
        replica(size=5, created=1),
    ]
    rows += [
        replica('T1,"x"_MSS', None, size=None),
        replica(None, size=9),
        replica(size=9, day=day(1)),
    ]
    assert result("site_totals", rows) == [('T1,"x"_MSS', 1, 0), ("T2_A", 2, 9)]


def test_tiers_rank_by_entry_count_then_name_within_site_class(result):
    rows = [replica(dataset="/p/c/b", size=10**12)] * 2 + [
        replica(dataset="/p/c/B", size=None)
    ]
    rows += [replica(dataset="/p/c")] + [
        replica(dataset="/p/c/z", groupid=group_id) for group_id in (None, 1)
    ]
    rows += [
        replica("T1_A", "/p/c/"),
        replica("T0_A"),
        replica("T1_A_Buffer"),
        replica("t2_a"),
    ]
    assert result("tier_by_site_class", rows) == [
        ("T1", "", 1, 1, 1e-12, 1),
        ("T2", "B", 1, 0, 0.0, 2),
        ("T2", "b", 1, 2 * 10**12, 2.0, 3),
        ("T2", "z", 2, 2, 2e-12, 1),
    ]


def test_disk_filter_excludes_sites_by_exact_suffix_match(result):
    sites = [
        "A_MSS",
        "A_Buffer",
        "A_Export",
        None,
        "A_MSS ",
        "A_mss",
        "A_MSS_B",
        "A_mss",
    ]
    rows = [*map(replica, sites), replica(day=day(-1))]
    assert result("disk_replica_filter", rows, "site") == [
        ("A_MSS ",),
        ("A_MSS_B",),
        ("A_mss",),
        ("A_mss",),
    ]


def test_readable_sizes_change_unit_at_1024(result):
    rows = [
        replica(dataset="a", size=1023),
        replica("T1_MSS", "a"),
        replica("T1_MSS", "b", size=3 * 2**29),
    ]
    expected = [
        ("a", 1024, 1023, "1.0 KB", "1023.0 B"),
        ("b", 3 * 2**29, 0, "1.5 GB", "0.0 B"),
    ]
    assert result("readable_dataset_sizes", rows) == expected


def test_quality_profile_counts_violations_at_boundary_values(result):
    last_second = MIDNIGHT + DAY_SECONDS - 1
    midnight = datetime(2017, 3, 1)
    rows = [
        replica(created=last_second),
        replica(size=2, created=1, loaded_at=midnight),
    ]
    rows += [
        replica(block="sized once", created=last_second + 1),
        replica(block="sized once", size=None, created=0),
    ]
    rows += [replica(None, "/p//RAW", size=3)] * 2 + [
        replica(None, None, size=4, created=1)
    ]
    assert result("replica_quality_profile", rows) == [(DAY, 7, 3, 1, 3, 1, 4, 1, 1)]


def test_nulls_match_in_duplicate_detection_but_not_in_conflict_detection(
    result, many_tasks
):
    rows = [replica(None, None, None, None)] * 3 + [
        replica(block=None, size=size) for size in (1, 2)
    ]
    rows += [replica("", block="", size=size) for size in (1, 2, 2, 3)]
    rows += [
        replica(dataset="/p/c/A"),
        replica(dataset="/p/c/B", size=2),
        replica("T2_B", size=3),
    ]
    rows += [replica(size=4, day=day(1), groupid=group_id) for group_id in (None, 0)]
    actual = result(
        "replica_quality_profile",
        rows,
        "snapshot_date",
        "repeated_rows",
        "conflicting_replicas",
    )
    assert actual == [(DAY, 3, 2), (day(1), 0, 0)]


def test_replication_factor_counts_distinct_sites_excluding_buffers(result):
    rows = [
        replica("A", size=3),
        replica("A", size=5),
        replica("B"),
        replica("C_MSS"),
        replica("C_Export"),
    ]
    rows += [replica("C_Buffer", block=name, size=None) for name in "xy"] + [
        replica(dataset="/p/c"),
        replica(None),
    ]
    assert result("replication_factor", rows) == [
        ("RAW", 0, 0, 2, 0),
        ("RAW", 2, 1, 1, 5),
    ]


def test_age_buckets_change_at_midnight(result):
    created_by_size = {
        1: MIDNIGHT - 29 * DAY_SECONDS,
        2: MIDNIGHT - 29 * DAY_SECONDS - 1,
        5: MIDNIGHT - 729 * DAY_SECONDS - 1,
    }
    rows = [
        replica(size=size, created=created) for size, created in created_by_size.items()
    ]
    rows += [
        replica(size=2, created=MIDNIGHT + DAY_SECONDS),
        replica(size=None, created=0),
        replica("B", size=0),
    ]
    assert result("replica_age_profile", rows) == [
        ("B", "unknown", 1, 0, None),
        ("T2_A", "0-29", 1, 1, 0.1),
        ("T2_A", "30-179", 1, 2, 0.2),
        ("T2_A", "730+", 1, 5, 0.5),
        ("T2_A", "unknown", 2, 2, 0.2),
    ]


def test_site_overlap_uses_smaller_size_of_each_shared_block(result):
    rows = [
        replica("a", size=2),
        replica("a", size=7),
        replica("B", size=5),
        replica("C", block="alone"),
    ]
    rows += [
        replica("a", block="y", size=None),
        replica("B", block="y"),
        replica("B", block="z"),
    ]
    rows += [replica("B", block=None), replica("C", block=None)]
    assert result("site_overlap", rows) == [("B", "a", 2, 5, 2 / 3)]


def test_concentration_breaks_ties_by_name(result):
    rows = [
        replica(dataset="b", size=2),
        *[replica(dataset="B")] * 2,
        replica(dataset="a", size=None),
    ]
    rows += [replica(dataset=None, size=9), replica("T1_MSS", "a", size=9)]
    assert result("dataset_concentration", rows) == [
        ("B", 2, 1, 2, 0.5),
        ("a", 0, 3, 4, 1.0),
        ("b", 2, 2, 4, 1.0),
    ]


def test_replica_move_requires_exactly_one_source_and_one_destination(result):
    block_sites = {"m": "AK", "two": "AB", "t": "A"}
    before = [
        replica(site, block=name, day=day(-3))
        for name in block_sites
        for site in block_sites[name]
    ]
    after = [
        replica("B", block="m", size=4),
        replica("B", block="m", size=6),
        replica("K", block="m", size=9),
    ]
    after += [replica("C", block="two"), replica("C_MSS", block="t")]
    assert result("replica_moves", before + after) == [(DAY, "A", "B", 1, 6)]


def test_byte_days_forward_fill_missing_snapshots_and_report_earliest_peak(result):
    rows = [
        replica(size=4, day=day(-4)),
        replica("T1_MSS", day=day(-1)),
        *[replica(size=2)] * 2,
    ]
    rows += [replica(size=None, groupid=7, day=day(-1))]
    expected = [("T2_A", 7, 0, 0.0, 0, day(-1)), ("T2_A", None, 16, 3.2, 4, day(-4))]
    assert result("group_byte_days", rows) == expected


def test_reconciliation_compares_single_copy_size_with_largest_catalog_entry(result):
    rows = [
        dataset(1, "match"),
        *[file(1, size=5)] * 2,
        dataset(1, "match", "PHYS01"),
        file(1, size=3, inst="PHYS01"),
    ]
    rows += [
        replica("A", "match", size=2),
        replica(None, "match", size=5),
        replica("A", "match", None, 9),
    ]
    rows += [
        dataset(2, "short"),
        file(2, 2),
        replica(dataset="short", size=None),
        dataset(3, "excess"),
    ]
    rows += [
        replica(dataset="excess"),
        dataset(4, "unstored"),
        dataset(5, None),
        replica(dataset="unknown"),
    ]
    assert result("catalog_replica_reconciliation", rows) == [
        ("excess", 0, 1, "excess"),
        ("match", 5, 5, "match"),
        ("short", 1, 0, "short"),
        ("unknown", None, 1, "replica_only"),
        ("unstored", 0, None, "catalog_only"),
    ]


def test_orphan_replicas_exclude_blocks_registered_in_any_instance(result):
    rows = [
        block(1, inst=inst, block_name="known") for inst in ("PHYS01", "PHYS02")
    ] + [block(2)]
    rows += [replica(block="known"), replica(size=3), replica(size=4)]
    rows += [replica(block="x", size=None), replica(block=None)]
    assert result("orphan_replicas", [*rows, replica("B", block="known")]) == [
        ("T2_A", "/p/c/RAW", 3, 2, 4)
    ]


def test_unreplicated_blocks_ignore_later_snapshots_and_null_sites(result):
    created = {"gone": MIDNIGHT - 1, "never": 1, "held": 1, "too new": MIDNIGHT}
    rows = [
        block(n, block_name=name, created=created[name], declared_bytes=n or None)
        for n, name in enumerate(created)
    ]
    rows += [replica(block="gone", day=day(offset)) for offset in (-5, -2, 1)] + [
        replica(None, block="never")
    ]
    rows += [
        replica("T1_MSS", block="held"),
        access_type(),
        dataset(1),
        block(9, 2, block_name="x", created=1),
    ]
    expected = [
        ("GLOBAL", 0, "/p/c/RAW", None, day(-2)),
        ("GLOBAL", 1, "/p/c/RAW", 1, None),
    ]
    assert (
        result(
            "unreplicated_blocks",
            [*rows, access_type(2, "Valid"), dataset(2, access_type_id=2)],
        )
        == expected
    )


def test_dataset_is_retired_only_if_all_catalog_entries_are_retired(result):
    rows = [
        access_type(1, "DELETED"),
        dataset(1, "old"),
        dataset(2, "mixed"),
        dataset(2, "mixed", "PHYS01"),
    ]
    rows += [
        *[replica(dataset="old")] * 2,
        replica(dataset="mixed", size=2),
        replica(dataset=None, size=4),
    ]
    rows += [replica("B", "old", size=None), replica("T1_MSS", "old")]
    assert result("retired_data_on_disk", rows) == [
        ("B", 0, 0, 1, None),
        ("T2_A", 8, 2, 1, 0.25),
    ]


def test_completeness_counts_distinct_expected_blocks_across_instances(result):
    rows = [dataset(1), dataset(1, inst="PHYS01"), block(1, block_name="a"), block(2)]
    rows += [block(n, inst="PHYS01", block_name=name) for n, name in enumerate("abcd")]
    rows += [
        *[replica(block="a")] * 2,
        replica(block="stray"),
        replica("B", block="stray"),
        replica("C", "other", "a"),
    ]
    assert result("dataset_site_completeness", rows) == [
        ("/p/c/RAW", "T2_A", 4, 1, 0.25)
    ]


def test_tape_archival_latency_ignores_replicas_created_before_block(result):
    tape_times = {
        "at once": [100, 500],
        "recopied": [99, 130, 130],
        "slow": [1100],
        "only older": [50],
        "never": [],
    }
    rows = [
        dataset(1),
        dataset(2, "/p/c/USER"),
        block(9, 2, block_name="user", created=1),
        block(8, block_name="slow"),
    ]
    rows += [
        block(n, block_name=name, created=100) for n, name in enumerate(tape_times)
    ]
    rows += [replica(block="never", created=101)]
    rows += [
        replica("T1_MSS", block=name, created=ts, day=day(-9))
        for name in tape_times
        for ts in tape_times[name]
    ]
    assert result("tape_archival_latency", rows) == [
        ("RAW", 5, 3, 30, 1000, 1000),
        ("USER", 1, 0, None, None, None),
    ]


def test_directory_paths_are_not_normalised_and_small_files_are_under_one_mib(result):
    rows = [stored_file("/top", 0), stored_file("/a/x", 2**20)]
    rows += [stored_file("/a//y", 2**20 - 1, datetime(2017, 2, 1, 23, 59))]
    assert result("storage_directory_usage", rows) == [
        ("/", 0, 3, 2**21 - 1, 2, date(2017, 2, 1)),
        ("/a", 1, 2, 2**21 - 1, 1, date(2017, 2, 1)),
        ("/a/", 2, 1, 2**20 - 1, 1, date(2017, 2, 1)),
    ]


def test_storage_growth_counts_file_in_seven_rolling_windows_per_matching_stream(
    result,
):
    rows = [
        storage_stream("all", "/s"),
        storage_stream("inner", "/s/i"),
        stored_file("/s_old/x", 9),
    ]
    rows += [
        stored_file("/s/x", 1, datetime(2017, 1, 1, 23, 59)),
        stored_file("/s/i/y", 2, datetime(2017, 1, 7)),
    ]
    expected = [
        ("all", date(2017, 1, n), 1 + (n == 7), (n <= 7) + 2 * (n >= 7))
        for n in range(1, 14)
    ]
    assert result("stream_storage_growth", rows) == expected + [
        ("inner", date(2017, 1, n), 1, 2) for n in range(7, 14)
    ]
