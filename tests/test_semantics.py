"""Example-based tests for query edge cases and options."""

from datetime import date, timedelta

import pytest

from stowage.plans.catalog.selection import era_release_selection
from tests.checking import run_sql, collect_sorted
from tests.tables import DAY, access_type, block, dataset, file, replica


def test_join_fan_out_inflates_declared_files_except_in_exact_totals(result):
    rows = [
        dataset(1),
        block(1, declared_files=3),
        *(file(file_id, block_id=1) for file_id in range(3)),
    ]
    assert result("dataset_file_totals", rows, "nfiles") == [(9,)]
    assert result(
        "dataset_file_totals_exact", [*rows, rows[-1]], "declared_files", "nfiles"
    ) == [(3, 3)]


def test_cross_instance_id_collisions_inflate_only_unscoped_size(result):
    rows = [
        make_row(1, inst=inst)
        for make_row in (access_type, dataset, file)
        for inst in ("GLOBAL", "PHYS01")
    ]
    assert result("campaign_catalog_sizes", rows) == [("c", 8, 2)]
    assert result("campaign_catalog_sizes", rows, instances="phys01") == [("c", 1, 1)]


def test_site_rankings_handle_ties_and_zero_size_sites(result):
    campaign_sizes = {
        "tied": {"A": 5, "B": 5, "C": 1},
        "single": {"B": 4},
        "hollow": {"B": 0, "C": 0},
    }
    rows = [access_type()]
    for n, (campaign, site_sizes) in enumerate(campaign_sizes.items()):
        name = f"/p/{campaign}/RAW"
        rows += [
            dataset(n, name),
            file(n, n),
            *(replica(site, name, size=site_sizes[site]) for site in site_sizes),
        ]
    columns = ("campaign", "sites", "mss_name", "mss", "second_mss_name", "second_mss")
    assert result("campaigns_by_replica_size", rows, *columns) == [
        ("hollow", 0, "A", 0, "B", 0),
        ("single", 1, "B", 4, "A", 0),
        ("tied", 3, "A", 5, "B", 5),
    ]
    assert result("campaign_top_sites", rows, *columns) == [
        ("hollow", 0, None, None, None, None),
        ("single", 1, "B", 4, None, None),
        ("tied", 3, "A", 5, "B", 5),
    ]


def test_report_shows_na_for_single_site_and_zero_catalog_size(result):
    rows = [access_type(), dataset(1), file(1, size=None), replica(size=25 * 10**13)]
    line = "| c | 0.25 - 0.2 | 0.0 - 0.0 | n/a | T2_A | n/a | 0.25 - 0.2 | n/a | 1 |"
    assert result("report_campaigns", rows, "line") == [(line,)] * 2


def test_site_share_excludes_exactly_one_percent(result):
    rows = [
        access_type(),
        dataset(1),
        file(1),
        replica("A", size=1),
        replica("B", size=2),
        replica("C", size=97),
    ]
    assert set(result("campaign_site_share", rows, "site", "share")) == {
        ("B", 0.02),
        ("C", 0.97),
    }


def test_selection_ignores_empty_filters(result):
    rows = [
        dataset(1, "/a/x/RAW", release="R1"),
        dataset(2, "/b_test/x/USER", release="R1"),
        dataset(3, None),
    ]
    assert result(
        "dataset_selection", rows, "dataset_id", tiers="", patterns="", antipatterns=""
    ) == [(1,), (2,)]
    assert result("dataset_selection", rows, "dataset_id") == [(1,), (2,)]
    assert result(
        "dataset_selection", rows, "dataset_id", tiers="RAW,USER", patterns="^/[ab]"
    ) == [(1,), (2,)]
    assert result(
        "dataset_selection", rows, "dataset_id", patterns="^/[ab]", antipatterns="_test"
    ) == [(1,)]
    empty_filters = {"era": None, "release": None, "created_from": None}
    assert result(
        "era_release_selection", rows, "release", "datasets", **empty_filters
    ) == [("R1", 2), (None, 1)]
    with pytest.raises(ValueError):
        result("era_release_selection", rows, created_from="2015-04-01")


def test_selection_ignores_omitted_filters(spark, large_root):
    expected = run_sql(
        large_root,
        "SELECT count(*) FROM catalog_datasets WHERE inst = 'GLOBAL' AND d_era = 'Thaw16'",
    )
    assert (
        collect_sorted(
            era_release_selection(spark, large_root, era="Thaw16")
            .groupBy()
            .sum("datasets")
        )
        == expected
    )


def test_date_range_includes_both_bounds_and_days_without_snapshots(result):
    rows = [replica(day=DAY + timedelta(days=offset)) for offset in (-1, 0, 2, 3)]
    date_range = {"first_day": "20170228", "last_day": "20170302"}
    daily_counts = result(
        "replica_snapshot_range", rows, "snapshot_date", "row_count", **date_range
    )
    assert daily_counts == [(DAY, 1), (date(2017, 3, 1), 0), (date(2017, 3, 2), 1)]


def test_replica_lifetimes_handle_long_history_with_gaps(result):
    days = [DAY + timedelta(days=2 * n) for n in range(45)]
    rows = [replica(block="stays", size=None, day=day) for day in days]
    rows += [
        replica(block="returns", size=n, day=day)
        for n, day in enumerate(days)
        if n != 28
    ]
    assert result("replica_lifetimes", rows) == [
        ("T2_A", "returns", days[0], days[27], 28, 27, days[28]),
        ("T2_A", "returns", days[29], days[44], 16, 44, None),
        ("T2_A", "stays", days[0], days[44], 45, None, None),
    ]


def test_cleanup_stops_at_target_and_skips_blocks_not_on_tape(result):
    rows = [replica(block=f"b{n}", size=10, created=n + 1) for n in range(10)]
    rows += [replica("T1_MSS", block=f"b{n}") for n in range(1, 10)]
    assert result("disk_cleanup_candidates", rows, "block_name", "freed_bytes") == [
        ("b1", 10)
    ]
    assert result(
        "disk_cleanup_candidates", rows, "block_name", "freed_bytes", percent=11
    ) == [("b1", 10), ("b2", 20)]
