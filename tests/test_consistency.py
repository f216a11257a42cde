"""Test that metrics computed independently by different queries are consistent."""

import random

import pytest

from stowage.commands import COMMANDS
from tests.checking import collect_sorted
from tests.tables import access_type, dataset, file, replica, write_tables


@pytest.fixture
def run(spark, awkward_root):
    return lambda name: COMMANDS[name](spark, awkward_root)


def test_tier_sizes_sum_to_total_size_of_datasets_with_tier(run):
    datasets = collect_sorted(run("dataset_file_totals"), "dataset", "size")
    expected = sum(
        size or 0 for name, size in datasets if name and name.count("/") >= 3
    )
    assert (
        sum(size for (size,) in collect_sorted(run("tier_catalog_totals"), "sum_size"))
        == expected
        > 0
    )


def test_matrix_row_sums_match_campaign_replica_sizes(run):
    replicated = run("campaign_sizes").filter("found_in != 'catalog'")
    row_sums = [
        (campaign, sum(sizes))
        for campaign, sizes, _ in collect_sorted(run("campaign_site_matrix"))
    ]
    assert row_sums == collect_sorted(replicated, "campaign", "replica_size")


def test_cube_levels_have_equal_byte_totals(run):
    levels = collect_sorted(run("group_usage_cube").groupBy("level").sum("bytes"))
    assert levels == [(level, levels[0][1]) for level in range(8)]


def test_removed_block_counts_match_ended_lifetimes(run):
    ended = (
        run("replica_lifetimes")
        .filter("gone_on IS NOT NULL")
        .groupBy("gone_on", "site")
        .count()
    )
    removed = run("site_daily_churn").filter("removed_blocks > 0")
    assert collect_sorted(ended) == collect_sorted(
        removed, "snapshot_date", "site", "removed_blocks"
    )


@pytest.mark.parametrize(
    ("name", "impossible"),
    [
        ("dataset_disk_sizes", "size_on_disk > replica_size"),
        ("campaign_top_sites", "second_mss > mss"),
        ("campaign_catalog_sizes", "scoped_size > unscoped_size"),
        (
            "site_loss_impact",
            "datasets_lost > datasets_damaged OR sole_blocks > blocks",
        ),
    ],
)
def test_metrics_never_exceed_their_upper_bounds(run, name, impossible):
    assert collect_sorted(run(name).filter(impossible)) == []


@pytest.mark.parametrize(
    "name", ["campaigns_by_catalog_size", "campaign_tier_top", "site_campaign_count"]
)
def test_top_n_breaks_ties_by_name_regardless_of_row_order(
    spark, tmp_path, many_tasks, name
):
    rows = [access_type()]
    for number in range(103):
        path = f"/p/{number:03}/RAW"
        rows += [
            dataset(number, path),
            file(number, number),
            replica(f"{number:03}", path),
        ]
    random.Random(name).shuffle(rows)
    ranking = COMMANDS[name](spark, write_tables(tmp_path, *rows))
    assert collect_sorted(ranking, ranking.columns[0], "position") == [
        (f"{number:03}", number + 1) for number in range(100)
    ]
