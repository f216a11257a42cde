"""Test that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from stowage.jobs.summaries import (
    approx_weekly_blocks,
    store_block_summaries,
    estimate_rolling_block_counts,
)
from stowage.plans.catalog.file_sizes import PERCENTILES, approx_file_size_quantiles
from stowage.plans.replicas.estimates import (
    approx_heavy_placements,
    approx_site_distincts,
)
from stowage.sources.tables import read_snapshot
from tests.checking import run_sql, collect_sorted
from tests.tables import DAY, replica, write_tables

with_large_input = pytest.mark.parametrize(
    "root", ["large", "awkward", "empty"], indirect=True
)


def approx_rows(rows):
    return [
        tuple(pytest.approx(v, rel=0.05) if isinstance(v, int) else v for v in row)
        for row in sorted(rows)
    ]


@with_large_input
def test_site_distincts(spark, root):
    sql = """SELECT site, count(DISTINCT campaign), count(DISTINCT dataset), count(DISTINCT block_name)
             FROM replicas GROUP BY site"""
    assert collect_sorted(approx_site_distincts(spark, root)) == approx_rows(
        run_sql(root, sql)
    )


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark, tmp_path):
    root = write_tables(
        tmp_path, replica("T2_A", "/p//RAW", ""), replica("T2_B", None, None)
    )
    assert collect_sorted(approx_site_distincts(spark, root)) == [
        ("T2_A", 1, 1, 1),
        ("T2_B", 0, 0, 0),
    ]


@with_large_input
def test_weekly_blocks(spark, root):
    sql = """WITH held AS (
                 SELECT DISTINCT snapshot_date AS day, tier, block_name FROM replicas WHERE disk AND block_name NOT NULL
             )
             SELECT ends.day, tier, count(DISTINCT block_name) FILTER (held.day = ends.day), count(DISTINCT block_name)
             FROM (SELECT DISTINCT day, tier FROM held) ends JOIN held USING (tier)
             WHERE ends.day - held.day BETWEEN 0 AND 6
             GROUP BY ALL"""
    assert collect_sorted(approx_weekly_blocks(spark, root)) == approx_rows(
        run_sql(root, sql)
    )


def test_daily_summaries_support_any_rolling_window(spark, tmp_path):
    later_day = DAY + timedelta(days=10)
    root = write_tables(
        tmp_path,
        replica(block="a"),
        replica(block="b"),
        replica(block="b", day=later_day),
    )
    folder = str(tmp_path / "summaries")
    for day in ("20170228", "20170310", "20170310"):
        store_block_summaries(read_snapshot(spark, root, day), folder)
    assert collect_sorted(estimate_rolling_block_counts(spark, folder, 10)) == [
        (DAY, "RAW", 2, 2),
        (later_day, "RAW", 1, 1),
    ]
    assert collect_sorted(estimate_rolling_block_counts(spark, folder, 11)) == [
        (DAY, "RAW", 2, 2),
        (later_day, "RAW", 1, 2),
    ]


def test_incremental_refresh_reuses_stored_summaries_for_earlier_days(spark, tmp_path):
    later_day = DAY + timedelta(days=1)
    output_folder = str(tmp_path / "out")
    approx_weekly_blocks(
        spark,
        write_tables(tmp_path / "first", replica(block="a"), replica(block="b")),
        output_folder,
    )
    root = write_tables(
        tmp_path / "second",
        replica(block="not read"),
        replica(block="c", day=later_day),
    )
    weekly_counts = approx_weekly_blocks(
        spark, root, output_folder, refresh_from="20170301"
    )
    assert collect_sorted(weekly_counts) == [
        (DAY, "RAW", 2, 2),
        (later_day, "RAW", 1, 3),
    ]


@with_large_input
def test_file_size_quantiles(spark, root):
    sql = """SELECT string_split(d_dataset, '/')[4] AS tier, list(f_file_size ORDER BY f_file_size)
             FROM catalog_files f JOIN catalog_datasets d ON d.inst = f.inst AND d_dataset_id = f_dataset_id
             WHERE tier NOT NULL AND f_file_size NOT NULL GROUP BY tier"""
    sizes = dict(run_sql(root, sql))
    rows = collect_sorted(approx_file_size_quantiles(spark, root))
    assert [row[:2] for row in rows] == sorted(
        (tier, len(values)) for tier, values in sizes.items()
    )
    for tier, count, *estimates in rows:
        for percentile, estimate in zip(PERCENTILES, estimates, strict=True):
            lower_rank = bisect_left(sizes[tier], estimate)
            upper_rank = bisect_right(sizes[tier], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (percentile / 100 + 0.005) * count
                and upper_rank >= (percentile / 100 - 0.005) * count
            )


@with_large_input
def test_heavy_placements(spark, root):
    sql = "SELECT site, dataset, count(*) FROM replicas WHERE dataset NOT NULL GROUP BY ALL"
    counts = {(site, name): count for site, name, count in run_sql(root, sql)}
    error_bound = 0.001 * sum(counts.values())
    rows = collect_sorted(approx_heavy_placements(spark, root))
    assert {row[:2] for row in rows} >= {
        pair for pair, count in counts.items() if count >= 2 * error_bound
    }
    for site, name, estimate in rows:
        assert (
            counts[site, name] >= error_bound
            and abs(estimate - counts[site, name]) <= error_bound
        )
