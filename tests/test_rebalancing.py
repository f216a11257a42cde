"""Simulate rebalancing plans and validate the resulting replica placement."""

import tracemalloc
from collections import Counter

from pyspark.sql.classic.dataframe import DataFrame

from stowage.plans.replicas.rebalancing import (
    capacity_rebalance_plan,
    disk_rebalance_plan,
)
from tests.checking import run_sql, collect_sorted
from tests.tables import disk_pool, replica, write_tables


def compute_site_loads(placements):
    totals = Counter()
    for (site, _), (size, _) in placements.items():
        totals[site] += size
    return totals


def apply_move_plan(spark, root, planner=disk_rebalance_plan, **options):
    """Validate and apply each move, returning before and after mappings of (site, block) to (size, campaign)."""
    sql = """SELECT site, block_name, coalesce(max(block_bytes), 0), coalesce(max(campaign), '') FROM replicas
             WHERE today AND disk AND block_name NOT NULL GROUP BY ALL"""
    before = {row[:2]: row[2:] for row in run_sql(root, sql)}
    after = dict(before)
    for block, campaign, source, target, size in collect_sorted(
        planner(spark, root, **options)
    ):
        assert (source, block) in before and (target, block) not in after and size > 0
        assert after.pop((source, block)) == (size, campaign)
        after[target, block] = (size, campaign)
    return before, after


def assert_no_valid_moves_remain(placements):
    loads = compute_site_loads(placements)
    mean = loads.total() // max(len(loads), 1)
    for (site, block), (size, _) in placements.items():
        if 0 < size <= loads[site] - mean:
            assert not [
                target
                for target in loads
                if size <= mean - loads[target] and (target, block) not in placements
            ]


def assert_no_site_crosses_the_mean(before, after):
    assert after.keys() <= before.keys()
    for site, load in before.items():
        mean = before.total() // len(before)
        assert min(load, mean) <= after[site] <= max(load, mean)


def test_plan_is_valid_and_leaves_no_valid_moves(spark, root):
    before, after = apply_move_plan(spark, root)
    assert_no_site_crosses_the_mean(
        compute_site_loads(before), compute_site_loads(after)
    )
    assert_no_valid_moves_remain(after)


def test_multi_task_plan_leaves_no_valid_moves(spark, tmp_path):
    rows = [
        replica(site, block=f"b{n}", size=1 + n % 7)
        for n in range(90)
        for site in ("T2_A", "T2_B")
    ]
    rows += [replica("T2_C", block=f"large{n}", size=150) for n in range(5)]
    rows += [replica(f"T3_{n}", block=f"b{n}", size=1 + n % 7) for n in range(5)]
    before, after = apply_move_plan(
        spark, write_tables(tmp_path, *rows), offers_per_task=60
    )
    assert_no_site_crosses_the_mean(
        compute_site_loads(before), compute_site_loads(after)
    )
    assert_no_valid_moves_remain(after)


def test_target_loads_are_proportional_to_known_capacities(spark, tmp_path):
    rows = [
        replica(site, block=f"{site}{n}", size=10)
        for n in range(8)
        for site in ("T2_small", "T2_unknown")
    ]
    pools = [
        disk_pool(1, "T2_small", 100),
        disk_pool(2, "T2_new", 200),
        disk_pool(3, "T2_new", 100),
    ]
    root = write_tables(
        tmp_path,
        *rows,
        *pools,
        disk_pool(4, "T1_Buffer", 900),
        disk_pool(5, "T2_unknown", None),
    )
    assert compute_site_loads(
        apply_move_plan(spark, root, capacity_rebalance_plan)[1]
    ) == {"T2_small": 20, "T2_new": 60, "T2_unknown": 80}


def test_plan_balances_sites_without_increasing_campaign_fragmentation(
    spark, large_root
):
    before, after = apply_move_plan(spark, large_root)
    mean = compute_site_loads(before).total() / len(compute_site_loads(before))

    def compute_surplus(placements):
        return sum(
            max(load - mean, 0) for load in compute_site_loads(placements).values()
        )

    def count_fragments(placements):
        return len(
            {(site, campaign) for (site, _), (_, campaign) in placements.items()}
        )

    assert_no_valid_moves_remain(after)
    assert compute_surplus(after) < 0.1 * compute_surplus(before)
    assert count_fragments(after) <= count_fragments(before)


def test_smaller_fragment_moves_to_site_hosting_same_campaign(spark, tmp_path):
    rows = [replica("T2_full", "/p/large/RAW", f"large{n}", 10) for n in range(3)]
    rows += [
        replica("T2_full", "/p/small/RAW", "small0", 10),
        replica("T2_home", "/p/small/RAW", "small1", 15),
    ]
    rows += [
        replica("T2_emptiest", "/p/other/RAW", "other0", 14),
        replica("T2_fixed", "/p/other/RAW", "other1", 40),
    ]
    moves_df = disk_rebalance_plan(
        spark, write_tables(tmp_path, *rows, replica("T1_X_MSS", size=10**6))
    )
    assert collect_sorted(moves_df) == [("small0", "small", "T2_full", "T2_home", 10)]


def test_memory_per_candidate_is_bounded_when_campaign_spans_many_sites(
    spark, tmp_path, monkeypatch
):
    num_candidates = 4000
    map_in_arrow = DataFrame.mapInArrow
    peak_bytes = []

    def profile_map_in_arrow(df, func, schema):
        input_table = df.toArrow()
        tracemalloc.start()
        try:
            list(func(input_table.to_batches()))
            peak_bytes.append(input_table.nbytes + tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", profile_map_in_arrow)
    rows = [replica("T2_full", block=f"b{n}") for n in range(num_candidates)]
    rows += [replica(f"T3_{n}", block=f"b{n}") for n in range(200)]
    before, after = apply_move_plan(spark, write_tables(tmp_path, *rows))
    assert_no_site_crosses_the_mean(
        compute_site_loads(before), compute_site_loads(after)
    )
    assert_no_valid_moves_remain(after)
    assert max(peak_bytes) < 1000 * num_candidates
