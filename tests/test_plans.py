"""Check physical plans for the pushdown, pruning, shuffle and broadcast behaviour needed at scale."""

import re

import pytest

from stowage.commands import COMMANDS
from stowage.sources import catalog
from tests.checking import get_executed_plan


@pytest.fixture
def plan(spark, sample_root, many_tasks, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    return lambda name: get_executed_plan(COMMANDS[name](spark, sample_root))


def extract_shuffle_keys(plan_text):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_text)
    ]


def test_date_and_site_filters_are_pushed_down(plan):
    (pushed,) = re.findall(r"PushedFilters: \[(.*?)\]", plan("replica_daily"))
    assert (
        "EqualTo(snapshot_date,2017-02-28)" in pushed
        and "Not(StringEndsWith(node_name,_MSS))" in pushed
    )


def test_instance_filter_is_pushed_down_to_every_catalog_scan(plan):
    pushed = re.findall(r"PushedFilters: \[(.*?)\]", plan("dataset_file_totals"))
    assert len(pushed) == 3 and all(
        "EqualTo(inst,GLOBAL)" in filters for filters in pushed
    )


@pytest.mark.parametrize(
    "name",
    [
        "replica_daily",
        "campaign_sizes",
        "campaign_tier_top",
        "dataset_file_totals_exact",
    ],
)
def test_unused_name_columns_are_pruned(plan, name):
    columns = ",".join(re.findall(r"ReadSchema: struct<(.*?)>", plan(name)))
    assert columns and not re.search("block_name|file_name", columns)


def test_top_n_avoids_global_sort(plan):
    plan_text = plan("campaign_tier_top")
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_churn_shuffles_snapshot_history_once(plan):
    block_shuffle_keys = [
        keys
        for keys in extract_shuffle_keys(plan("site_daily_churn"))
        if "block_name" in keys
    ]
    assert block_shuffle_keys == ["block_name, site, span"]


def test_quality_profile_shuffles_and_sorts_snapshot_history_once(plan):
    plan_text = plan("replica_quality_profile")
    assert (
        extract_shuffle_keys(plan_text)
        == ["snapshot_date", "snapshot_date, block_name"]
        and plan_text.count("Sort [") == 1
    )


def test_site_overlap_has_no_joins(plan):
    assert "Join" not in plan("site_overlap")


def test_running_total_uses_partition_id_passthrough(plan):
    before_broadcast = plan("dataset_concentration").partition("BroadcastExchange")[0]
    assert re.findall(r"Exchange (\w+)", before_broadcast) == [
        "shufflepartitionidpassthrough"
    ]


def test_access_types_are_explicitly_broadcast(plan):
    assert re.findall(
        r"BroadcastExchange.*?/(\w+)\.parquet", plan("campaign_sizes"), re.DOTALL
    ) == ["access_types"]


@pytest.mark.parametrize(
    "name",
    [
        "campaign_sizes",
        "dataset_file_totals",
        "retired_data_on_disk",
        "orphan_replicas",
    ],
)
def test_tables_over_size_limit_are_not_broadcast(plan, monkeypatch, name):
    monkeypatch.setattr(catalog, "MAX_BROADCAST_BYTES", 0)
    # Only the table of salt counts per hot key may be broadcast, since its size is bounded by construction.
    assert not re.search(r"Broadcast\w+Join (?!\[_key#)", plan(name))
