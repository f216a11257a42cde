"""Check the skew-resistant operators against pure Python references on multi-partition inputs."""

import math
import random
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from stowage.operators import joins
from stowage.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
)
from stowage.operators.components import connected_components
from stowage.operators.joins import salted_join
from stowage.operators.ranking import (
    quantile,
    rank_distinct_values,
    top_n,
    with_position,
    with_running_total,
)
from tests.brute_force import reference_connected_components
from tests.checking import sort_rows, get_executed_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed():
    """Return (group, id, value) rows, most of which share one hot group key."""
    rng = random.Random(3)
    groups = ["hot"] * 12 + list("abcxyz")
    return [
        (rng.choice(groups), row_id, rng.choice([0, 0, 1, 7, 2**53]))
        for row_id in range(400)
    ]


def make_frame(spark, rows):
    return create_local_dataframe(spark, rows, "group string, id bigint, value bigint")


def group_rows(rows):
    return [
        list(members) for _, members in groupby(sorted(rows), key=lambda row: row[0])
    ]


def test_running_totals_accumulate_across_partitions(spark, skewed):
    expected = [
        (*row, position, cumsum, sum(value for *_, value in members))
        for members in group_rows(skewed)
        for position, (row, cumsum) in enumerate(
            zip(members, accumulate(value for *_, value in members)), start=1
        )
    ]
    assert (
        collect_sorted(
            with_running_total(make_frame(spark, skewed), "value", ["id"], ["group"])
        )
        == expected
    )


def test_with_position_splits_hot_key_across_partitions(spark, skewed):
    ranked_df = with_position(make_frame(spark, skewed), [desc("id")], ["group"])
    expected = [
        (*row, len(members) - index)
        for members in group_rows(skewed)
        for index, row in enumerate(members)
    ]
    assert collect_sorted(ranked_df) == expected
    assert (
        max(
            size
            for _, size in collect_sorted(
                ranked_df.groupBy(spark_partition_id()).count()
            )
        )
        < len(skewed) / 3
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark, skewed):
    df = make_frame(spark, skewed)
    results = [
        with_position(df, ["id"]),
        with_running_total(df, "value", ["id"], ["group"]),
    ]
    before = [collect_sorted(result) for result in results]
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [collect_sorted(result) for result in results] == before


@pytest.mark.parametrize("percent", [1, 50, 90, 100])
def test_quantiles_are_exact(spark, skewed, percent):
    rows = [(group, row_id, row_id % 37) for group, row_id, _ in skewed]
    ranked_df = rank_distinct_values(
        make_frame(spark, [*rows, ("hot", -1, None)]), "value", ["group"]
    )
    expected = [
        (
            members[0][0],
            sorted(value for *_, value in members)[
                math.ceil(len(members) * percent / 100) - 1
            ],
        )
        for members in group_rows(rows)
    ]
    assert (
        collect_sorted(ranked_df.groupBy("group").agg(quantile("value", percent)))
        == expected
    )


def test_top_n_breaks_ties_by_next_sort_column(spark):
    df = make_frame(spark, [("c", 0, 5), ("a", 0, 5), ("b", 0, 5), ("n", 0, None)])
    top_df = top_n(df, 2, [desc("value"), "group"])
    assert collect_sorted(top_df, "position", "group") == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = make_frame(spark, skewed + [(None, None, 1)] * 50)
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 1), ("a", 2), ("unused", 3), (None, 4)],
        "group string, found int",
    )
    assert collect_sorted(
        salted_join(df, lookup_df, ["group"], "id", how)
    ) == collect_sorted(df.join(lookup_df, "group", how))


def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = salted_join(
        make_frame(spark, skewed),
        create_local_dataframe(spark, [("hot",)], "group string"),
        ["group"],
        "id",
    )
    partition_sizes = [
        size
        for _, size in collect_sorted(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_salt_count_scales_with_key_frequency_for_many_hot_keys(spark):
    df = spark.range(20_000).selectExpr("if(id < 8000, -1, id % 1200) AS key")
    salt_counts = [
        count
        for (count,) in collect_sorted(
            joins._find_hot_keys(df, ["key"], per_salt=5), "_salts"
        )
    ]
    assert salt_counts == [2] * 1200 + [1600]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)] + [
        ("hub", f"spoke{n}") for n in range(150)
    ]
    edges += [(str(rng.randrange(120)), str(rng.randrange(120))) for _ in range(60)] + [
        ("loop", "loop")
    ]
    rng.shuffle(edges)
    edges_df = create_local_dataframe(spark, edges, "a string, b string")
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(edges_df, edges_per_task=30)
    ):
        nodes_by_component[component].append(node)
    assert sort_rows(nodes_by_component.values()) == sort_rows(
        map(sorted, reference_connected_components(edges))
    )


def test_collect_and_broadcast_respect_row_limit(spark):
    df = spark.range(11)
    with pytest.raises(ValueError, match="at most 10 things"):
        collect_bounded(df, 10, "things")
    for max_rows, is_broadcast in ((10, False), (11, True)):
        joined_df = spark.range(20).join(broadcast_if_small(df, max_rows), "id")
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
        assert collect_sorted(joined_df) == collect_sorted(df)
