"""Check set cover, connected components, centrality and similarity search against brute-force references."""

import random

import pytest

from stowage.operators import neighbours
from stowage.operators.bounded import create_local_dataframe
from stowage.operators.cover import greedy_set_cover
from stowage.plans.campaigns.relations import (
    campaign_families,
    campaign_site_cover,
    similar_campaign_placement,
)
from stowage.plans.replicas.sharing import site_centrality
from stowage.workspace import checkpoint_frame
from tests.brute_force import (
    reference_connected_components,
    reference_greedy_set_cover,
    jaccard,
    group_into_sets,
    reference_pagerank,
)
from tests.checking import run_sql, collect_sorted
from tests.tables import dataset, replica, write_tables


def test_site_cover_matches_greedy_reference(spark, root):
    placements = run_sql(
        root, "SELECT campaign, site, block_name FROM replicas WHERE today AND disk"
    )
    assert collect_sorted(
        campaign_site_cover(spark, root)
    ) == reference_greedy_set_cover(row for row in placements if None not in row)


@pytest.mark.parametrize("max_offers", [0, 6])
def test_set_cover_matches_reference_for_groups_over_task_limit(spark, max_offers):
    rng = random.Random(2)
    placements = [
        ("large", rng.choice("ABCDE"), str(rng.randrange(40))) for _ in range(90)
    ]
    placements += [("tied", "B", "x"), ("tied", "A", "x"), ("tied", "C", "y")]
    df = create_local_dataframe(
        spark, placements, "group string, site string, item string"
    )
    assert collect_sorted(
        greedy_set_cover(df, max_offers)
    ) == reference_greedy_set_cover(placements)


def test_campaign_families_match_connected_components(spark, root):
    name_parts = {
        name: name.split("/")
        for (name,) in run_sql(root, "SELECT d_dataset FROM catalog_datasets")
        if name
    }
    edges = [
        (parts[2], ("primary", parts[1]))
        for parts in name_parts.values()
        if len(parts) > 2 and all(parts[1:3])
    ]
    expected = []
    for component in reference_connected_components(edges):
        campaigns = [node for node in component if isinstance(node, str)]
        dataset_count = sum(campaign in component for campaign, _ in edges)
        expected += [
            (campaign, min(campaigns), len(campaigns), dataset_count)
            for campaign in campaigns
        ]
    assert collect_sorted(campaign_families(spark, root)) == sorted(expected)


def test_primary_and_campaign_name_collision_does_not_merge_families(spark, tmp_path):
    root = write_tables(tmp_path, dataset(1, "/a/b/RAW"), dataset(2, "/b/c/RAW"))
    assert collect_sorted(campaign_families(spark, root)) == [
        ("b", "b", 1, 1),
        ("c", "c", 1, 1),
    ]


def test_site_centrality_matches_reference_pagerank(spark, root):
    placements = run_sql(
        root,
        "SELECT DISTINCT site, dataset FROM replicas WHERE today AND dataset IS NOT NULL",
    )
    scores = reference_pagerank(placements)
    datasets = group_into_sets(placements)
    expected = [
        (site, len(datasets[site]), pytest.approx(scores[site], rel=1e-9))
        for site in sorted(scores)
    ]
    assert collect_sorted(site_centrality(spark, root)) == expected


def assert_finds_approximate_nearest_neighbours(spark, root):
    site_sets = group_into_sets(
        run_sql(
            root,
            "SELECT campaign, site FROM replicas WHERE today AND campaign IS NOT NULL",
        )
    )
    site_sets = {
        campaign: sites for campaign, sites in site_sets.items() if len(sites) >= 3
    }
    rows = collect_sorted(similar_campaign_placement(spark, root))
    actual = {campaign: similarity for campaign, _, similarity in rows}
    assert len(actual) == len(rows)
    for campaign, neighbour, similarity in rows:
        assert (
            campaign != neighbour
            and similarity == jaccard(site_sets[campaign], site_sets[neighbour]) >= 0.5
        )

    exact = {
        a: max(
            (jaccard(site_sets[a], site_sets[b]) for b in site_sets if b != a),
            default=0,
        )
        for a in site_sets
    }
    within_tolerance = [
        actual.get(campaign, 0) >= best - 0.1
        for campaign, best in exact.items()
        if best >= 0.5
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_similar_placements(spark, root):
    assert_finds_approximate_nearest_neighbours(spark, root)


def test_similar_placements_among_many_campaigns(spark, large_root):
    assert_finds_approximate_nearest_neighbours(spark, large_root)


def test_splitting_skewed_lsh_buckets_preserves_recall(spark, tmp_path, many_tasks):
    rng = random.Random(4)
    placements = [rng.sample(range(16), rng.randint(2, 7)) for _ in range(200)] + [
        [1, 2, 3]
    ] * 100
    rows = [
        replica(f"T2_{site}", f"/p/c{i}/RAW")
        for i, sites in enumerate(placements)
        for site in sites
    ]
    assert_finds_approximate_nearest_neighbours(spark, write_tables(tmp_path, *rows))


@pytest.mark.parametrize("similarity", [0.05, 0.3, 0.5, 0.7, 0.9, 1.0])
def test_lsh_params_bound_false_negative_rate(similarity):
    bands, hashes = neighbours.compute_lsh_params(similarity)
    assert (1 - similarity**hashes) ** bands <= 0.01


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_finds_rare_matches_just_above_threshold(spark, seed):
    rng = random.Random(seed)
    sites = [f"T2_{i:03}" for i in range(160)]
    placements = {f"c{i}": rng.sample(sites, 60) for i in range(20_000)}
    for i in range(20):
        base_sites = placements[f"c{i}"]
        placements[f"twin{i}"] = base_sites[:42] + rng.sample(
            sorted(set(sites) - set(base_sites)), 18
        )
    df = create_local_dataframe(
        spark,
        zip(placements, map(sorted, placements.values())),
        "name string, sites array<string>",
    )
    matched = {
        name
        for name, *_ in collect_sorted(
            neighbours.find_nearest_neighbours(checkpoint_frame(df), sites, 0.5)
        )
    }
    assert (
        len(matched & {f"{prefix}{i}" for prefix in ("c", "twin") for i in range(20)})
        >= 36
    )
