"""Evaluate models on held-out data and check for data leakage."""

import math
from collections import Counter
from datetime import timedelta
from statistics import median

import numpy as np
import pandas as pd
import pytest

from stowage.models.file_sizes import file_size_model
from stowage.models.growth import site_growth_forecast
from stowage.models.recommendations import site_recommendations
from stowage.models.removals import replica_removal_model
from stowage.models.site_profiles import site_profile_clusters
from stowage.models.tiers import dataset_tier_classifier
from tests.brute_force import group_into_sets
from tests.checking import run_sql, sort_rows, collect_sorted
from tests.tables import DAY, dataset, file, replica, write_tables

CUTOFF = 1_467_331_200
EARLY, LATE = CUTOFF - 1, CUTOFF
FILES_WITH_TIER = """(SELECT f.*, d_creation_date, string_split(d_dataset, '/')[4] AS tier
    FROM catalog_files f JOIN catalog_datasets d ON d.inst = f.inst AND d_dataset_id = f_dataset_id)"""


def test_forecast_is_exact_for_small_trend_on_large_baseline(spark, tmp_path):
    rows = [
        replica(size=2**52 - days_ago, day=DAY - timedelta(days=days_ago))
        for days_ago in (0, 1, 5)
    ]
    forecast_df = site_growth_forecast(
        spark, write_tables(tmp_path, *rows, replica("T2_too_few"))
    )
    assert collect_sorted(forecast_df) == [("T2_A", 3, 2.0**52, 2.0**52 + 30)]


def test_sites_are_assigned_to_nearest_centroid(spark, root):
    sql = """SELECT site, tier, sum(block_bytes) FROM replicas
             WHERE today AND tier NOT NULL AND block_bytes > 0 GROUP BY ALL"""
    sizes = pd.DataFrame(run_sql(root, sql), columns=["site", "tier", "size"]).astype(
        {"size": float}
    )
    sizes = sizes.pivot(index="site", columns="tier", values="size").fillna(0)
    profiles = sizes.div(sizes.sum(axis=1), axis=0)

    rows = collect_sorted(site_profile_clusters(spark, root))
    assert [site for site, *_ in rows] == sorted(profiles.index)
    centroids = profiles.groupby({site: cluster for site, cluster, _ in rows}).mean()
    assert list(centroids.index) == list(range(min(4, len(profiles))))
    for site, cluster, distance in rows:
        distances = np.linalg.norm(centroids - profiles.loc[site], axis=1)
        assert distance == pytest.approx(
            distances[cluster]
        ) and distance == pytest.approx(distances.min())


def test_identical_profiles_share_cluster_with_few_sites(spark, tmp_path):
    rows = [
        replica("T2_A", size=1),
        replica("T2_B", size=9),
        replica("T2_C", "/p/c/USER"),
        replica("T2_D", size=0),
    ]
    clusters = dict(
        collect_sorted(
            site_profile_clusters(spark, write_tables(tmp_path, *rows)),
            "site",
            "cluster",
        )
    )
    assert (
        clusters.keys() == {"T2_A", "T2_B", "T2_C"}
        and clusters["T2_A"] == clusters["T2_B"] != clusters["T2_C"]
    )


def test_clusters_do_not_depend_on_partitioning(spark, sample_root, request):
    before = collect_sorted(site_profile_clusters(spark, sample_root))
    request.getfixturevalue("many_tasks")
    assert collect_sorted(site_profile_clusters(spark, sample_root)) == before


def test_predicts_positive_size_for_new_or_null_size_files(spark, root):
    sql = f"""SELECT DISTINCT inst, f_file_id, tier, f_file_size FROM {FILES_WITH_TIER}
              WHERE tier NOT NULL AND f_event_count > 0 AND f_creation_date NOT NULL
              AND (f_creation_date >= {CUTOFF} OR f_file_size IS NULL)"""
    rows = collect_sorted(file_size_model(spark, root))
    assert [row[:4] for row in rows] == sort_rows(run_sql(root, sql))
    assert all(0 < predicted < math.inf for *_, predicted in rows)


def test_file_size_median_relative_error_is_within_tolerance(spark, sample_root):
    rows = collect_sorted(
        file_size_model(spark, sample_root).where("actual_size > 0"),
        "actual_size",
        "predicted_size",
    )
    assert (
        len(rows) > 1000
        and median(abs(predicted / actual - 1) for actual, predicted in rows) <= 0.2
    )


def test_file_size_model_ignores_outliers_and_holdout_sizes(spark, tmp_path):
    training = [
        file(n, size=size, events=10, created=EARLY)
        for n, size in enumerate([1000, 1000, 10**12])
    ]
    holdout = [
        file(10 + n, dataset_id=1 + n % 2, size=5, events=3, created=LATE)
        for n in range(8)
    ]
    root = write_tables(
        tmp_path,
        dataset(1),
        dataset(2, "/p/c/UNSEEN"),
        *training,
        *[training[2]] * 5,
        *holdout,
    )
    assert [
        row.predicted_size for row in file_size_model(spark, root).collect()
    ] == pytest.approx([300] * 8, rel=0.01)


def test_predicts_known_tier_for_new_or_unlabelled_datasets(spark, root):
    sql = f"""SELECT DISTINCT inst, f_dataset_id, nullif(tier, '') AS known,
                  d_creation_date < {CUTOFF} AND known NOT NULL
              FROM {FILES_WITH_TIER} WHERE f_event_count > 0 AND f_file_size > 0 AND d_creation_date NOT NULL"""
    examples = run_sql(root, sql)
    rows = collect_sorted(dataset_tier_classifier(spark, root))
    assert [row[:3] for row in rows] == sort_rows(
        row[:3] for row in examples if not row[3]
    )
    assert {predicted for *_, predicted in rows} <= {
        tier for *_, tier, is_training in examples if is_training
    }


def test_tier_classifier_meets_accuracy_threshold(spark, large_root):
    rows = collect_sorted(
        dataset_tier_classifier(spark, large_root).where("tier IS NOT NULL"),
        "tier",
        "predicted_tier",
    )
    assert (
        len(rows) > 500
        and np.mean([tier == predicted for tier, predicted in rows]) >= 0.8
    )


@pytest.mark.parametrize(("first_created", "expected"), [(EARLY, "RAW"), (LATE, None)])
def test_classifier_with_one_or_no_training_examples(
    spark, tmp_path, first_created, expected
):
    datasets = [dataset(1, created=first_created), dataset(2, "/short", created=EARLY)]
    root = write_tables(
        tmp_path,
        *datasets,
        file(1, 1, size=50, events=5),
        file(2, 2, size=900, events=2),
    )
    assert (
        dict(
            collect_sorted(
                dataset_tier_classifier(spark, root), "dataset_id", "predicted_tier"
            )
        )[2]
        == expected
    )


def test_removal_model_labels_and_scores_every_placement(spark, root):
    sql = """SELECT site, dataset, NOT bool_or(snapshot_date = '2017-03-03') FROM replicas
             WHERE disk AND dataset NOT NULL GROUP BY ALL HAVING bool_or(today)"""
    rows = collect_sorted(replica_removal_model(spark, root))
    assert [row[:3] for row in rows] == sort_rows(run_sql(root, sql))
    assert all(0 <= score <= 1 for *_, score in rows)


def test_removal_model_meets_auc_threshold(spark, large_root):
    removed, score = map(
        np.array,
        zip(
            *collect_sorted(
                replica_removal_model(spark, large_root), "removed", "score"
            )
        ),
    )
    assert (np.sign(score[removed][:, None] - score[~removed]).mean() + 1) / 2 >= 0.68


def test_future_snapshots_do_not_leak_into_scores_or_recommendations(spark, tmp_path):
    def make_replicas(index, tier, day_offsets):
        name = f"/p{index}/c{index % 5}/{tier}"
        return [
            replica(f"T2_{index % 7}", name, day=DAY + timedelta(days=offset))
            for offset in day_offsets
        ]

    rows = [
        row
        for n in range(12)
        for row in make_replicas(n, "RAW", range(-2, 1))
        + make_replicas(n, "USER", range(-2, 1 - n % 3))
    ]
    root = write_tables(tmp_path, *rows)
    scores = dict(
        collect_sorted(replica_removal_model(spark, root), "dataset", "score")
    )
    recommendations = collect_sorted(site_recommendations(spark, root))
    assert scores["/p0/c0/USER"] > scores["/p0/c0/RAW"]

    write_tables(
        tmp_path,
        *(row for n in range(30) for row in make_replicas(n, "USER", range(1, 4))),
    )
    assert (
        dict(collect_sorted(replica_removal_model(spark, root), "dataset", "score"))
        == scores
    )
    assert collect_sorted(site_recommendations(spark, root)) == recommendations


def query_placements(root, date_operator):
    sql = "SELECT campaign, site FROM replicas WHERE disk AND campaign NOT NULL"
    return set(run_sql(root, f"{sql} AND snapshot_date {date_operator} '2017-02-28'"))


def test_recommends_up_to_five_new_sites_per_campaign(spark, root):
    known = group_into_sets(query_placements(root, "<="))
    sites = set().union(*known.values())
    rows = collect_sorted(site_recommendations(spark, root))
    expected = [
        (campaign, n + 1)
        for campaign in sorted(known)
        for n in range(min(5, len(sites - known[campaign])))
    ]
    assert [row[:2] for row in rows] == expected
    assert len(
        {
            (campaign, site)
            for campaign, _, site in rows
            if site in sites - known[campaign]
        }
    ) == len(rows)


def test_recommendations_outperform_popularity_baseline(spark, large_root):
    training = query_placements(large_root, "<=")
    holdout = query_placements(large_root, ">")
    popular_sites = [
        site for site, _ in Counter(sorted(site for _, site in training)).most_common()
    ]
    baseline = {
        (campaign, site)
        for campaign, existing_sites in group_into_sets(training).items()
        for site in [site for site in popular_sites if site not in existing_sites][:5]
    }
    recommended = set(
        collect_sorted(site_recommendations(spark, large_root), "campaign", "site")
    )
    assert len(recommended & holdout) >= 1.8 * len(baseline & holdout) > 0
