"""Test embedding deduplication against a brute-force reference."""

import numpy as np
import pytest

from stowage.llm import nn_descent
from stowage.llm.crowds import find_dense_cluster_edges
from stowage.llm.embedding_dedup import find_embedding_duplicates
from stowage.llm.tables import SCHEMAS
from stowage.operators.bounded import create_local_dataframe
from tests.brute_force import reference_connected_components
from tests.checking import collect_sorted
from tests.llm.corpus import with_conflicting_columns

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings(spark, rows):
    return create_local_dataframe(spark, rows, SCHEMAS["embeddings"])


def generate_clustered_vectors(sizes, seed=0):
    """Generate clusters of the given sizes across two labels, with many cosine similarities near the threshold."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.standard_normal(32)
        + rng.uniform(0.03, 0.15) * rng.standard_normal((size, 32))
        for size in sizes
    ]
    vectors = [
        (vector.astype(np.float32).tolist(), n % 2)
        for n, cluster in enumerate(clusters)
        for vector in cluster
    ]
    return [
        (int(vec_id), *vector)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]


def reference_embedding_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = {
        vec_id: min(component)
        for component in reference_connected_components(
            ids[np.argwhere(adjacency)].tolist()
        )
        for vec_id in component
    }
    return sorted(
        (n, match_count - 1, component_ids[n], component_ids[n] == n)
        for n, match_count in zip(ids.tolist(), adjacency.sum(axis=1))
    )


def test_saturated_neighbour_lists_expand_to_find_all_edges_in_large_clusters(spark):
    rows = generate_clustered_vectors([600, 40, 12, *[2] * 150, *[1] * 600])
    rows += [(10_000 + n, *rows[700][1:]) for n in range(30)]
    assert collect_sorted(
        find_embedding_duplicates(make_embeddings(spark, rows), tile=200), *COLUMNS
    ) == reference_embedding_dedup(rows)


def test_edge_counts_are_exact_for_tight_loose_adjacent_and_star_clusters(spark):
    rng = np.random.default_rng(1)
    tight, loose, pair, star = 32**0.5 * np.eye(32)[:4]
    cluster_specs = [
        (tight, 0.01, 400),
        (tight, 0.1, 100),
        (loose, 0.13, 400),
        (star, 0, 1),
        (star, 0.135, 300),
    ]
    cluster_specs += [(pair, 0.005, 150), (pair + 0.2, 0.005, 150), (0, 1, 300)]
    vectors = np.vstack(
        [
            centre + stddev * rng.standard_normal((size, 32))
            for centre, stddev, size in cluster_specs
        ]
    )
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            np.vstack([vectors, vectors[::7]]).astype(np.float32).tolist()
        )
    ]
    assert collect_sorted(
        find_embedding_duplicates(make_embeddings(spark, rows), crowd_tile=100),
        *COLUMNS,
    ) == reference_embedding_dedup(rows)


def test_finds_edges_between_dense_clusters_in_different_buckets(spark, monkeypatch):
    def bucket_by_cluster(vectors, pass_number):
        return vectors.selectExpr(
            "node DIV 100 AS meeting", "node", "0 AS side", "true AS fresh"
        )

    monkeypatch.setattr(nn_descent, "_projection_meetings", bucket_by_cluster)
    angles = np.repeat(np.arccos(0.981) * np.array([0, 1, 6]), 100)
    vectors = np.column_stack(
        [
            np.cos(angles),
            np.sin(angles),
            1e-3 * np.random.default_rng(3).standard_normal((300, 6)),
        ]
    )
    rows = [
        (n, 0, vector.astype(np.float16).tobytes(), vector.tolist(), 1)
        for n, vector in enumerate(vectors)
    ]
    nodes = create_local_dataframe(
        spark,
        rows,
        "node bigint, space bigint, unit binary, embedding array<float>, copies bigint",
    )
    search = nn_descent.threshold_search(nodes.select("node", "space", "unit"), 0.98)
    degrees = (
        find_dense_cluster_edges(search.crowds.join(nodes, "node"), 0.98)
        .groupBy("node")
        .sum("partners")
    )
    assert collect_sorted(search.links) == []
    assert collect_sorted(degrees) == [(n, 199 if n < 200 else 99) for n in range(300)]


def test_large_near_duplicate_cluster_produces_one_row_per_vector(spark):
    vectors = np.eye(32)[0] + 0.005 * np.random.default_rng(2).standard_normal(
        (3000, 32)
    )
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float16
    )
    rows = [
        (n, 0, vector.tobytes(), vector.tolist(), 1)
        for n, vector in enumerate(unit_vectors)
    ]
    nodes = create_local_dataframe(
        spark,
        rows,
        "node bigint, space bigint, unit binary, embedding array<float>, copies bigint",
    )
    search = nn_descent.threshold_search(nodes.select("node", "space", "unit"), 0.98)
    assert collect_sorted(search.links) == []
    cluster_edges = find_dense_cluster_edges(
        search.crowds.join(nodes, "node"), 0.98, tile=100
    )
    assert collect_sorted(cluster_edges) == [(n, 2999, 0) for n in range(3000)]


def test_audit_detects_poor_initialization_and_nn_descent_recovers(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "PROJECTION_WINDOW", 8)
    monkeypatch.setattr(nn_descent, "PROJECTIONS_PER_PASS", 2)
    rows = generate_clustered_vectors([30] * 10)
    with pytest.raises(RuntimeError, match="recall"):
        find_embedding_duplicates(make_embeddings(spark, rows), max_passes=0)
    actual = collect_sorted(
        find_embedding_duplicates(make_embeddings(spark, rows)),
        "n_links",
        "audited_recall",
    )
    assert sum(n_links for n_links, _ in actual) >= 0.98 * sum(
        row[1] for row in reference_embedding_dedup(rows)
    )
    assert actual[0][1] >= 0.98


def make_sparse_duplicate_embeddings(spark, size, pair_starts):
    """Create random unit vectors where only each index in ``pair_starts`` matches the next, at cosine similarity 0.985."""
    vectors = np.random.default_rng(4).standard_normal((size, 32)) * (np.arange(32) > 0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for start in pair_starts:
        vectors[start + 1] = (
            0.985 * vectors[start] + np.sqrt(1 - 0.985**2) * np.eye(32)[0]
        )
    rows = [
        (n, 0, vector.astype(np.float16).tobytes()) for n, vector in enumerate(vectors)
    ]
    return create_local_dataframe(spark, rows, "node bigint, space bigint, unit binary")


def test_audit_sample_scales_with_table_size(spark, monkeypatch):
    def bucket_by_node(vectors, pass_number):
        return vectors.selectExpr(
            "node AS meeting", "node", "0 AS side", "true AS fresh"
        )

    monkeypatch.setattr(nn_descent, "_projection_meetings", bucket_by_node)
    monkeypatch.setattr(nn_descent, "PROBES_PER_BLOCK", 4, raising=False)
    with pytest.raises(RuntimeError, match="recall is 0.000"):
        nn_descent.threshold_search(
            make_sparse_duplicate_embeddings(spark, 1000, [900]),
            0.98,
            audit_queries=2,
            max_passes=0,
        )


def test_recall_is_none_and_projections_continue_when_audit_finds_no_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(nn_descent, "PROJECTION_WINDOW", 4)
    monkeypatch.setattr(nn_descent, "PROJECTIONS_PER_PASS", 4)
    vectors = make_sparse_duplicate_embeddings(spark, 2000, range(5, 2000, 10))
    search = nn_descent.threshold_search(vectors, 0.98, neighbours=1, audit_queries=2)
    assert search.links.count() >= 0.98 * 200
    assert search.recall is None


def test_invalid_vectors_have_no_edges_and_threshold_is_exact(spark):
    def make_vector_with_cosine(cosine):
        return [cosine, float(np.sqrt(1 - cosine**2))]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    rows = [(100 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(1, [1.0, 0.0], 0), (2, [3e38, 0.0], 0), (3, [1.0, 0.0, 0.0], 0)]
    rows += [(4, [1.0, 0.0], None), (5, [1.0, 0.0], None)]
    rows += [
        (6, [1.0, 0.0], 1),
        (7, make_vector_with_cosine(0.980001), 1),
        (8, [1.0, 0.0], 2),
        (9, make_vector_with_cosine(0.979999), 2),
    ]
    rows += [(10, [0.0, 1.0], 3), (10, [0.0, 1.0], 3), (None, [0.0, 1e-40], 3)]
    assert collect_sorted(
        find_embedding_duplicates(
            with_conflicting_columns(make_embeddings(spark, rows))
        ),
        *COLUMNS,
    ) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in (3, 4, 5)),
        (6, 1, 6, True),
        (7, 1, 6, False),
        *((vec_id, 0, vec_id, True) for vec_id in (8, 9)),
        *[(10, 2, 10, True)] * 2,
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 112)),
        (None, 2, 10, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(find_embedding_duplicates(make_embeddings(spark, []))) == []
