"""Near-duplicate embedding detection using connected components of a cosine similarity graph built with NN-descent.

Identical vectors are deduplicated first, and dense clusters of near-duplicates are handled separately. In both cases
edges are only counted, so large groups are never expanded into pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    size,
    when,
    xxhash64,
)

from stowage.functions.numbers import null_to_zero
from stowage.llm.crowds import (
    CLUSTER_TILE_SIZE,
    cosine_similarity,
    find_dense_cluster_edges,
)
from stowage.llm.nn_descent import ROUNDING_ERROR, threshold_search
from stowage.operators.components import connected_components
from stowage.operators.joins import salted_join
from stowage.workspace import checkpoint_frame


def _to_float16_unit_vectors(embeddings: pa.Array) -> pa.Array:
    vectors = (
        embedding.values.to_numpy().astype(np.float64) for embedding in embeddings
    )
    scaled = (vector / np.abs(vector).max() for vector in vectors)
    normalized = (vector / np.sqrt(vector @ vector) for vector in scaled)
    return pa.array(
        [vector.astype(np.float16).tobytes() for vector in normalized], pa.binary()
    )


def _verify_edges(
    edges: DataFrame, unique_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Keep edges that meet the threshold in double precision, recomputing only those within rounding error of it."""
    is_clear_match = col("cosine") >= threshold + ROUNDING_ERROR
    borderline = edges.filter(~is_clear_match)
    for endpoint, alias in (("a", "x"), ("b", "y")):
        borderline = borderline.join(
            unique_vectors.selectExpr(f"node AS {endpoint}", f"embedding AS {alias}"),
            endpoint,
        )
    verified = borderline.filter(cosine_similarity("x", "y") >= threshold)
    return (
        edges.filter(is_clear_match)
        .select("a", "b")
        .unionByName(verified.select("a", "b"))
    )


def _node_id() -> Column:
    """Hash the label and embedding into a node id; null if the label is null or the embedding is invalid."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return when(is_valid, xxhash64("label", "embedding")).alias("node")


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    crowd_tile: int = CLUSTER_TILE_SIZE,
    **search_options,
) -> DataFrame:
    """Assign each row of ``vec_id``, ``embedding`` and ``label`` to a connected component of near-duplicates.

    Two vectors are neighbors if they have the same label and dimension and their double-precision cosine similarity
    is at least ``threshold``. The result contains only ``vec_id``, ``n_links`` (the number of neighboring rows),
    ``component_id`` (the smallest id in the component), ``kept`` (whether the row has that id) and the search's
    ``audited_recall``. Recall is null if the audited sample had no edges.

    A row has no neighbors if its label is null, or its vector is null, empty, zero, or has a null or non-finite
    element. Repeated rows count as duplicates of each other. Rows with a null id are matched as usual, but
    ``component_id`` is null only if the component has no other id. Empty input returns no rows. ``search_options``
    are passed to ``threshold_search``. Within a dense cluster, each task compares two tiles of about ``crowd_tile``
    vectors each.
    """
    vectors = embeddings.select("vec_id", "embedding", "label", _node_id())
    unique_vectors = checkpoint_frame(
        vectors.filter(col("node").isNotNull())
        .groupBy("node", xxhash64("label", size("embedding")).alias("space"))
        .agg(
            first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
        )
        .withColumn("unit", arrow_udf(_to_float16_unit_vectors, "binary")("embedding"))
    )
    search = threshold_search(
        checkpoint_frame(unique_vectors.select("node", "space", "unit")),
        threshold,
        **search_options,
    )
    edges = checkpoint_frame(_verify_edges(search.links, unique_vectors, threshold))

    nodes = unique_vectors.select("node", "first_id", "copies")
    directed_edges = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    neighbor_counts = directed_edges.join(
        nodes.selectExpr("node AS other", "copies AS partners"), "other"
    ).drop("other")
    if search.crowds is not None:
        clusters = checkpoint_frame(
            search.crowds.join(
                unique_vectors.select("node", "embedding", "copies"), "node"
            )
        )
        cluster_edges = checkpoint_frame(
            find_dense_cluster_edges(clusters, threshold, crowd_tile)
        )
        neighbor_counts = neighbor_counts.unionByName(cluster_edges.drop("root"))
        edges = edges.unionByName(cluster_edges.selectExpr("root AS a", "node AS b"))
    degrees = neighbor_counts.groupBy("node").agg(F.sum("partners").alias("partners"))
    members = checkpoint_frame(
        degrees.join(connected_components(edges), "node").join(nodes, "node")
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    connected = salted_join(members, component_ids, ["component"], "node").select(
        "node", "partners", "least_id"
    )

    assignments = salted_join(
        vectors.select("vec_id", "node"),
        nodes.join(connected, "node", "left"),
        ["node"],
        "vec_id",
        "left",
    )
    component_id = coalesce("least_id", "first_id", "vec_id")
    return assignments.select(
        "vec_id",
        (null_to_zero(col("copies") - 1) + null_to_zero("partners")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(search.recall).alias("audited_recall"),
    )
