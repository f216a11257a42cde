"""Exact neighbor counts within dense clusters of similar vectors, without materializing a row per edge.

A cluster's core consists of the vectors within half the threshold angle of its centroid. By the triangle inequality
they are all neighbors of each other, so one sum covers a core of any size. The other members are compared with their
whole cluster, one pair of tiles at a time, and each tile pair emits only a count and a spanning edge per vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from stowage.operators.components import find_component_roots
from stowage.operators.joins import salted_join
from stowage.workspace import checkpoint_frame

CLUSTER_TILE_SIZE = 2048
# Added to the core's cosine threshold so that rounding error never determines whether an edge exists.
CORE_MARGIN = 1e-9


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def cosine_similarity(left: str, right: str) -> Column:
    """Compute the cosine similarity of two array columns in double precision; null if either is a zero vector."""
    return try_divide(
        _dot(left, right), sqrt(_dot(left, left)) * sqrt(_dot(right, right))
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    coordinates = members.select(
        "crowd", "embedding", sqrt(_dot("embedding", "embedding")).alias("norm")
    ).select("crowd", "norm", posexplode("embedding").alias("axis", "value"))
    centroids = (
        coordinates.groupBy("crowd", "axis")
        .agg(avg(try_divide("value", "norm")).alias("mean"))
        .groupBy("crowd")
        .agg(sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre"))
    )
    is_core = (
        cosine_similarity("embedding", "centre")
        >= math.sqrt((1 + threshold) / 2) + CORE_MARGIN
    )
    return (
        salted_join(members, centroids, ["crowd"], "node")
        .withColumn("core", is_core.eqNullSafe(True))
        .drop("centre")
    )


def _compare_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Compute each vector's neighbor count (``partners``) and component ``root`` within one tile or between two."""
    tile_pair = tile_pair.sort_by([("tile", "ascending"), ("node", "ascending")])
    tiles, nodes, copies = (
        tile_pair[name].to_numpy() for name in ("tile", "node", "copies")
    )
    vectors = (
        pc.list_flatten(tile_pair["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(nodes), -1)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    low = tile_pair["low"][0].as_py()
    high = tile_pair["high"][0].as_py()
    left = np.flatnonzero(tiles == low)
    right = np.flatnonzero(tiles == high)
    adjacency = vectors[left] @ vectors[right].T >= threshold
    src, dst = np.nonzero(np.triu(adjacency, 1) if low == high else adjacency)
    src, dst = left[src], right[dst]
    degrees = (
        np.bincount(src, copies[dst], len(nodes))
        + np.bincount(dst, copies[src], len(nodes))
    ).astype(np.int64)
    roots = nodes[find_component_roots(len(nodes), src, dst)]
    return pa.table({"node": nodes, "partners": degrees, "root": roots}).filter(
        degrees > 0
    )


def find_dense_cluster_edges(
    members: DataFrame, threshold: float, tile: int = CLUSTER_TILE_SIZE
) -> DataFrame:
    """Compute neighbor counts and spanning edges within each dense cluster.

    ``members`` has the columns ``crowd`` (the cluster id), ``node``, ``embedding`` and ``copies``. Each ``node`` with
    neighbors gets one or more output rows, whose ``partners`` sum to the total ``copies`` of those neighbors. The
    edges from ``node`` to ``root`` form the same connected components as the full edge set.
    """
    members = checkpoint_frame(_with_core_flag(members, threshold))
    is_core = col("core")
    cluster_stats = members.groupBy("crowd").agg(
        ceil(count_if(~is_core) / tile).alias("outer_tiles"),
        ceil(count_if(is_core) / tile).alias("core_tiles"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("node"))).alias("root"),
    )
    members = salted_join(members, cluster_stats, ["crowd"], "node")
    core_edges = (
        members.filter(is_core)
        .selectExpr("node", "core_copies - copies AS partners", "root")
        .filter("partners > 0")
    )

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, threshold)

    tile_edges = (
        members.selectExpr(
            "crowd",
            "node",
            "embedding",
            "copies",
            "if(core, outer_tiles + pmod(node, core_tiles), pmod(node, outer_tiles)) AS tile",
            "if(core, outer_tiles, outer_tiles + core_tiles) AS meetings",
        )
        .withColumn(
            "met", explode(expr("if(meetings > 0, sequence(0, meetings - 1), NULL)"))
        )
        .withColumns({"low": least("tile", "met"), "high": greatest("tile", "met")})
        .groupBy("crowd", "low", "high")
        .applyInArrow(compare_tile_pair, "node bigint, partners bigint, root bigint")
    )
    return core_edges.unionByName(tile_edges)
