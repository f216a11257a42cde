"""Connected components by iterative graph contraction.

Each task runs union-find on a bounded partition of the edges and assigns a root to each node. When partitions
assign different roots to the same node, edges between those roots form the next, smaller graph.
Edges are range-partitioned, so a star contracts in one step and only a very large one spans partitions. A node
is emitted once per partition regardless of its degree, so hubs cause no skew. Roots are chosen by a different hash
at each level, which shrinks even a long chain by a constant factor. The last level runs in a single partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, sort_array, struct, xxhash64

from stowage.operators.joins import salted_join
from stowage.workspace import checkpoint_frame

EDGES_PER_TASK = 500_000
ROWS_PER_BATCH = 10_000


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index reachable from each node, given undirected edges ``(left[i], right[i])``."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the root of each node in one partition of edges. The result is independent of edge order."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_tables(
        edges.select([end, f"rank_{end}"]).rename_columns(["node", "rank"])
        for end in "ab"
    )
    ranked = endpoints.group_by(["rank", "node"], use_threads=False).aggregate([])
    nodes = ranked.sort_by([("rank", "ascending"), ("node", "ascending")])[
        "node"
    ].combine_chunks()
    left, right = (pc.index_in(edges[end], nodes).to_numpy() for end in "ab")
    roots = nodes.take(find_component_roots(len(nodes), left, right))
    yield from pa.table({"node": nodes, "root": roots}).to_batches(ROWS_PER_BATCH)


def _hash_rank(node_col: str, level: int) -> Column:
    return xxhash64(lit(level), node_col)


def _find_partition_roots(edges: DataFrame, level: int) -> DataFrame:
    """Return each ``node`` with its local ``root``, once per edge partition it appears in."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.select(
        "a",
        "b",
        _hash_rank("a", level).alias("rank_a"),
        _hash_rank("b", level).alias("rank_b"),
    )
    return ranked.mapInArrow(_find_local_roots, f"node {node_type}, root {node_type}")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, given distinct, non-null undirected edges ``(a, b)``."""
    levels = []
    while (edge_count := edges.count()) > edges_per_task:
        level = len(levels)
        partitioned_edges = edges.repartitionByRange(
            edge_count // edges_per_task + 1, "a", "b"
        )
        sorted_roots = sort_array(
            collect_set(struct(_hash_rank("root", level), "root"))
        )["root"]
        nodes = checkpoint_frame(
            _find_partition_roots(partitioned_edges, level)
            .groupBy("node")
            .agg(sorted_roots.alias("roots"))
        )
        levels.append(nodes.selectExpr("node", "roots[0] AS component"))
        edges = nodes.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        ).distinct()

    labels = checkpoint_frame(
        _find_partition_roots(edges.repartition(1), len(levels))
    ).withColumnRenamed("root", "component")
    while levels:
        fine_labels = levels.pop()
        coarse_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        joined = salted_join(fine_labels, coarse_labels, ["component"], "node", "left")
        labels = checkpoint_frame(
            joined.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return labels
