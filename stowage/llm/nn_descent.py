"""Find all vector pairs above a cosine similarity threshold with NN-descent (Dong, Charikar and Li, 2011).

Every vector keeps a list of its nearest neighbours so far. The lists are initialised from random projections and
refined in passes, on the principle that a neighbour's neighbour is likely to be a neighbour: a node's forward and
reverse neighbours form a candidate group (the ``meeting`` column) and are compared pairwise in one task. A list whose
entries all reach the threshold is saturated, and grows to hold every candidate that reaches it, so no edge is evicted.

Neighbour lists would grow quadratically for a large group of near-duplicates. A node that overflows even the enlarged
list is therefore marked ``crowded``, and from then on keeps only cluster edges, which record connectivity. Crowded
nodes and those close to them are returned as dense clusters (the ``crowd`` column), whose internal edges the caller
counts exactly. Each cluster is covered with balls and absorbs every vector and cluster within the threshold of a
ball, so its edges never depend on which pairs happened to be compared.

After each pass, recall is audited against a brute-force search for at least 1% of the vectors. Passes continue until
they add almost no edges and the target recall is met; while it is not, new projections are added. The audit is
inconclusive when edges are rare, so in that case projections are added until the expected recall for the largest
space reaches the target.

The search runs on half-precision unit vectors, which cuts the shuffled bytes to a quarter. A candidate group of more
than ``TILE_SIZE`` vectors is split into tiles, so no task holds more than a few tiles.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    row_number,
    when,
    xxhash64,
)

from stowage.functions.numbers import null_to_zero, integer_divide
from stowage.operators.components import connected_components, find_component_roots
from stowage.operators.joins import salted_join
from stowage.operators.ranking import with_position
from stowage.workspace import checkpoint_frame

log = logging.getLogger(__name__)

# Upper bound on the cosine error caused by rounding unit vectors to half precision.
ROUNDING_ERROR = 0.002
TILE_SIZE = 512
PROJECTION_WINDOW = 256
PROJECTIONS_PER_PASS = 6
ROWS_PER_STEP = 1 << 16
PROBES_PER_BLOCK = 4096
# Maximum sampling stride: at least one in this many vectors is audited, regardless of input size.
AUDIT_STRIDE = 100
# An audit is conclusive if a search at exactly the target recall would be expected to miss this many queries.
CONCLUSIVE_MISSES = 3
# The search has converged when a pass adds edges to at most this fraction of the linked vectors.
CONVERGENCE_THRESHOLD = 0.002
# Stored in the cosine column to mark a cluster edge.
CLUSTER_EDGE_SENTINEL = 2.0
# Dot products of the same rounded vectors differ by less than this, regardless of summation order.
SUMMATION_TOLERANCE = 1e-6


class SearchResult(NamedTuple):
    """The result of a search, with its audited ``recall`` and the number of ``passes``.

    ``crowds`` maps each ``node`` in a dense cluster to its cluster id, ``crowd``, and is None if there are no clusters.
    ``links`` holds all edges that are not internal to a cluster, as ``a < b`` with their rounded ``cosine``.
    """

    links: DataFrame
    crowds: DataFrame | None
    recall: float | None
    passes: int


class _NeighbourListPolicy(NamedTuple):
    """Lists hold ``neighbours`` entries, plus any that reach ``floor``, until they exceed ``max_neighbours``."""

    floor: float
    neighbours: int
    max_neighbours: int


def _decode_unit_vectors(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        np.frombuffer(b"".join(encoded.to_pylist()), np.float16)
        .reshape(len(encoded), -1)
        .astype(np.float32)
    )


def _group_by_space(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(space, nodes, vectors)`` for each space in the rows."""
    rows = rows.sort_by("space")
    spaces, starts = np.unique(rows["space"].to_numpy(), return_index=True)
    for space, (start, end) in zip(spaces.tolist(), pairwise([*starts, rows.num_rows])):
        yield space, rows["node"][start:end].to_numpy(), _decode_unit_vectors(
            rows["unit"][start:end]
        )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], projections: range
) -> Iterator[pa.RecordBatch]:
    hyperplanes = {}
    for batch in batches:
        for space, nodes, vectors in _group_by_space(batch):
            for projection in projections:
                shape = (vectors.shape[1], 64)
                if (projection, shape) not in hyperplanes:
                    hyperplanes[projection, shape] = np.random.default_rng(
                        projection
                    ).standard_normal(shape)
                signature = (
                    np.packbits(vectors @ hyperplanes[projection, shape] > 0)
                    .view(">i8")
                    .astype(np.int64)
                )
                ordering = np.full(len(nodes), space ^ projection)
                yield pa.record_batch(
                    {"ordering": ordering, "signature": signature, "node": nodes}
                )


def _projection_meetings(vectors: DataFrame, pass_number: int) -> DataFrame:
    """Build candidate groups from vectors that are adjacent when sorted by random hyperplane signature."""
    projections = range(
        pass_number * PROJECTIONS_PER_PASS, (pass_number + 1) * PROJECTIONS_PER_PASS
    )
    schema = "ordering bigint, signature bigint, node bigint"
    signatures = vectors.mapInArrow(
        lambda batches: _compute_signatures(batches, projections), schema
    )
    group_id = xxhash64("ordering", integer_divide("position", PROJECTION_WINDOW))
    return with_position(signatures, ["ordering", "signature", "node"]).select(
        group_id.alias("meeting"),
        "node",
        lit(0).alias("side"),
        lit(True).alias("fresh"),
    )


def _build_candidate_groups(
    graph: DataFrame, node_stats: DataFrame, min_cosine: float, tile: int
) -> DataFrame:
    """Build candidate groups from each node's forward and reverse neighbours.

    The nodes of a clique all list each other. Their lists are merged under the smallest node id, the hub, so the
    clique is compared once rather than once per member. Dense cluster members are not merged, so a whole cluster
    never becomes one group.
    """
    entries = graph.join(
        node_stats.filter("NOT crowded").select("node", "hub", "in_crowd"), "node"
    )
    forward = entries.selectExpr(
        "if(in_crowd, node, hub) AS hub", "explode(array(node, other)) AS node", "fresh"
    )
    below_threshold = entries.filter((col("cosine") < min_cosine) & ~col("in_crowd"))
    reverse = below_threshold.selectExpr("other AS hub", "node", "fresh")
    members = checkpoint_frame(
        forward.unionByName(reverse)
        .groupBy("hub", "node")
        .agg(F.max("fresh").alias("fresh"))
    )
    tile_counts = (
        members.groupBy("hub")
        .agg(ceil(count("*") / tile).cast("int").alias("tiles"))
        .filter("tiles > 1")
    )
    return (
        members.join(tile_counts, "hub", "left")
        .selectExpr(
            "*",
            "pmod(hash(node), nvl(tiles, 1)) AS own",
            "explode(sequence(0, nvl(tiles, 1) - 1)) AS met",
        )
        .withColumn(
            "meeting", expr("xxhash64(hub, least(own, met), greatest(own, met))")
        )
        .selectExpr("meeting", "node", "int(sign(own - met)) AS side", "fresh")
    )


def _iter_candidate_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the columns of each candidate group. The batches must be sorted by ``meeting``."""
    partial_group = None
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if partial_group:
            columns = {
                name: np.concatenate([partial_group[name], column])
                for name, column in columns.items()
            }
        starts = [
            0,
            *(np.flatnonzero(columns["meeting"][1:] != columns["meeting"][:-1]) + 1),
        ]
        for start, end in pairwise(starts):
            yield {name: column[start:end] for name, column in columns.items()}
        partial_group = {name: column[starts[-1] :] for name, column in columns.items()}
    if partial_group:
        yield partial_group


def _build_cluster_edges(
    nodes: np.ndarray, adjacency: np.ndarray, was_crowded: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Connect each crowded node to its component root. A root gets a self-loop only if it is newly crowded."""
    roots = nodes[find_component_roots(len(nodes), *np.nonzero(adjacency))]
    needs_edge = (roots != nodes) | ~was_crowded
    return (
        nodes[needs_edge],
        roots[needs_edge],
        np.full(needs_edge.sum(), CLUSTER_EDGE_SENTINEL, np.float32),
    )


def _propose_neighbours(
    group: dict[str, np.ndarray], policy: _NeighbourListPolicy
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the candidates that qualify for each member's list with their cosines, or its cluster edge if crowded."""
    min_cosine, neighbours, max_neighbours = policy
    nodes = group["node"]
    side = group["side"]
    is_new = group["fresh"]
    vectors = (
        np.frombuffer(b"".join(group["unit"]), np.float16)
        .reshape(len(nodes), -1)
        .astype(np.float32)
    )
    cosines = vectors @ vectors.T
    # Skip pairs of old members (already compared) and same-tile pairs (compared in that tile's own group).
    cosines[~(is_new[:, None] | is_new) | (side[:, None] * side > 0)] = -np.inf
    np.fill_diagonal(cosines, -np.inf)
    cutoff = np.nextafter(group["worst"], np.float32(np.inf))
    if len(nodes) > neighbours:
        cutoff = np.maximum(
            cutoff, np.partition(cosines, -neighbours, axis=1)[:, -neighbours]
        )
    adjacency = cosines >= min_cosine
    is_crowded = group["crowded"] | (adjacency.sum(axis=1) > max_neighbours)
    src, dst = np.nonzero(
        cosines >= np.where(is_crowded, np.inf, np.minimum(cutoff, min_cosine))[:, None]
    )
    yield nodes[src], nodes[dst], cosines[src, dst]
    if is_crowded.any():
        yield _build_cluster_edges(
            nodes[is_crowded],
            adjacency[np.ix_(is_crowded, is_crowded)],
            group["crowded"][is_crowded],
        )


def _run_local_joins(
    batches: Iterable[pa.RecordBatch], policy: _NeighbourListPolicy
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*buffer)],
            ["node", "other", "cosine"],
        )

    for group in _iter_candidate_groups(batches):
        for entries in (
            _propose_neighbours(group, policy) if group["fresh"].any() else ()
        ):
            buffer.append(entries)
            num_rows += len(entries[0])
        if num_rows + len(buffer) >= ROWS_PER_STEP:
            yield build_batch()
            buffer, num_rows = [], 0
    if buffer:
        yield build_batch()


def _refine_graph(
    graph: DataFrame | None,
    groups: DataFrame,
    members: DataFrame,
    policy: _NeighbourListPolicy,
) -> DataFrame:
    """Run the local joins and return the updated lists as ``node``, ``other``, ``cosine`` and ``fresh`` (new entry)."""
    entries = (
        groups.join(members.select("node", "unit", "worst", "crowded"), "node")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "node")
        .mapInArrow(
            lambda batches: _run_local_joins(batches, policy),
            "node bigint, other bigint, cosine float",
        )
        .withColumn("fresh", lit(True))
    )
    if graph is not None:
        entries = entries.unionByName(graph.withColumn("fresh", lit(False)))
    ranked = (
        entries.repartition("node")
        .groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("node").orderBy(desc("cosine"), "other")
            ),
        )
    )
    # Keep entries beyond the top k that still reach the threshold, so that saturated lists grow.
    return checkpoint_frame(
        ranked.filter(
            (col("rank") <= policy.neighbours) | (col("cosine") >= policy.floor)
        ).drop("rank")
    )


def _summarise_neighbour_lists(
    graph: DataFrame, threshold: float, policy: _NeighbourListPolicy
) -> DataFrame:
    """Return one row of neighbour list statistics per node. At this stage only ``crowded`` nodes are ``in_crowd``."""
    is_edge = col("cosine") >= policy.floor
    is_crowded = (F.max("cosine") == CLUSTER_EDGE_SENTINEL) | (
        count_if(is_edge) > policy.max_neighbours
    )
    return graph.groupBy("node").agg(
        when(count("*") >= policy.neighbours, F.min("cosine")).alias("worst"),
        least("node", F.min(when(is_edge, col("other")))).alias("hub"),
        count_if(col("cosine") >= threshold - SUMMATION_TOLERANCE).alias("found"),
        (F.max(is_edge) & ~is_crowded).alias("linked"),
        (F.max(is_edge & col("fresh")) & ~is_crowded).alias("gained"),
        is_crowded.alias("crowded"),
        is_crowded.alias("in_crowd"),
    )


def _filter_two_hop_edges(graph: DataFrame, min_cosine: float) -> DataFrame:
    """Keep cluster edges and entries whose endpoints are close enough to both have an edge to the same vector."""
    return graph.filter(col("cosine") >= math.cos(2 * math.acos(max(min_cosine, 0))))


def _flag_border_nodes(
    node_stats: DataFrame, graph: DataFrame, min_cosine: float
) -> DataFrame:
    """Also set ``in_crowd`` for nodes that may have an edge to a neighbour that a crowded node no longer lists."""
    crowded_nodes = node_stats.filter("crowded").selectExpr("node AS other")
    border_edges = salted_join(
        _filter_two_hop_edges(graph, min_cosine),
        crowded_nodes,
        ["other"],
        "node",
        "left_semi",
    )
    border_nodes = border_edges.select("node", lit(True).alias("fringe")).distinct()
    return (
        node_stats.join(border_nodes, "node", "left")
        .withColumn("in_crowd", nvl("fringe", "crowded"))
        .drop("fringe")
    )


def _get_distinct_edges(entries: DataFrame, min_cosine: float) -> DataFrame:
    """Return deduplicated undirected edges, regardless of which endpoint lists them."""
    endpoints = least("node", "other").alias("a"), greatest("node", "other").alias("b")
    return (
        entries.filter(col("cosine") >= min_cosine)
        .groupBy(*endpoints)
        .agg(F.max("cosine").alias("cosine"))
    )


def _compare_probes_to_all(
    probes: DataFrame, vectors: DataFrame, compare: Callable, schema: str
) -> DataFrame:
    """Compare each probe with all vectors in its ``space`` using ``compare(probes, nodes, matrix)``.

    The probes are broadcast in blocks, and each task holds one block.
    """
    probes = checkpoint_frame(probes)
    num_blocks = probes.count() // PROBES_PER_BLOCK + 1

    def scan_block(block: int) -> DataFrame:
        block_probes = probes.filter(
            pmod(F.hash(*probes.columns), lit(num_blocks)) == block
        )
        broadcast_probes = vectors.sparkSession.sparkContext.broadcast(
            block_probes.toArrow()
        )

        def compare_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            spaces = broadcast_probes.value["space"].to_numpy()
            for batch in batches:
                for space, nodes, matrix in _group_by_space(batch):
                    if (in_space := spaces == space).any():
                        yield from compare(
                            broadcast_probes.value.filter(in_space), nodes, matrix
                        )

        return vectors.mapInArrow(compare_batches, schema)

    return reduce(DataFrame.unionByName, map(scan_block, range(num_blocks)))


def _normalise_vectors(matrix: np.ndarray) -> np.ndarray:
    matrix_f64 = matrix.astype(np.float64)
    return matrix_f64 / np.linalg.norm(matrix_f64, axis=-1, keepdims=True)


def _build_covering_balls(
    batches: Iterable[pa.RecordBatch], angle: float
) -> Iterator[pa.RecordBatch]:
    """Cover each cluster with balls. Any vector within ``angle`` of a member has cosine >= ``reach`` to a centre."""
    for batch in batches:
        balls = []
        cluster_ids, starts = np.unique(batch["crowd"].to_numpy(), return_index=True)
        for cluster_id, (start, end) in zip(
            cluster_ids.tolist(), pairwise([*starts, batch.num_rows])
        ):
            space = batch["space"][start].as_py()
            pending = [
                _normalise_vectors(_decode_unit_vectors(batch["unit"][start:end]))
            ]
            while pending:
                members = pending.pop()
                vector_sum = members.sum(axis=0)
                centre = (
                    _normalise_vectors(vector_sum) if vector_sum.any() else members[0]
                )
                cosines = members @ centre
                radius = math.acos(np.clip(cosines.min(), -1, 1))
                if radius <= angle:
                    cutoff = (
                        math.cos(min(radius + angle, math.pi)) - SUMMATION_TOLERANCE
                    )
                    balls.append(
                        {
                            "crowd": cluster_id,
                            "space": space,
                            "centre": centre.tobytes(),
                            "reach": cutoff,
                        }
                    )
                else:
                    # Bisect: one ball around an elongated cluster would include many vectors far from every member.
                    farthest = members[cosines.argmin()]
                    split_mask = (
                        members @ (farthest - members[(members @ farthest).argmin()])
                        > 0
                    )
                    pending += [members[split_mask], members[~split_mask]]
        yield pa.RecordBatch.from_pylist(balls)


def _expand_dense_clusters(
    clusters: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Merge each cluster with every vector and cluster it could have an edge to under the triangle inequality."""
    angle = math.acos(max(min_cosine, -1))
    balls = (
        checkpoint_frame(clusters.join(vectors, "node"))
        .repartitionByRange("crowd", "node")
        .sortWithinPartitions("crowd", "node")
        .mapInArrow(
            lambda batches: _build_covering_balls(batches, angle),
            "crowd bigint, space bigint, centre binary, reach double",
        )
    )

    def find_nodes_in_range(
        balls: pa.Table, nodes: np.ndarray, matrix: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        balls = balls.sort_by("crowd")
        cluster_ids, cluster_starts = np.unique(
            balls["crowd"].to_numpy(), return_index=True
        )
        centres = np.frombuffer(b"".join(balls["centre"].to_pylist())).reshape(
            balls.num_rows, -1
        )
        for start in range(0, len(nodes), TILE_SIZE):
            in_range = (
                centres @ _normalise_vectors(matrix[start : start + TILE_SIZE]).T
                >= balls["reach"].to_numpy()[:, None]
            )
            cluster_idx, node_idx = np.nonzero(
                np.logical_or.reduceat(in_range, cluster_starts)
            )
            yield pa.record_batch(
                {"a": cluster_ids[cluster_idx], "b": nodes[start + node_idx]}
            )

    edges = checkpoint_frame(
        _compare_probes_to_all(
            balls, vectors, find_nodes_in_range, "a bigint, b bigint"
        ).distinct()
    )
    return connected_components(edges).withColumnRenamed("component", "crowd")


def _get_edges_and_clusters(
    graph: DataFrame, node_stats: DataFrame, vectors: DataFrame, min_cosine: float
) -> tuple[DataFrame, DataFrame]:
    members = node_stats.filter("in_crowd").select("node")
    member_edges = _filter_two_hop_edges(graph, min_cosine).join(members, "node")
    internal_edges = salted_join(
        member_edges,
        members.selectExpr("node AS other"),
        ["other"],
        "node",
        "left_semi",
    )
    edges = internal_edges.filter("node != other").selectExpr("other AS a", "node AS b")
    components = connected_components(
        checkpoint_frame(
            edges.unionByName(members.selectExpr("node AS a", "node AS b"))
        )
    )
    clusters = _expand_dense_clusters(
        components.withColumnRenamed("component", "crowd"), vectors, min_cosine
    )

    entries = graph.filter(col("cosine") >= min_cosine).join(clusters, "node", "left")
    other_clusters = clusters.selectExpr("node AS other", "crowd AS other_crowd")
    labelled_edges = salted_join(
        entries.filter(col("cosine") != CLUSTER_EDGE_SENTINEL),
        other_clusters,
        ["other"],
        "node",
        "left",
    )
    return (
        _get_distinct_edges(
            labelled_edges.filter("(crowd = other_crowd) IS NOT TRUE"), min_cosine
        ),
        clusters,
    )


def _sample_exact_degrees(
    vectors: DataFrame, threshold: float, stride: int
) -> DataFrame:
    """Compute the exact degree (``links``) of one in ``stride`` nodes, omitting nodes with no edges.

    Node ids are hashes, so the sample is unbiased.
    """

    def count_edges(
        queries: pa.Table, nodes: np.ndarray, matrix: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        query_nodes = queries["node"].to_numpy()
        query_matrix = _decode_unit_vectors(queries["unit"])
        degrees = -np.isin(query_nodes, nodes).astype(np.int64)
        for start in range(0, len(nodes), TILE_SIZE):
            degrees += (
                query_matrix @ matrix[start : start + TILE_SIZE].T >= threshold
            ).sum(axis=1)
        yield pa.record_batch(
            {"node": query_nodes[degrees > 0], "links": degrees[degrees > 0]}
        )

    counts = _compare_probes_to_all(
        vectors.filter(col("node") % stride == 0),
        vectors,
        count_edges,
        "node bigint, links bigint",
    )
    return checkpoint_frame(counts.groupBy("node").agg(F.sum("links").alias("links")))


def _collision_probability(size: int, threshold: float) -> float:
    """Estimate the probability that one projection puts a pair at the threshold in the same window.

    Assumes ``size`` uniformly distributed vectors. The pair must share a signature prefix, and no window boundary
    may fall between the two within that prefix's bucket.
    """
    prefix_lengths = np.arange(65)
    same_bucket_prob = (
        1 - math.acos(np.clip(threshold, -1, 1)) / math.pi
    ) ** prefix_lengths
    rows_apart = 1 + size / 2.0**prefix_lengths / 3
    return float(np.max(same_bucket_prob * (1 - rows_apart / PROJECTION_WINDOW)))


def _estimate_recall(
    exact_degrees: DataFrame, node_stats: DataFrame
) -> tuple[float | None, int]:
    """Return the mean recall and the count of audit queries that have edges and are outside dense clusters.

    Cluster members get all their edges from ``_expand_dense_clusters``. Including them would hide pairs missed elsewhere.
    """
    audited = exact_degrees.join(node_stats, "node", "left").filter(
        "in_crowd IS NOT TRUE"
    )
    query_recall = least(null_to_zero("found") / col("links"), lit(1.0))
    return audited.agg(avg(query_recall), count("*")).first()


def threshold_search(
    vectors: DataFrame,
    threshold: float,
    neighbours: int = 8,
    max_neighbours: int = 64,
    target_recall: float = 0.98,
    audit_queries: int = 2048,
    max_passes: int = 20,
    tile: int = TILE_SIZE,
) -> SearchResult:
    """Find similar pairs per space among rows of ``node`` (a unique hash), ``space`` and ``unit`` (float16 bytes).

    Edges have a cosine of at least ``threshold - ROUNDING_ERROR``; the caller verifies borderline pairs. Unsaturated
    lists have ``neighbours`` entries, and a node with more than ``max_neighbours`` edges is marked ``crowded``. About
    ``audit_queries`` nodes are audited, or one in ``AUDIT_STRIDE`` if that is more. If no audited node outside the
    dense clusters has an edge, the recall is None, unless every node was audited. Raises ``RuntimeError`` if
    ``target_recall`` is not reached within ``max_passes``.
    """
    min_cosine = threshold - ROUNDING_ERROR
    policy = _NeighbourListPolicy(min_cosine, neighbours, max_neighbours)
    default_stats = {"worst": lit(-2.0).cast("float"), "crowded": lit(False)}
    num_vectors, max_space_size = (
        vectors.groupBy("space")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    stride = min(max(num_vectors // max(audit_queries, 1), 1), AUDIT_STRIDE)
    exact_degrees = _sample_exact_degrees(vectors, threshold, stride)
    miss_prob = 1 - _collision_probability(max_space_size, threshold)
    num_projections = PROJECTIONS_PER_PASS
    graph = _refine_graph(
        None,
        _projection_meetings(vectors, 0),
        vectors.withColumns(default_stats),
        policy,
    )

    for passes in range(max_passes + 1):
        node_stats = checkpoint_frame(
            _summarise_neighbour_lists(graph, threshold, policy)
        )
        num_linked, num_updated, num_crowded = node_stats.agg(
            *map(count_if, ("linked", "gained", "crowded"))
        ).first()
        if num_crowded:
            node_stats = checkpoint_frame(
                _flag_border_nodes(node_stats, graph, min_cosine)
            )
        recall, num_audited = _estimate_recall(exact_degrees, node_stats)
        if recall is None and stride == 1:
            recall = 1.0
        log.info(
            "pass %d: %d of %d linked vectors gained a link; audited recall %s",
            passes,
            num_updated,
            num_linked,
            recall,
        )
        is_conclusive = (
            stride == 1 or num_audited * (1 - target_recall) >= CONCLUSIVE_MISSES
        )
        expected_recall = 1.0 if is_conclusive else 1 - miss_prob**num_projections
        conservative_recall = (
            expected_recall if recall is None else min(recall, expected_recall)
        )
        has_converged = passes > 0 and num_updated <= CONVERGENCE_THRESHOLD * num_linked
        if conservative_recall >= target_recall and (
            has_converged or passes == max_passes
        ):
            if num_crowded:
                return SearchResult(
                    *_get_edges_and_clusters(graph, node_stats, vectors, min_cosine),
                    recall,
                    passes,
                )
            return SearchResult(
                _get_distinct_edges(graph, min_cosine), None, recall, passes
            )
        if passes < max_passes:
            groups = _build_candidate_groups(graph, node_stats, min_cosine, tile)
            if conservative_recall < target_recall:
                num_projections += PROJECTIONS_PER_PASS
                groups = groups.unionByName(_projection_meetings(vectors, passes + 1))
            filled_stats = {
                name: coalesce(name, default) for name, default in default_stats.items()
            }
            graph = _refine_graph(
                graph,
                groups,
                vectors.join(node_stats, "node", "left").withColumns(filled_stats),
                policy,
            )
    raise RuntimeError(
        f"recall is {conservative_recall:.3f} after {max_passes} passes; allow more passes or more neighbours"
    )
