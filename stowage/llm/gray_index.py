"""Hamming-distance similarity join on 64-bit fingerprints, using a hierarchical index in Gray code order.

Adjacent fingerprints in Gray code order share most of their leading bits. Consecutive fingerprints are grouped into
nodes, and consecutive nodes into parents. Each node stores the bit positions on which all its members agree
(``mask``) and their values (``bits``). The index is self-joined top-down: once the shared bits of two nodes differ
by more than the maximum distance, all pairs of their members are pruned (Tang et al., "Efficient processing of
Hamming-distance-based similarity-search queries over MapReduce", 2015).

By the pigeonhole principle, two matching fingerprints are within half the maximum distance in at least one 32-bit
half. The index is therefore built twice, once with each half in the high bits, and allows only half the distance
there. This loses no matches and reduces the comparisons per node from O(log^3 n) to O(log n).

The upper levels are DataFrames, down to fixed-size blocks of fingerprints. Tasks search the lower levels one block
pair at a time, so dense clusters are distributed across tasks like any other range and do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    shiftrightunsigned,
    sort_array,
    struct,
)

from stowage.functions.numbers import integer_divide
from stowage.operators.components import find_component_roots
from stowage.operators.ranking import with_position
from stowage.workspace import checkpoint_frame

FINGERPRINTS_PER_BLOCK = 8192
UPPER_FANOUT = 64
NODE_PAIRS_PER_STEP = 1 << 14


def _build_blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Group Gray-ordered ``codes`` into one block per ``node``. ``swapped`` codes have their halves exchanged."""
    ranked = fingerprints.selectExpr(
        "fingerprint", "explode(array(false, true)) AS swapped"
    ).selectExpr(
        "swapped",
        "if(swapped, shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32), fingerprint) AS code",
    )
    ranked = ranked.withColumn("gray_rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    numbered = with_position(ranked, ["gray_rank"], ["swapped"])
    return numbered.groupBy(
        "swapped", integer_divide(col("position") - 1, block_size).alias("node")
    ).agg(
        expr("bit_and(code) | ~bit_or(code) AS mask"),
        expr("bit_and(code) AS bits"),
        sort_array(collect_list(struct("position", "code")))["code"].alias("codes"),
    )


def _build_parent_level(level: DataFrame, fanout: int) -> DataFrame:
    return level.groupBy("swapped", integer_divide("node", fanout).alias("node")).agg(
        expr("bit_and(mask) & (bit_and(bits) | ~bit_or(bits)) AS mask"),
        expr("bit_and(bits) AS bits"),
        collect_list(struct("node", "mask", "bits")).alias("children"),
    )


def _join_pair_values(pairs: DataFrame, level: DataFrame, column: str) -> DataFrame:
    """Join ``column`` onto nodes ``a`` and ``b`` of each pair, as ``<column>_a`` and ``<column>_b``."""
    for side in "ab":
        nodes = level.selectExpr(
            "swapped", f"node AS {side}", f"{column} AS {column}_{side}"
        )
        pairs = pairs.join(nodes, ["swapped", side])
    return pairs


def _may_be_within_distance(a: Column, b: Column, max_distance: int) -> Column:
    diff_bits = (
        a["bits"].bitwiseXOR(b["bits"]).bitwiseAND(a["mask"]).bitwiseAND(b["mask"])
    )
    high_diff_bits = shiftrightunsigned(diff_bits, 32)
    return (bit_count(diff_bits) <= max_distance) & (
        bit_count(high_diff_bits) <= max_distance // 2
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, block_count: int, max_distance: int, fanout: int
) -> DataFrame:
    """Return the block pairs ``a <= b`` that are not pruned by the upper index levels."""
    levels = [_build_parent_level(blocks, fanout)]
    while fanout ** len(levels) < block_count:
        levels[-1] = checkpoint_frame(levels[-1])
        levels.append(_build_parent_level(levels[-1], fanout))

    parent_pairs = levels.pop().selectExpr(
        "swapped", "children AS children_a", "children AS children_b"
    )
    while True:
        pairs = (
            parent_pairs.select(
                "swapped", explode("children_a").alias("a"), "children_b"
            )
            .select("swapped", "a", explode("children_b").alias("b"))
            .filter(
                (col("a.node") <= col("b.node"))
                & _may_be_within_distance(col("a"), col("b"), max_distance)
            )
            .selectExpr("swapped", "a.node AS a", "b.node AS b")
        )
        if not levels:
            return pairs
        parent_pairs = _join_pair_values(pairs, levels.pop(), "children")


def _build_lower_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the masks and bits of a binary tree from leaves to root. ``len(codes)`` must be a power of two."""
    levels = [(np.full_like(codes, ~np.uint64(0)), codes)]
    while len(levels[-1][0]) > 1:
        mask, bits = levels[-1]
        levels.append(
            (mask[::2] & mask[1::2] & ~(bits[::2] ^ bits[1::2]), bits[::2] & bits[1::2])
        )
    return levels


def _find_component_roots(
    codes: np.ndarray, is_valid: np.ndarray, same_block: bool, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each code's connected component.

    Considers all pairs if ``same_block``, otherwise only pairs across the two halves of the array. ``is_valid`` is
    false for padding. Node pairs already in one component are skipped, which saves most of the work in dense clusters.
    """
    levels = _build_lower_levels(codes)
    roots = np.arange(len(codes))
    # Per level, the component root shared by all members of each node, or -1 if there is none.
    node_roots = [roots, *(np.full(len(mask), -1) for mask, _ in levels[1:])]
    first_node = np.array([0])
    stack = [
        (
            (len(levels) - 1, first_node, first_node)
            if same_block
            else (len(levels) - 2, first_node, first_node + 1)
        )
    ]
    while stack:
        height, a, b = stack.pop()
        mask, bits = levels[height]
        diff_bits = (bits[a] ^ bits[b]) & mask[a] & mask[b]
        close = (np.bitwise_count(diff_bits) <= max_distance) & (
            np.bitwise_count(diff_bits >> 32) <= max_distance // 2
        )
        a, b = a[close], b[close]
        unmerged = (node_roots[height][a] < 0) | (
            node_roots[height][a] != node_roots[height][b]
        )
        is_candidate = (
            unmerged & (a <= b) & is_valid[a << height] & is_valid[b << height]
        )
        a, b = a[is_candidate], b[is_candidate]
        if height:
            for start in range(0, len(a), NODE_PAIRS_PER_STEP):
                left, right = (
                    2 * nodes[start : start + NODE_PAIRS_PER_STEP, None]
                    for nodes in (a, b)
                )
                stack.append(
                    (
                        height - 1,
                        (left + [0, 0, 1, 1]).ravel(),
                        (right + [0, 1, 0, 1]).ravel(),
                    )
                )
        elif len(a):
            roots = find_component_roots(len(roots), roots[a], roots[b])[roots]
            node_roots = [roots]
            while len(child_roots := node_roots[-1]) > 1:
                node_roots.append(
                    np.where(
                        child_roots[::2] == child_roots[1::2], child_roots[::2], -1
                    )
                )
    return roots


def _search_blocks(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for swapped, same_block, *block_pair in zip(*batch.columns):
            blocks = [
                block.values.to_numpy().view(np.uint64)
                for block in block_pair[: 1 if same_block.as_py() else 2]
            ]
            padded_size = 1 << (max(map(len, blocks)) - 1).bit_length()
            codes = np.concatenate(
                [
                    np.pad(block, (0, padded_size - len(block)), "edge")
                    for block in blocks
                ]
            )
            is_valid = np.concatenate(
                [np.arange(padded_size) < len(block) for block in blocks]
            )
            roots = _find_component_roots(
                codes, is_valid, same_block.as_py(), max_distance
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            fingerprints = (
                codes << 32 | codes >> 32 if swapped.as_py() else codes
            ).view(np.int64)
            yield pa.record_batch(
                {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
            )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int = FINGERPRINTS_PER_BLOCK,
    fanout: int = UPPER_FANOUT,
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of the distinct ``fingerprint`` values.

    Two fingerprints match if they differ in at most ``max_distance`` bits. Each block pair emits only a spanning
    forest, so the output stays close to the input size regardless of the number of matching pairs.
    """
    blocks = checkpoint_frame(_build_blocks(fingerprints, block_size))
    pairs = _find_candidate_block_pairs(
        blocks, blocks.count() // 2, max_distance, fanout
    )
    joined = _join_pair_values(pairs, blocks, "codes").selectExpr(
        "swapped", "a = b AS within", "codes_a", "codes_b"
    )
    return joined.mapInArrow(
        lambda batches: _search_blocks(batches, max_distance), "a bigint, b bigint"
    )
