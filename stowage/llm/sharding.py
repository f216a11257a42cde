"""Split an ordered corpus into shards of near-equal byte size using a histogram sort.

Each task counts the exact bytes between candidate key boundaries (probes). Probes are refined wherever none is
close enough to a target split point. These passes read only a table of keys and sizes. The texts are shuffled
once, after the splitters are known, and the same counts determine each row's slot.

There is no sampling, so shard assignment depends only on the rows and is deterministic across task retries. A large
shard is sorted as several partitions (pieces), so per-task work does not grow with shard size. Only the histogram
is collected to the driver, and its size scales with the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    get,
    lit,
    octet_length,
    regexp_extract,
    row_number,
    shiftleft,
    split,
    when,
    xxhash64,
)

from stowage.functions.numbers import null_to_zero
from stowage.llm.frames import PASSTHROUGH_PREFIX, restore_columns, stash_columns
from stowage.workspace import resolve_output_folder, checkpoint_frame

RECORD_OVERHEAD_BYTES = 8
PARTITION_BYTES = 1 << 30
MIN_PROBES, PROBES_PER_PIECE = 4096, 4
# In the default sort key, these low bits only distinguish duplicates of the same text.
COPY_BITS = 22
ROW_INDEX_BITS = 32
FILE_COUNTER_BITS = 10


class Splitters(NamedTuple):
    """Start keys and row offsets of the pieces. Every shard has the same number of consecutive pieces."""

    keys: list[int]
    rows_before: list[int]
    pieces_per_shard: int


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array that appears in the query plan as a single literal, regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _search_sorted_bounds(bounds: Sequence[int], key: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``key``, using binary search."""
    if not bounds:
        return lit(0)
    steps = lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(_array_literal(bounds), count + step - 1) <= key, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def _compute_key_histogram(
    keys_df: DataFrame, probes: set[int]
) -> dict[str, list[int]]:
    """Collect the key range, bytes, row count and max row size of each non-empty bin between probes, in key order."""
    histogram_df = keys_df.groupBy(
        _search_sorted_bounds(sorted(probes), col("key")).alias("cell")
    ).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.max("size").alias("largest"),
    )
    return histogram_df.toArrow().sort_by("cell").to_pydict()


def _generate_probes(
    low: int, high: int, num_probes: int, alignment_bits: int
) -> range:
    """Return about ``num_probes`` evenly spaced multiples of ``2 ** alignment_bits`` in ``(low, high]``."""
    first = (low >> alignment_bits) + 1
    last = high >> alignment_bits
    return range(
        first << alignment_bits,
        high + 1,
        ((last - first) // num_probes + 1) << alignment_bits,
    )


def find_splitters(
    keys_df: DataFrame,
    num_shards: int,
    tolerance: float,
    group_bits: int,
    piece_bytes: int,
) -> Splitters:
    """Refine probes over ``key`` and ``size`` rows until each split is within tolerance or cannot be improved.

    Keys that differ only in their lowest ``group_bits`` form a group. A group is split only if keeping it intact
    would exceed the tolerance, with a greater error than the largest single row could cause.
    """
    histogram = _compute_key_histogram(keys_df, set())
    if not histogram["cell"]:
        return Splitters([], [0], 1)
    total_bytes = histogram["bytes"][0]
    max_row_bytes = histogram["largest"][0]
    num_pieces = num_shards * math.ceil(total_bytes / num_shards / piece_bytes)
    target_offsets = [
        total_bytes * piece / num_pieces for piece in range(1, num_pieces)
    ]
    max_error = min(
        tolerance * total_bytes / num_shards / 2, total_bytes / num_pieces / 4
    )

    while True:
        low, high, byte_offsets = (
            histogram["low"],
            histogram["high"],
            [0, *accumulate(histogram["bytes"])],
        )
        edges, probes, bins_to_refine = [], set(), {}
        for target in target_offsets:
            bin_idx = bisect_right(byte_offsets, target) - 1
            error, edge = min(
                (target - byte_offsets[bin_idx], bin_idx),
                (byte_offsets[bin_idx + 1] - target, bin_idx + 1),
            )
            edges.append(edge)
            probes.update(low[bin_idx : bin_idx + 2])
            is_single_group = low[bin_idx] >> group_bits == high[bin_idx] >> group_bits
            if low[bin_idx] < high[bin_idx] and error > (
                max(max_error, max_row_bytes / 2) if is_single_group else max_error
            ):
                bins_to_refine[bin_idx] = 0 if is_single_group else group_bits
        if not bins_to_refine:
            row_offsets, edges = [0, *accumulate(histogram["rows"])], [
                edge for edge in edges if edge < len(low)
            ]
            return Splitters(
                [low[edge] for edge in edges],
                [0, *(row_offsets[edge] for edge in edges)],
                num_pieces // num_shards,
            )
        probes_per_bin = max(MIN_PROBES, PROBES_PER_PIECE * num_pieces) // len(
            bins_to_refine
        )
        for bin_idx, alignment_bits in bins_to_refine.items():
            probes.update(
                _generate_probes(
                    low[bin_idx], high[bin_idx], probes_per_bin, alignment_bits
                )
            )
        histogram = _compute_key_histogram(keys_df, probes)


def _text_sort_key() -> Column:
    """Build a pseudorandom sort key that keeps identical texts adjacent."""
    copy_mask = (1 << COPY_BITS) - 1
    return (
        xxhash64("text")
        .bitwiseAND(~copy_mask)
        .bitwiseOR(xxhash64("doc_id").bitwiseAND(copy_mask))
    )


def shard_by_bytes(
    docs_df: DataFrame,
    num_shards: int,
    order: Column | None = None,
    tolerance: float = 0.01,
    piece_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 8), ``shard`` (0-based) and ``slot`` (0-based row number in the shard).

    Shards are consecutive ranges of the integer ``order``, with null treated as 0. The default order is a hash of
    the text, which keeps identical texts in one shard unless there are too many to fit. A shard's size differs from
    the mean by at most the fraction ``tolerance`` or the largest document, whichever is greater. Rows with the same
    sort key, such as duplicate rows, stay together and count as one document for this bound; their slots are ordered
    by ``doc_id``. A null text has zero bytes, and shards are left empty if there are too few documents or none.

    The result is partitioned and sorted by shard and slot, ready for ``write_shards``.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    key = _text_sort_key() if order is None else null_to_zero(order.cast("bigint"))
    size = null_to_zero(octet_length("text")).cast("bigint") + RECORD_OVERHEAD_BYTES
    keyed_df = stash_columns(docs_df, key.alias("key"), size.alias("size"))
    group_bits = COPY_BITS if order is None else 0
    splitters = find_splitters(
        checkpoint_frame(keyed_df.select("key", "size")),
        num_shards,
        tolerance,
        group_bits,
        piece_bytes,
    )

    piece = col("piece")
    pieces_per_shard = splitters.pieces_per_shard
    row_offsets = _array_literal(splitters.rows_before)
    index_in_piece = (
        row_number().over(
            Window.partitionBy(piece).orderBy("key", f"{PASSTHROUGH_PREFIX}doc_id")
        )
        - 1
    )
    sharded_df = (
        keyed_df.withColumn("piece", _search_sorted_bounds(splitters.keys, col("key")))
        .repartitionById(num_shards * pieces_per_shard, piece)
        .withColumn("shard", floor(piece / pieces_per_shard).cast("int"))
        .withColumn(
            "slot",
            row_offsets[piece]
            - row_offsets[piece - piece % pieces_per_shard]
            + index_in_piece,
        )
    )
    return restore_columns(sharded_df, "size", "shard", "slot")


def with_stored_order(docs_df: DataFrame) -> DataFrame:
    """Add ``stored_order``, which increases in the order Spark wrote the rows to their Parquet files.

    Spark does not guarantee file read order, so this column is needed to restore a table's sort order. A DataFrame
    that was not read from Parquet is written to Parquet first.
    """
    try:
        docs_df.select(docs_df.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        folder = resolve_output_folder(docs_df.sparkSession, None, "ordered")
        docs_df.write.parquet(folder)
        docs_df = docs_df.sparkSession.read.schema(docs_df.schema).parquet(folder)
    metadata = docs_df.metadataColumn("_metadata")

    def extract_file_number(pattern: str) -> Column:
        return null_to_zero(
            regexp_extract(metadata["file_name"], pattern, 1).try_cast("bigint")
        )

    file_index = shiftleft(
        extract_file_number(r"^part-(\d+)"), FILE_COUNTER_BITS
    ) + extract_file_number(r"[-.]c(\d+)\.")
    return docs_df.withColumn(
        "stored_order", shiftleft(file_index, ROW_INDEX_BITS) + metadata["row_index"]
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write the result of ``shard_by_bytes`` to a new folder, as ``shard=N`` partitions sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
