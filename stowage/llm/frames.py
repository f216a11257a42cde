"""DataFrame helpers shared by the corpus operators, implemented with built-in Spark functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from stowage.functions.numbers import null_to_zero

PASSTHROUGH_PREFIX = "given_"
# Maximum number of 64-bit cells in a Bloom filter, enough for about ten million keys.
FILTER_CELLS = 1 << 21


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def stash_columns(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Prefix all input columns to avoid name collisions, and select ``working_cols`` alongside them.

    They remain separate columns so that Spark can prune any the caller later drops, without reading or shuffling them.
    """
    return docs.select(
        *(
            _quoted_column(name).alias(PASSTHROUGH_PREFIX + name)
            for name in docs.columns
        ),
        *working_cols,
    )


def restore_columns(df: DataFrame, *new_cols: str) -> DataFrame:
    """Restore the stashed columns and append ``new_cols``, which replace any columns of the same name."""
    original_cols = (
        name.removeprefix(PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(PASSTHROUGH_PREFIX)
    )
    return df.select(
        *(
            _quoted_column(PASSTHROUGH_PREFIX + name).alias(name)
            for name in original_cols
            if name.lower() not in new_cols
        ),
        *new_cols,
    )


def document_key() -> Column:
    """Build a join key named ``document`` that works even when ``doc_id`` is null or shared by different texts."""
    return struct("doc_id", xxhash64("text").alias("digest")).alias("document")


def prefilter_by_key_hash(
    df: DataFrame, keys_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Keep the rows of ``df`` whose 64-bit ``key_hash`` occurs in ``keys_df``, plus a few false positives.

    Use this before a join or aggregation that would drop most rows. ``df`` is not shuffled, and only a size-bounded
    Bloom filter is broadcast; the false positive rate grows with the number of keys.
    """
    cell_index = key_hash.bitwiseAND(FILTER_CELLS - 1)
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = broadcast(
        keys_df.groupBy(cell_index.alias("cell")).agg(bit_or(mask).alias("known"))
    )
    return df.join(
        bloom,
        (cell_index == bloom["cell"]) & (mask.bitwiseAND(bloom["known"]) == mask),
        "left_semi",
    )


def with_prefix_sums(
    df: DataFrame,
    subtotals: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``<value>_before``, the exclusive prefix sum within each group, without sorting a group in a single task.

    The ``band`` column splits each group into contiguous ranges of the sort order. ``subtotals`` has one row per
    group and band; its other columns hold the sums of the same columns in ``df``. Grouping columns must not be null.
    """
    keys = [*group_by, "band"]
    value_cols = [name for name in subtotals.columns if name not in keys]
    preceding_bands = (
        Window.partitionBy(*group_by)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_offsets = subtotals.select(
        *keys,
        *(
            F.sum(name).over(preceding_bands).alias(f"{name}_before")
            for name in value_cols
        ),
    )
    return df.join(band_offsets, keys).withColumns(
        {
            f"{name}_before": null_to_zero(f"{name}_before")
            + null_to_zero(F.sum(name).over(preceding_rows))
            for name in value_cols
        }
    )
