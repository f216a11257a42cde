"""Row numbers, running totals and exact quantiles without sorting a whole group in one task.

A window function processes each group in a single task. These operators instead range-partition the rows evenly,
regardless of group boundaries. Each partition is processed independently, then offset using a small table of
subtotals from the preceding partitions. Grouping columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from stowage.functions.numbers import null_to_zero, integer_divide
from stowage.workspace import checkpoint_frame

Ordering = Sequence[Column | str]


def top_n(df: DataFrame, limit: int, order_by: Ordering) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``position``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )


def _range_partition(df: DataFrame, keys: Ordering) -> DataFrame:
    """Range-partition by ``keys``. Boundaries are sampled, so callers must checkpoint to keep them stable across reads."""
    return df.repartitionByRange(*keys).withColumn("_slice", spark_partition_id())


def with_position(
    df: DataFrame, order_by: Ordering, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a 1-based bigint row number within each group, using a single shuffle.

    The output partitions follow that order. One row per partition and one per group are broadcast, so the
    grouping columns must have inherently low cardinality, such as days.
    """
    sort_keys = [*group_by, *order_by]
    subgroup_keys = [*group_by, "_slice"]
    sorted_df = checkpoint_frame(
        _range_partition(df, sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_row", monotonically_increasing_id())
    )

    subgroups = sorted_df.groupBy(*subgroup_keys).agg(
        F.min("_row").alias("_first"), count("*").alias("_rows")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*group_by).orderBy("_slice")
    ) - col("_rows")
    offsets = subgroups.select(
        *subgroup_keys, (preceding_rows - col("_first") + 1).alias("_shift")
    )
    return sorted_df.join(broadcast(offsets), subgroup_keys).select(
        *df.columns, (col("_row") + col("_shift")).alias("position")
    )


class _RangePartitions:
    """A checkpointed, range-partitioned DataFrame. A "piece" is a subgroup: one group's rows in one partition."""

    def __init__(self, df: DataFrame, order_by: Ordering, group_by: Sequence[str]):
        self._rows = checkpoint_frame(_range_partition(df, [*group_by, *order_by]))
        self._piece = [*group_by, "_slice"]
        self.all_pieces = Window.partitionBy(*group_by)
        self.earlier_pieces = self.all_pieces.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        subgroup_window = Window.partitionBy(*self._piece).orderBy(*order_by)
        self.piece_so_far = subgroup_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.whole_piece = subgroup_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def carry(
        self, subtotals: Sequence[Column], window_cols: dict[str, Column]
    ) -> DataFrame:
        """Return the rows with ``window_cols`` added, which are window expressions over the subgroup ``subtotals``.

        They are null for groups contained in one partition, so at most two rows per partition are broadcast.
        """
        subgroups = self._rows.groupBy(*self._piece).agg(*subtotals)
        split_groups = subgroups.withColumns(
            {**window_cols, "_pieces": count("*").over(self.all_pieces)}
        ).filter("_pieces > 1")
        # Hash partitioning would send several ranges to one task and leave other tasks empty.
        partitioned_df = self._rows.repartitionById(
            max(self._rows.rdd.getNumPartitions(), 1), "_slice"
        )
        return partitioned_df.join(broadcast(split_groups), self._piece, "left")


def with_running_total(
    df: DataFrame, value_col: str, order_by: Ordering, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the cumulative sum of the non-null column ``value_col`` within each group.

    Adds ``position`` (1-based), ``running_total`` (including the current row) and ``group_total``.
    """
    partitions = _RangePartitions(df, order_by, group_by)
    window_cols = {
        "_rows_before": F.sum("_rows").over(partitions.earlier_pieces),
        "_sum_before": F.sum("_sum").over(partitions.earlier_pieces),
        "_group_sum": F.sum("_sum").over(partitions.all_pieces),
    }
    return partitions.carry(
        [count("*").alias("_rows"), F.sum(value_col).alias("_sum")], window_cols
    ).select(
        *df.columns,
        (
            null_to_zero("_rows_before") + row_number().over(partitions.piece_so_far)
        ).alias("position"),
        (
            null_to_zero("_sum_before") + F.sum(value_col).over(partitions.piece_so_far)
        ).alias("running_total"),
        coalesce("_group_sum", F.sum(value_col).over(partitions.whole_piece)).alias(
            "group_total"
        ),
    )


def rank_distinct_values(
    df: DataFrame, value_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Rank each group's distinct non-null values, for aggregation with ``nth_smallest`` or ``quantile``."""
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    return with_running_total(value_counts, "count", [value_col], group_by)


def nth_smallest(value_col: str, n: Column) -> Column:
    """Aggregate ``rank_distinct_values`` output to the n-th smallest value, counting duplicates separately."""
    return F.min(when(col("running_total") >= n, col(value_col)))


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate ``rank_distinct_values`` output to the given percentile, using the nearest-rank method."""
    return nth_smallest(
        value_col, integer_divide(col("group_total") * percent + 99, 100)
    )
