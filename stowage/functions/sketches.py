"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
SKETCH_PRECISION = 14


def hash_text(text: Column) -> Column:
    """Hash a string to 64 bits, preserving nulls. Sketches ignore empty strings but do count their hashes."""
    return when(text.isNotNull(), xxhash64(text))


def distinct_sketch(hash_col: Column | str) -> Column:
    """Aggregate a group's non-null hashes into a HyperLogLog sketch."""
    return hll_sketch_agg(hash_col, SKETCH_PRECISION)
