"""Column expressions for parsing dataset and site names.

Dataset names have the form ``/primary/campaign/tier`` and site names ``T<n>_<region>_<place>``. Names are not
normalized: case and whitespace are significant, and an empty segment is a valid value.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    substring,
    substring_index,
    when,
)

# Zero-based segment indexes in a dataset name split on "/".
PRIMARY, CAMPAIGN, TIER = 1, 2, 3

# Suffixes of non-disk sites: tape, then the two types of transfer buffer.
TAPE_SUFFIX = "_MSS"
NON_DISK_SUFFIXES = (TAPE_SUFFIX, "_Buffer", "_Export")


def _has_segment(index: int, name_col: str) -> Column:
    return octet_length(substring_index(name_col, "/", index)) < octet_length(name_col)


def _extract_segment(index: int, name_col: str) -> Column:
    # A byte-level search is several times cheaper than split(), which decodes and copies every segment.
    return substring_index(substring_index(name_col, "/", index + 1), "/", -1)


def get_name_segment(index: int, name_col: str = "dataset") -> Column:
    """Return the dataset name segment at ``index``, or null if the name is null or has too few segments."""
    return when(_has_segment(index, name_col), _extract_segment(index, name_col))


def with_campaign(df: DataFrame) -> DataFrame:
    """Add a ``campaign`` column parsed from ``dataset``, dropping rows with no campaign segment."""
    return df.filter(_has_segment(CAMPAIGN, "dataset")).withColumn(
        "campaign", _extract_segment(CAMPAIGN, "dataset")
    )


def with_tier(df: DataFrame) -> DataFrame:
    """Add a ``tier`` column parsed from ``dataset``, dropping rows with no tier segment."""
    return df.filter(_has_segment(TIER, "dataset")).withColumn(
        "tier", _extract_segment(TIER, "dataset")
    )


def is_well_formed(name_col: str = "dataset") -> Column:
    """Check whether a name has the form ``/a/b/c`` with exactly three non-empty segments. Never returns null."""
    return coalesce(col(name_col).rlike(r"\A(?:/[^/]++){3}\z"), lit(False))


def site_class(site_col: str = "site") -> Column:
    """Extract the site class, such as ``T2``, from a site name."""
    return substring(site_col, 1, 2)


def is_tape(site_col: str = "site") -> Column:
    """Check whether a site is a tape archive. Returns null for a null site."""
    return col(site_col).endswith(TAPE_SUFFIX)


def is_disk(site_col: str = "site") -> Column:
    """Check whether a site is neither tape nor a transfer buffer. Returns null for a null site."""
    site_name = col(site_col)
    return ~reduce(
        operator.or_, (site_name.endswith(suffix) for suffix in NON_DISK_SUFFIXES)
    )
