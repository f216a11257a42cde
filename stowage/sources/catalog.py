"""Readers for the bookkeeping catalog, in which datasets contain blocks and blocks contain files."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from stowage.arguments import parse_day, parse_instance, parse_list
from stowage.functions.names import TIER, get_name_segment
from stowage.functions.times import day_to_epoch_seconds
from stowage.sources.schemas import ACCESS_TYPES, BLOCKS, DATASETS, FILES, Table
from stowage.sources.tables import read_table, get_table_size_bytes

# Ids are unique only within an instance, so every join key includes the instance.
DATASET_KEY = ["inst", "dataset_id"]
BLOCK_KEY = ["inst", "block_id"]
FILE_KEY = ["inst", "file_id"]
ACCESS_TYPE_KEY = ["inst", "access_type_id"]

VALID = "VALID"
MAX_BROADCAST_BYTES = 1024**2


def dataset_filter(
    tiers: str = "",
    patterns: str = "",
    antipatterns: str = "",
    era: str | None = None,
    release: str | None = None,
    created_from: str | None = None,
) -> Column | None:
    """Build a predicate for datasets that meet all non-empty criteria, or return None if there are no criteria.

    ``tiers``, ``patterns`` and ``antipatterns`` are comma-separated. The dataset name must match at least one
    pattern and no antipattern; both are unanchored regular expressions. ``release`` is a literal prefix, and
    ``created_from`` is the earliest creation date as ``YYYYMMDD``.
    """
    dataset_name = col("dataset")
    conditions = [
        ~dataset_name.rlike(antipattern) for antipattern in parse_list(antipatterns)
    ]
    if include_tiers := parse_list(tiers):
        conditions.append(get_name_segment(TIER).isin(include_tiers))
    if include_patterns := parse_list(patterns):
        conditions.append(
            reduce(operator.or_, map(dataset_name.rlike, include_patterns))
        )
    if era:
        conditions.append(col("era") == era)
    if release:
        conditions.append(col("release").startswith(release))
    if created_from:
        conditions.append(
            col("created") >= day_to_epoch_seconds(parse_day(created_from))
        )
    return reduce(operator.and_, conditions) if conditions else None


class Catalog:
    """Reader for the catalog tables under ``root``, limited to the given instances (default: all).

    ``selection`` is passed to ``dataset_filter`` and filters ``datasets``, and therefore anything joined to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        instances: str | Iterable[str] = (),
        **selection: str | None,
    ):
        self._spark = spark
        self._root = root
        self._instances = [parse_instance(name) for name in parse_list(instances)]
        self._condition = dataset_filter(**selection)

    @classmethod
    def of_instance(
        cls, spark: SparkSession, root: str, instance: str, **selection: str | None
    ) -> Catalog:
        """Create a catalog for exactly one instance."""
        parse_instance(instance)
        return cls(spark, root, [instance], **selection)

    @property
    def is_narrowed(self) -> bool:
        """Whether a dataset filter is set."""
        return self._condition is not None

    def read(self, table: Table) -> DataFrame:
        """Read a catalog table, filtered to the selected instances."""
        df = read_table(self._spark, self._root, table)
        return df.filter(col("inst").isin(self._instances)) if self._instances else df

    @cached_property
    def datasets(self) -> DataFrame:
        """One row per selected dataset."""
        return (
            self.read(DATASETS).filter(self._condition)
            if self.is_narrowed
            else self.read(DATASETS)
        )

    @cached_property
    def blocks(self) -> DataFrame:
        """One row per block."""
        return self.read(BLOCKS)

    @cached_property
    def files(self) -> DataFrame:
        """Raw file rows, which may contain duplicates from overlapping exports."""
        return self.read(FILES)

    @cached_property
    def access_types(self) -> DataFrame:
        """Lookup table of access types by instance and id.

        Broadcast when small, because most datasets share one type and would skew a shuffle join onto one task.
        """
        access_types_df = self.read(ACCESS_TYPES)
        is_small = (
            get_table_size_bytes(self._spark, self._root, ACCESS_TYPES)
            <= MAX_BROADCAST_BYTES
        )
        return broadcast(access_types_df) if is_small else access_types_df

    @cached_property
    def valid_datasets(self) -> DataFrame:
        """The datasets marked as valid in their own instance."""
        valid_types_df = self.access_types.filter(col("access_type") == VALID)
        return self.datasets.join(valid_types_df, ACCESS_TYPE_KEY, "left_semi")

    def distinct_files(self, *columns: str) -> DataFrame:
        """Return one row per file with its key and ``columns``. Assumes rows with the same key are exact duplicates."""
        return self.files.select(*FILE_KEY, *columns).distinct()
