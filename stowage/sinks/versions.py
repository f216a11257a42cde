"""Versioned tables that support safe updates on immutable Parquet files. Each assumes one writer at a time.

An update is a regular Spark write to ``<folder>/version=<n>``, committed once Spark writes the success
marker. An interrupted write therefore leaves the previous state readable, and writing the same version
again, as when a stream replays a batch, is idempotent. Nothing is deleted here because readers may still
be active; ``superseded`` lists the folders eligible for cleanup.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, when

from stowage import filesystem
from stowage.operators.bounded import collect_distinct_values, create_local_dataframe
from stowage.sinks.folders import SUCCESS_MARKER, is_complete, create_overwrite_writer

MAX_PARTITIONS = 100_000


def _parse_partition_value(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])


class VersionedTable:
    """A table whose current state is its latest committed version."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.folder = folder
        self._spark = spark
        self._schema = schema

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = filesystem.glob(
            self._spark, f"{self.folder}/version=*/{SUCCESS_MARKER}"
        )
        return sorted(_parse_partition_value(path.split("/")[-2]) for path in markers)

    def next_version(self) -> int:
        """Return the version number that follows the latest committed version."""
        return max(self.versions(), default=-1) + 1

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return is_complete(self._spark, self._version_folder(version))

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self._read_folders(
            [self._version_folder(version) for version in self.versions()[-1:]]
        )

    def superseded(self) -> list[str]:
        """Return the folders of all committed versions except the latest."""
        return [self._version_folder(version) for version in self.versions()[:-1]]

    def replace(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as ``version``, unless that version is already committed."""
        if not self.has(version):
            self._writer(df).parquet(self._version_folder(version))

    def _version_folder(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return create_overwrite_writer(df)

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)


class _Layer(NamedTuple):
    """The rows added to one partition from version ``since`` through the version that wrote this layer."""

    since: int
    folder: str


class LayeredTable(VersionedTable):
    """A merge-on-read table whose versions store only deltas, so update cost scales with batch size.

    ``resolve`` reduces rows to one per key and must give the same result regardless of how they are batched.
    It is applied to each batch on write, and again on read for partitions with multiple layers. ``part`` derives an
    integer partition id from the row's key, which enables partition pruning. Once a partition's newer layers together
    reach the size of an older one, the next update compacts them. This keeps both the layer count and write
    amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
        part: Column | None = None,
    ):
        super().__init__(spark, folder, schema)
        self._resolve = resolve
        self._part = part

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partition ids of the rows in ``df``."""
        if self._part is None:
            return {0}
        return set(
            collect_distinct_values(
                df.select(self._part.alias("part")), "part", MAX_PARTITIONS
            )
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all). Single-layer partitions need no shuffle."""
        partition_layers = self._stacks(partitions).values()
        single_layer_df = self._read_layers(
            layers[0] for layers in partition_layers if len(layers) == 1
        )
        layers_to_merge = [
            layer for layers in partition_layers if len(layers) > 1 for layer in layers
        ]
        return (
            single_layer_df.unionByName(
                self._resolve(self._read_layers(layers_to_merge))
            )
            if layers_to_merge
            else single_layer_df
        )

    def read_unresolved(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions without merging their layers, so callers can filter by key before resolving."""
        return self._read_layers(chain.from_iterable(self._stacks(partitions).values()))

    def superseded(self) -> list[str]:
        """Return the folders of layers that have been compacted into newer ones."""
        active_folders = {
            layer.folder for layers in self._stacks().values() for layer in layers
        }
        return [
            layer.folder
            for _, layer in self._layers()
            if layer.folder not in active_folders
        ]

    def merge(self, version: int, df: DataFrame) -> None:
        """Merge the batch ``df`` into the table as ``version``, unless that version is already committed."""
        layers_by_partition = {
            partition: layers
            for partition, layers in self._stacks().items()
            if len(layers) > 1
        }
        # Finding the batch's partitions requires a scan, so skip it unless some partition has layers to compact.
        affected_partitions = (
            self.parts_of(df) & layers_by_partition.keys()
            if layers_by_partition
            else ()
        )
        layers_to_compact = {
            partition: layers
            for partition in affected_partitions
            if (layers := self._outgrown(layers_by_partition[partition]))
        }
        merged_df = self._resolve(
            self._read_layers(
                chain.from_iterable(layers_to_compact.values())
            ).unionByName(df)
        )

        since = lit(version)
        for start_version in {layers[0].since for layers in layers_to_compact.values()}:
            matching_partitions = [
                partition
                for partition, layers in layers_to_compact.items()
                if layers[0].since == start_version
            ]
            since = when(
                col("part").isin(matching_partitions), start_version
            ).otherwise(since)
        partitioned_df = merged_df.withColumn(
            "part", lit(0) if self._part is None else self._part
        )
        self.replace(version, partitioned_df.withColumn("since", since))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return create_overwrite_writer(df).partitionBy("part", "since")

    def _read_layers(self, layers: Iterable[_Layer]) -> DataFrame:
        return self._read_folders([layer.folder for layer in layers])

    def _outgrown(self, layers: list[_Layer]) -> list[_Layer]:
        """Return any layers to compact: the oldest one no larger than all newer ones combined, plus the newer ones."""
        sizes = [filesystem.size(self._spark, layer.folder) for layer in layers]
        return next(
            (
                layers[index:]
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            [],
        )

    def _layers(self) -> list[tuple[int, _Layer]]:
        """Return ``(partition, layer)`` pairs for all committed versions, oldest first."""
        committed_versions = set(self.versions())
        folders = filesystem.glob(
            self._spark, f"{self.folder}/version=*/part=*/since=*"
        )
        entries = sorted(
            (*map(_parse_partition_value, folder.split("/")[-3:]), folder)
            for folder in folders
        )
        return [
            (partition, _Layer(since, folder))
            for version, partition, since, folder in entries
            if version in committed_versions
        ]

    def _stacks(
        self, partitions: Collection[int] | None = None
    ) -> dict[int, list[_Layer]]:
        """Map each of the given partitions (default: all) to its active layers, oldest first."""
        layers_by_partition = defaultdict(list)
        for partition, layer in self._layers():
            if partitions is None or partition in partitions:
                layers_by_partition[partition] = [
                    *(
                        older
                        for older in layers_by_partition[partition]
                        if older.since < layer.since
                    ),
                    layer,
                ]
        return layers_by_partition
