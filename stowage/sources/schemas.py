"""Input table schemas: stored column names and types, and the aliases used within the library."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """A column definition. The ``name`` alias is consistent across tables, so joins need no renaming."""

    stored_name: str
    type: str
    name: str


@dataclass(frozen=True)
class Table:
    """An input table, stored under its name in the root folder."""

    name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> str:
        """The stored schema as a DDL string."""
        return ", ".join(f"{field.stored_name} {field.type}" for field in self.fields)

    @property
    def stored_names(self) -> list[str]:
        """The stored column names, in order."""
        return [field.stored_name for field in self.fields]


REPLICAS = Table(
    "block_replicas",
    (
        Field("snapshot_date", "date", "snapshot_date"),
        Field("node_name", "string", "site"),
        Field("dataset_name", "string", "dataset"),
        Field("block_name", "string", "block_name"),
        Field("block_bytes", "bigint", "size"),
        Field("replica_time_create", "bigint", "created"),
        Field("br_user_group_id", "bigint", "groupid"),
        Field("loaded_at", "timestamp_ntz", "loaded_at"),
    ),
)

DUMP_LINES = Table(
    "replica_dump_lines",
    (
        Field("file_name", "string", "file_name"),
        Field("dump_date", "date", "dump_date"),
        Field("line_no", "bigint", "line_no"),
        Field("line", "string", "line"),
    ),
)

DATASETS = Table(
    "catalog_datasets",
    (
        Field("d_dataset_id", "bigint", "dataset_id"),
        Field("inst", "string", "inst"),
        Field("d_dataset", "string", "dataset"),
        Field("d_dataset_access_type_id", "bigint", "access_type_id"),
        Field("d_era", "string", "era"),
        Field("d_release", "string", "release"),
        Field("d_creation_date", "bigint", "created"),
    ),
)

BLOCKS = Table(
    "catalog_blocks",
    (
        Field("b_block_id", "bigint", "block_id"),
        Field("inst", "string", "inst"),
        Field("b_dataset_id", "bigint", "dataset_id"),
        Field("b_block_name", "string", "block_name"),
        Field("b_file_count", "bigint", "declared_files"),
        Field("b_block_size", "bigint", "declared_bytes"),
        Field("b_creation_date", "bigint", "created"),
    ),
)

FILES = Table(
    "catalog_files",
    (
        Field("f_file_id", "bigint", "file_id"),
        Field("inst", "string", "inst"),
        Field("f_block_id", "bigint", "block_id"),
        Field("f_dataset_id", "bigint", "dataset_id"),
        Field("f_file_name", "string", "file_name"),
        Field("f_event_count", "bigint", "events"),
        Field("f_file_size", "bigint", "size"),
        Field("f_creation_date", "bigint", "created"),
    ),
)

ACCESS_TYPES = Table(
    "access_types",
    (
        Field("dataset_access_type_id", "bigint", "access_type_id"),
        Field("inst", "string", "inst"),
        Field("dataset_access_type", "string", "access_type"),
    ),
)

STORAGE_FILES = Table(
    "storage_files",
    (
        Field("file_path", "string", "path"),
        Field("file_bytes", "bigint", "size"),
        Field("modified_at", "timestamp_ntz", "modified_at"),
    ),
)

STORAGE_STREAMS = Table(
    "storage_streams",
    (
        Field("stream_name", "string", "stream"),
        Field("folder", "string", "folder"),
    ),
)

DISK_POOLS = Table(
    "disk_pools",
    (
        Field("pool_id", "bigint", "pool_id"),
        Field("node_name", "string", "site"),
        Field("capacity_bytes", "bigint", "capacity"),
    ),
)

TABLES = (
    REPLICAS,
    DUMP_LINES,
    DATASETS,
    BLOCKS,
    FILES,
    ACCESS_TYPES,
    STORAGE_FILES,
    STORAGE_STREAMS,
    DISK_POOLS,
)
