"""Helpers for writing a stream to a versioned table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stowage import filesystem
from stowage.session import derive_session, is_local
from stowage.sinks.versions import VersionedTable
from stowage.workspace import checkpoint_frame

FILES_PER_BATCH = 10_000

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SMALL_STATE_SETTINGS = {PARTITIONS_SETTING: "4"}
LARGE_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session with few shuffle partitions, since a few state rows per day do not need many state stores."""
    return derive_session(spark, SMALL_STATE_SETTINGS)


def create_large_state_session(spark: SparkSession) -> SparkSession:
    """Create a session for one state row per catalog file, defaulting to RocksDB to keep state off executor heaps."""
    defaults = dict(LARGE_STATE_DEFAULTS)
    if is_local(spark):
        # AQE cannot coalesce state partitions, and Spark's default of 200 is too many for a single machine.
        defaults[PARTITIONS_SETTING] = str(spark.sparkContext.defaultParallelism)
    return derive_session(
        spark,
        {key: spark.conf.get(key, None) or value for key, value in defaults.items()},
    )


def process_available_input(
    stream_df: DataFrame,
    output_mode: str,
    table: VersionedTable,
    commit_batch: Callable[[int, DataFrame], None],
    stateless: bool = False,
) -> DataFrame:
    """Process all available input with ``commit_batch(version, df)``, and return the table's current rows.

    ``commit_batch`` must write that version of ``table`` as its last step. The batch id is used as the version, so
    a committed batch that is replayed after a crash is skipped. The checkpoint is stored next to the table.
    """
    checkpoint_location = f"{table.folder}.checkpoint"
    if table.versions() and not filesystem.exists(
        stream_df.sparkSession, checkpoint_location
    ):
        raise ValueError(
            f"{table.folder} has lost its checkpoint and cannot be resumed; choose a new output folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the streaming state, which must happen once regardless of ``commit_batch``.
        df = batch_df if stateless else checkpoint_frame(batch_df)
        if not table.has(batch_id):
            commit_batch(batch_id, df)

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
