"""Helpers for storing intermediate results in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stowage.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stowage-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out: str | None, job_name: str) -> str:
    """Return ``out`` if given, otherwise a unique path in the shared folder, prefixed with ``job_name``."""
    return out or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage.

    Use this for results with multiple consumers, for state in iterative algorithms, and for rows whose
    partition assignment must stay stable across task retries.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
