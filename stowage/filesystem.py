"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
