"""Concurrent submission of independent Spark jobs, so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 4

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run all tasks to completion even if some fail, then return the results or raise an ``ExceptionGroup``."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if failures:
        raise ExceptionGroup(f"failed: {', '.join(failures)}", list(failures.values()))
    return {name: future.result() for name, future in futures.items()}
