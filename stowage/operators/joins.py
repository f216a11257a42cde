"""Skew-aware joins for rows that cannot be pre-aggregated, such as joining every file to its dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stowage.operators.bounded import MAX_BROADCAST_ROWS
from stowage.workspace import checkpoint_frame

ROWS_PER_SALT_SETTING = "spark.stowage.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 100_000
# Approximate number of rows sampled per salt bucket to estimate key sizes.
PROBES_PER_SALT = 100
# Assumed row size on disk. Hot key detection is skipped for inputs that would fit in one salt bucket at this size.
BYTES_PER_ROW = 64


def is_estimated_small(df: DataFrame, max_rows: int) -> bool:
    """Return whether the plan's size estimate suggests at most about ``max_rows`` rows. Does not read any data."""
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= max_rows * BYTES_PER_ROW
    )


def _find_hot_keys(df: DataFrame, on: list[str], per_salt: int) -> DataFrame | None:
    """Return the hash (``_key``) and salt count (``_salts``) of keys too large for one task, or None if all fit.

    Each salt bucket is sized to at least ``1 / MAX_BROADCAST_ROWS`` of all hot-key rows, which caps the result
    at ``MAX_BROADCAST_ROWS`` keys.
    """
    if is_estimated_small(df, per_salt):
        return None
    samples_per_salt = min(PROBES_PER_SALT, per_salt)
    sample = df.select(xxhash64(*on).alias("_key")).sample(
        samples_per_salt / per_salt, seed=0
    )
    hot_keys_df = checkpoint_frame(
        sample.groupBy("_key").count().filter(col("count") > samples_per_salt)
    )
    if hot_keys_df.isEmpty():
        return None
    samples_per_salt = max(
        samples_per_salt,
        hot_keys_df.agg(F.sum("count")).first()[0] // MAX_BROADCAST_ROWS,
    )
    num_salts = ceil(col("count") / samples_per_salt).cast("int")
    return broadcast(
        hot_keys_df.filter(num_salts > 1).select("_key", num_salts.alias("_salts"))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    salt_by: Column | str,
    how: str = "inner",
    like: DataFrame | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` with few rows per key, salting hot keys across multiple tasks.

    The result matches an unsalted join; key size estimates affect only the partitioning.
    Each hot key gets salts in proportion to its size, and only hot keys' lookup rows are replicated. The salt is
    a hash of ``salt_by``, so it is deterministic across task retries. ``like`` is an optional, cheaper DataFrame with
    the same hot keys to sample instead. ``how`` must be an inner join or any left join, and the ``on`` columns must
    have the same types on both sides. The session config ``spark.stowage.rowsPerSalt`` overrides ``rows_per_salt``.
    """
    per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, None) or rows_per_salt
    )
    hot_keys_df = _find_hot_keys(df if like is None else like, on, per_salt)
    if hot_keys_df is None:
        return df.join(lookup_df, on, how)

    def with_salt_counts(input_df: DataFrame) -> DataFrame:
        return (
            input_df.withColumn("_key", xxhash64(*on))
            .join(hot_keys_df, "_key", "left")
            .drop("_key")
        )

    num_salts = coalesce("_salts", lit(1))
    salted_df = with_salt_counts(df).withColumn(
        "_salt", pmod(F.hash(salt_by), num_salts)
    )
    replicated_df = with_salt_counts(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
