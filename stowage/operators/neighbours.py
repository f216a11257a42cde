"""Approximate nearest neighbour search over site sets by Jaccard similarity, using MinHash LSH.

Identical sets are matched exactly and deduplicated before bucketing. The search then runs over decreasing
similarity thresholds, each with enough bands for any pair at or above it to collide with 99% probability.
A set with a match within the tolerance of the current threshold has nothing to gain from the lower, more
expensive thresholds and is no longer queried. The recall guarantee is therefore independent of the data.

Each query is compared exactly with every set in its bucket. Queries in large buckets are salted across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from stowage.operators.cooccurrence import to_membership_matrix
from stowage.operators.joins import salted_join
from stowage.workspace import checkpoint_frame

TOLERANCE = 0.1
SIMILARITY_THRESHOLDS = (0.9, 0.7, 0.5, 0.3)
FALSE_NEGATIVE_RATE = 0.01
MAX_BANDS, MAX_HASHES_PER_BAND = 150, 16
QUERIES_PER_SALT = 2_000
BUCKET_SCHEMA = "bucket bigint, name string, seeking boolean, bits array<bigint>"


def compute_lsh_params(similarity: float) -> tuple[int, int]:
    """Return the band count and hashes per band needed to meet ``FALSE_NEGATIVE_RATE`` at ``similarity``."""

    def compute_num_bands(num_hashes: int) -> int:
        return math.ceil(
            math.log(FALSE_NEGATIVE_RATE)
            / math.log1p(-min(similarity**num_hashes, 1 - FALSE_NEGATIVE_RATE))
        )

    num_hashes = max(
        (
            n
            for n in range(1, MAX_HASHES_PER_BAND + 1)
            if compute_num_bands(n) <= MAX_BANDS
        ),
        default=1,
    )
    return compute_num_bands(num_hashes), num_hashes


def _assign_lsh_buckets(
    sites: list[str], rung: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per set and band, with the band's combined MinHash (``bucket``) and a site bitset (``bits``)."""
    num_bands, num_hashes = compute_lsh_params(rung)
    for batch in batches:
        membership = np.pad(
            to_membership_matrix(batch["sites"], sites), ((0, 0), (0, -len(sites) % 64))
        )
        words = pa.FixedSizeListArray.from_arrays(
            np.packbits(membership).view(np.int64), membership.shape[1] // 64
        )
        bits = words.cast(pa.list_(pa.int64()))
        site_idx = pc.index_in(batch["sites"].flatten(), pa.array(sites)).to_numpy()
        lengths = batch["sites"].value_lengths().to_numpy()
        offsets, rng = np.cumsum(lengths) - lengths, np.random.default_rng(num_hashes)
        for _ in range(num_bands):
            site_hashes = rng.integers(1 << 63, size=(num_hashes, len(sites)))
            bucket = np.bitwise_xor.reduce(
                [np.minimum.reduceat(row[site_idx], offsets) for row in site_hashes]
            )
            yield pa.record_batch(
                {
                    "bucket": bucket,
                    "name": batch["name"],
                    "seeking": batch["seeking"],
                    "bits": bits,
                }
            )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best = F.min(struct(-col("similarity"), "neighbour", "similarity"))
    return matches.groupBy("name").agg(
        best["neighbour"].alias("neighbour"), best["similarity"].alias("similarity")
    )


def _search_lsh_buckets(
    site_sets: DataFrame, sites: list[str], rung: float, min_similarity: float
) -> DataFrame:
    """Return same-bucket matches for query (``seeking``) sets that qualify at the similarity threshold ``rung``."""
    bucketed_df = site_sets.mapInArrow(
        partial(_assign_lsh_buckets, sites, rung), BUCKET_SCHEMA
    )
    candidates = bucketed_df.selectExpr("bucket", "name AS neighbour", "bits AS other")

    def build_popcount_sql(operator: str) -> str:
        return " + ".join(
            [
                "0",
                *(
                    f"bit_count(bits[{n}] {operator} other[{n}])"
                    for n in range(-(-len(sites) // 64))
                ),
            ]
        )

    return (
        salted_join(
            bucketed_df.filter("seeking"),
            candidates,
            ["bucket"],
            "name",
            rows_per_salt=QUERIES_PER_SALT,
        )
        .selectExpr(
            "name",
            "neighbour",
            f"try_divide({build_popcount_sql('&')}, {build_popcount_sql('|')}) AS similarity",
        )
        .filter(
            (col("name") != col("neighbour"))
            & (col("similarity") >= max(min_similarity, rung - TOLERANCE))
        )
    )


def _match_unique_sets(
    site_sets: DataFrame, sites: list[str], min_similarity: float
) -> DataFrame:
    all_matches = None
    for threshold in [
        *(
            threshold
            for threshold in SIMILARITY_THRESHOLDS
            if threshold > min_similarity
        ),
        min_similarity,
    ]:
        search_df = site_sets
        if all_matches is not None:
            search_df = site_sets.join(all_matches, "name", "left").withColumn(
                "seeking", expr("seeking AND neighbour IS NULL")
            )
        matches = checkpoint_frame(
            _select_best_matches(
                _search_lsh_buckets(search_df, sites, threshold, min_similarity)
            )
        )
        all_matches = (
            matches if all_matches is None else all_matches.unionByName(matches)
        )
    return all_matches


def find_nearest_neighbours(
    df: DataFrame, sites: list[str], min_similarity: float
) -> DataFrame:
    """Find a ``neighbour`` for each ``name``, with their exact ``similarity``, if it is at least ``min_similarity``.

    ``df`` holds each ``name`` with its sorted, non-empty ``sites`` array. It is read more than once, so it should
    be checkpointed. The ``sites`` argument must list every site in ``df``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the least similarity must be above 0 and at most 1, got {min_similarity}"
        )
    site_sets = checkpoint_frame(
        df.groupBy("sites").agg(
            F.min("name").alias("first"), F.max("name").alias("last")
        )
    )
    exact_matches = salted_join(
        df, site_sets.filter("first != last"), ["sites"], "name"
    ).selectExpr(
        "name", "if(name = first, last, first) AS neighbour", "1D AS similarity"
    )
    unique_sets = site_sets.selectExpr(
        "first AS name", "sites", "first = last AS seeking"
    )
    return exact_matches.unionByName(
        _match_unique_sets(unique_sets, sites, min_similarity)
    )
