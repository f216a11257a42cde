"""Pairwise site co-occurrence without a self-join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct


def _accumulate_cooccurrence(
    sites: list[str], weight_type: type, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate one partition into an upper-triangular site-by-site matrix and yield its non-empty cells."""
    site_names = pa.array(sites, pa.string())
    num_sites = len(sites)
    counts = np.zeros(num_sites * num_sites, np.int64)
    weights = np.zeros(num_sites * num_sites, weight_type)
    for batch in batches:
        holders = batch["holders"].flatten()
        site_idx = (
            pc.index_in(holders.field("site"), site_names).to_numpy().astype(np.int64)
        )
        weight = holders.field("weight").to_numpy()
        lengths = batch["holders"].value_lengths().to_numpy()
        end_offsets = np.repeat(np.cumsum(lengths), lengths)

        # Pair each site with itself, then with each later site of the same item, one offset per iteration.
        left = right = np.arange(len(site_idx))
        while len(left):
            cell_idx = np.minimum(
                site_idx[left], site_idx[right]
            ) * num_sites + np.maximum(site_idx[left], site_idx[right])
            np.add.at(counts, cell_idx, 1)
            np.add.at(weights, cell_idx, np.minimum(weight[left], weight[right]))
            has_next = right + 1 < end_offsets[left]
            left, right = left[has_next], right[has_next] + 1

    nonzero = np.flatnonzero(counts)
    columns = [
        site_names.take(nonzero // num_sites),
        site_names.take(nonzero % num_sites),
        counts[nonzero],
        weights[nonzero],
    ]
    yield pa.record_batch(columns, names=["site_a", "site_b", "items", "weight"])


def compute_site_cooccurrence(
    df: DataFrame, item_col: str, sites: list[str]
) -> DataFrame:
    """For each pair ``site_a`` <= ``site_b``, count the shared ``items`` and sum each item's smaller ``weight``.

    ``df`` must have one row per item and site, with a non-null bigint or double ``weight``, and ``sites``
    must list all its sites in ascending order. The result is a Gram matrix: each task accumulates into a
    fixed-size matrix, so per-item site pairs are never materialized as rows or shuffled.
    """
    sql_type = df.schema["weight"].dataType.simpleString()
    weight_type = {"bigint": np.int64, "double": np.float64}[sql_type]
    return (
        df.groupBy(item_col)
        .agg(collect_list(struct("site", "weight")).alias("holders"))
        .select("holders")
        .mapInArrow(
            partial(_accumulate_cooccurrence, sites, weight_type),
            f"site_a string, site_b string, items bigint, weight {sql_type}",
        )
        .groupBy("site_a", "site_b")
        .agg(F.sum("items").alias("items"), F.sum("weight").alias("weight"))
    )


def to_symmetric_matrix(df: DataFrame, value_col: str, sites: list[str]) -> np.ndarray:
    """Collect one ``compute_site_cooccurrence`` column into a matrix whose size depends only on the site count."""
    table = df.select("site_a", "site_b", value_col).toArrow()
    site_names = pa.array(sites, pa.string())
    row_idx, col_idx = (
        pc.index_in(table[side], site_names).to_numpy() for side in ("site_a", "site_b")
    )
    matrix = np.zeros((len(sites), len(sites)))
    matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = table[value_col].to_numpy()
    return matrix


def to_membership_matrix(site_lists: pa.ListArray, sites: list[str]) -> np.ndarray:
    """Multi-hot encode site lists as a boolean matrix with one column per entry in ``sites``."""
    membership = np.zeros((len(site_lists), len(sites)), bool)
    col_idx = pc.index_in(site_lists.flatten(), pa.array(sites, pa.string()))
    membership[pc.list_parent_indices(site_lists).to_numpy(), col_idx.to_numpy()] = True
    return membership


def _suggest_per_batch(
    sites: list[str],
    affinity: np.ndarray,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        membership = to_membership_matrix(batch["sites"], sites)
        top_sites = np.argsort(
            np.where(membership, np.inf, -(membership @ affinity)),
            axis=1,
            kind="stable",
        )[:, :limit]
        row_idx, rank = np.nonzero(~np.take_along_axis(membership, top_sites, axis=1))
        columns = [
            batch["item"].take(row_idx),
            (rank + 1).astype(np.int32),
            pa.array(sites).take(top_sites[row_idx, rank]),
        ]
        yield pa.record_batch(columns, names=["item", "position", "site"])


def suggest_sites(
    df: DataFrame, item_col: str, sites: list[str], affinity: np.ndarray, limit: int
) -> DataFrame:
    """Suggest up to ``limit`` new sites for each item, ranked by total ``affinity`` from its current sites.

    ``affinity[a, b]`` is the score that current site ``sites[a]`` adds to ``sites[b]``. Ties go to the earlier site.
    """
    return (
        df.groupBy(col(item_col).alias("item"))
        .agg(collect_list("site").alias("sites"))
        .mapInArrow(
            partial(_suggest_per_batch, sites, affinity, limit),
            "item string, position int, site string",
        )
        .withColumnRenamed("item", item_col)
    )
