"""Greedy set cover for many groups in parallel.

Items at the same sites are covered together, so each group is first reduced to its distinct placements (site sets).
Groups with few placements are then solved in vectorized batches within tasks. Larger groups run their greedy
steps as Spark jobs until the uncovered remainder fits in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
)

from stowage.operators.bounded import broadcast_if_small
from stowage.workspace import checkpoint_frame

# A group is solved in a single task once it has at most this many (placement, site) pairs.
MAX_CANDIDATES_PER_TASK = 500_000


def _solve_cover_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve set cover for every group in a batch, vectorizing each greedy step across the groups."""
    for batch in batches:
        placements = batch["placements"].flatten()
        item_counts = placements.field("items").to_numpy()
        site_lists = placements.field("sites")
        sites = pc.unique(site_lists.flatten()).sort()

        # Flatten to (placement, site) pairs. Candidates are the distinct (group, site) values, in that sort order.
        pair_placement = pc.list_parent_indices(site_lists).to_numpy()
        pair_group = pc.list_parent_indices(batch["placements"]).to_numpy()[
            pair_placement
        ]
        pair_site = pc.index_in(site_lists.flatten(), sites).to_numpy()
        candidates, pair_candidate = np.unique(
            pair_group * len(sites) + pair_site, return_inverse=True
        )
        group_idx, site_idx = np.divmod(candidates, len(sites))

        covered = np.zeros(len(placements), bool)
        while len(pair_placement):
            gain = np.bincount(
                pair_candidate, item_counts[pair_placement], len(candidates)
            ).astype(np.int64)
            nonzero = np.flatnonzero(gain)
            ranked = nonzero[np.lexsort((-gain[nonzero], group_idx[nonzero]))]
            selected = ranked[np.unique(group_idx[ranked], return_index=True)[1]]
            columns = [
                batch["group"].take(group_idx[selected]),
                sites.take(site_idx[selected]),
                gain[selected],
            ]
            yield pa.record_batch(columns, names=["group", "site", "new_items"])

            covered[pair_placement[np.isin(pair_candidate, selected)]] = True
            uncovered = ~covered[pair_placement]
            pair_placement = pair_placement[uncovered]
            pair_candidate = pair_candidate[uncovered]


def _solve_cover_in_tasks(placements: DataFrame) -> DataFrame:
    grouped_df = placements.groupBy("group").agg(
        collect_list(struct("sites", "items")).alias("placements")
    )
    return grouped_df.mapInArrow(
        _solve_cover_batches, "group string, site string, new_items bigint"
    )


def _select_best_sites(placements: DataFrame) -> DataFrame:
    gains = (
        placements.withColumn("site", explode("sites"))
        .groupBy("group", "site")
        .agg(F.sum("items").alias("gain"))
    )
    best_site = min_by("site", struct(-col("gain"), "site"))
    return gains.groupBy("group").agg(
        best_site.alias("site"), F.max("gain").alias("new_items")
    )


def greedy_set_cover(
    df: DataFrame, max_pairs: int = MAX_CANDIDATES_PER_TASK
) -> DataFrame:
    """Per ``group``, repeatedly select the ``site`` with the most uncovered ``item`` values, breaking ties by name.

    Returns one row per selection: ``group``, 1-based ``step``, ``site``, ``new_items`` and ``remaining_items``.
    """
    placements = checkpoint_frame(
        df.groupBy("group", "item")
        .agg(sort_array(collect_set("site")).alias("sites"))
        .groupBy("group", "sites")
        .agg(count("*").alias("items"))
    )
    selections = []
    while True:
        pair_counts = placements.groupBy("group").agg(
            F.sum(size("sites")).alias("offers")
        )
        large_groups = broadcast_if_small(pair_counts.filter(col("offers") > max_pairs))
        if large_groups.isEmpty():
            break
        best_sites = checkpoint_frame(
            _select_best_sites(placements.join(large_groups, "group", "left_semi"))
        )
        selections += [
            best_sites,
            _solve_cover_in_tasks(placements.join(large_groups, "group", "left_anti")),
        ]
        uncovered = placements.join(broadcast_if_small(best_sites), "group").filter(
            "NOT array_contains(sites, site)"
        )
        placements = checkpoint_frame(uncovered.select("group", "sites", "items"))
    selections.append(_solve_cover_in_tasks(placements))

    # Gains are non-increasing and ties are broken by name, so sorting recovers the selection order.
    step_window = Window.partitionBy("group").orderBy(desc("new_items"), "site")
    remaining = F.sum("new_items").over(Window.partitionBy("group")) - F.sum(
        "new_items"
    ).over(step_window)
    return reduce(DataFrame.unionByName, selections).select(
        "group",
        row_number().over(step_window).alias("step"),
        "site",
        "new_items",
        remaining.alias("remaining_items"),
    )
