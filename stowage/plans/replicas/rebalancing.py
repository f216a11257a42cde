"""Disk rebalancing plans and site fill levels.

Every site has a target load. Blocks move only from sites above their target to sites below it, and no site
overshoots. Every byte moved therefore removes a byte of surplus, which minimizes the transfer volume for that
improvement. Campaign locality is preserved at both source and destination: a site offloads its smallest campaign
fragments first, either to sites that already host the campaign or together to a single site. Planning repeats in
passes until no valid move remains.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from stowage.arguments import DEFAULT_DAY
from stowage.functions.names import CAMPAIGN, is_disk, get_name_segment
from stowage.functions.numbers import null_to_zero, total
from stowage.operators.bounded import MAX_SITES, collect_bounded, create_local_dataframe
from stowage.operators.filters import filter_not_null
from stowage.operators.joins import salted_join
from stowage.operators.placement import MOVE_SCHEMA, assign_move_candidates
from stowage.operators.ranking import with_running_total
from stowage.sources.schemas import DISK_POOLS
from stowage.sources.tables import read_snapshot, read_table
from stowage.workspace import checkpoint_frame

CANDIDATES_PER_TASK = 50_000

SiteBytes = dict[str, int]


def _read_disk_replicas(spark: SparkSession, root: str, day: str) -> DataFrame:
    return (
        filter_not_null(read_snapshot(spark, root, day), "block_name")
        .filter(is_disk())
        .groupBy("block_name", "site")
        .agg(
            null_to_zero(F.max("size")).alias("size"),
            coalesce(F.max(get_name_segment(CAMPAIGN)), lit("")).alias("campaign"),
        )
    )


def _read_site_capacities(spark: SparkSession, root: str) -> DataFrame:
    return (
        read_table(spark, root, DISK_POOLS)
        .filter(is_disk())
        .groupBy("site")
        .agg(total("capacity").alias("capacity"))
    )


def _collect_site_totals(df: DataFrame, value_column: str) -> SiteBytes:
    return dict(
        collect_bounded(df.groupBy("site").sum(value_column), MAX_SITES, "sites")
    )


def _build_ranked_sites(
    spark: SparkSession, site_bytes: SiteBytes, value_column: str
) -> DataFrame:
    """Build a broadcast DataFrame of sites with their bytes and zero-based ``rank``, largest first."""
    ranked_sites = enumerate(
        sorted(site_bytes, key=lambda site: (-site_bytes[site], site))
    )
    rows = [(site, site_bytes[site], rank) for rank, site in ranked_sites]
    return broadcast(
        create_local_dataframe(
            spark, rows, f"site string, {value_column} bigint, rank int"
        )
    )


class _RebalancePass:
    """A single planning pass, based on each site's ``excess`` over its target and the ``moves`` planned so far."""

    def __init__(
        self,
        replicas: DataFrame,
        fragments: DataFrame,
        moves: DataFrame,
        excess: SiteBytes,
    ):
        spark = replicas.sparkSession
        self._surplus = {site: amount for site, amount in excess.items() if amount > 0}
        self._room = {site: -amount for site, amount in excess.items() if amount < 0}
        self._receivers = _build_ranked_sites(spark, self._room, "room")
        moved_replicas = moves.selectExpr(
            "block_name", "to_site AS site", "size", "campaign"
        )
        self._fragments = fragments
        self._arrived = moved_replicas.selectExpr(
            "campaign", "site", "size AS fragment"
        )

        # The most headroom available to a block is at the top-ranked destination that does not already hold it.
        ranks = collect_list("rank")
        first_eligible_rank = array_min(
            array_except(sequence(lit(0), size(ranks)), ranks)
        )
        holders_by_block = (
            replicas.unionByName(moved_replicas)
            .join(self._receivers, "site")
            .groupBy("block_name")
        )
        self._holders = holders_by_block.agg(collect_list("site").alias("holders"))
        headroom_by_rank = broadcast(
            self._receivers.selectExpr("rank AS first_free", "room")
        )
        self.movable = checkpoint_frame(
            replicas.join(_build_ranked_sites(spark, self._surplus, "surplus"), "site")
            .filter("size BETWEEN 1 AND surplus")
            .join(
                moves.withColumnRenamed("from_site", "site"),
                ["block_name", "site"],
                "left_anti",
            )
            .join(
                holders_by_block.agg(first_eligible_rank.alias("first_free")),
                "block_name",
                "left",
            )
            .fillna(0, ["first_free"])
            .join(headroom_by_rank, "first_free")
            .filter("size <= room")
            .select(*replicas.columns, "surplus")
        )

    def moves(self, offers_per_task: int) -> DataFrame:
        """Plan at least one more move.

        Each site's candidates cover twice its surplus, so blocks that do not fit can be replaced in the same pass.
        """
        sized_replicas = salted_join(
            self.movable, self._fragments, ["campaign", "site"], "block_name"
        )
        ranked_replicas = with_running_total(
            sized_replicas, "size", ["fragment", "campaign", "block_name"], ["site"]
        )
        is_top_ranked = col("position") <= max(offers_per_task // len(self._surplus), 1)
        candidates = checkpoint_frame(
            ranked_replicas.filter(
                is_top_ranked | (col("running_total") / 2 <= col("surplus"))
            )
        )
        num_tasks = (candidates.count() - 1) // offers_per_task + 1
        moves = self._place(candidates, num_tasks)
        # Fall back to a single task when blocks exceed the per-task share of every destination's headroom.
        return (
            self._place(candidates.filter(is_top_ranked), 1)
            if num_tasks > 1 and moves.isEmpty()
            else moves
        )

    def _place(self, candidates: DataFrame, num_tasks: int) -> DataFrame:
        destination_fragments = self._fragments.unionByName(self._arrived).join(
            self._receivers, "site"
        )
        campaign_sites = (
            destination_fragments.groupBy("campaign", "site")
            .agg(F.sum("fragment").alias("fragment"))
            .groupBy("campaign")
            .agg(
                sort_array(collect_list(struct("fragment", "site")), asc=False)[
                    "site"
                ].alias("homes")
            )
        )
        candidates_with_holders = candidates.join(self._holders, "block_name", "left")
        return checkpoint_frame(
            assign_move_candidates(
                candidates_with_holders,
                campaign_sites,
                self._surplus,
                self._room,
                num_tasks,
            )
        )


def plan_moves(
    replicas: DataFrame,
    compute_targets: Callable[[SiteBytes], SiteBytes],
    offers_per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """Plan moves towards each site's target load until no movable replica remains.

    ``compute_targets`` maps current site loads to target loads. No replica moves twice and no site receives a
    block it already holds, so every block keeps its replication factor.
    """
    replicas = checkpoint_frame(replicas)
    fragments = checkpoint_frame(
        replicas.groupBy("campaign", "site").agg(F.sum("size").alias("fragment"))
    )
    excess = Counter(_collect_site_totals(fragments, "fragment"))
    excess.subtract(compute_targets(dict(excess)))

    moves = create_local_dataframe(replicas.sparkSession, [], MOVE_SCHEMA)
    while not (
        current_pass := _RebalancePass(replicas, fragments, moves, excess)
    ).movable.isEmpty():
        new_moves = current_pass.moves(offers_per_task)
        load_deltas = new_moves.selectExpr(
            "stack(2, from_site, -size, to_site, size) AS (site, size)"
        )
        excess.update(_collect_site_totals(load_deltas, "size"))
        moves = moves.unionByName(new_moves)
    return moves


def disk_rebalance_plan(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_DAY,
    offers_per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """Plan moves that bring disk sites near their mean load, limiting bytes moved and preserving campaign locality."""

    def compute_mean_load_targets(loads: SiteBytes) -> SiteBytes:
        return dict.fromkeys(loads, sum(loads.values()) // max(len(loads), 1))

    return plan_moves(
        _read_disk_replicas(spark, root, day),
        compute_mean_load_targets,
        offers_per_task,
    )


def capacity_rebalance_plan(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Plan moves that bring disk sites close to the same fill level. Sites without a capacity are left unchanged."""
    replicas = _read_disk_replicas(spark, root, day)
    capacities = _collect_site_totals(
        _read_site_capacities(spark, root).filter("capacity > 0"), "capacity"
    )

    def compute_equal_fill_targets(loads: SiteBytes) -> SiteBytes:
        total_stored = sum(loads.get(site, 0) for site in capacities)
        total_capacity = sum(capacities.values())
        return loads | {
            site: capacity * total_stored // total_capacity
            for site, capacity in capacities.items()
        }

    return plan_moves(replicas, compute_equal_fill_targets)


def site_fill_levels(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Compare each disk site's stored bytes with its pool capacity. The fill level is null without a capacity."""
    stored_sizes = (
        _read_disk_replicas(spark, root, day)
        .groupBy("site")
        .agg(F.sum("size").alias("stored"))
    )
    sites = stored_sizes.join(
        _read_site_capacities(spark, root), "site", "full"
    ).fillna(0)
    return sites.selectExpr(
        "*", "capacity - stored AS free", "try_divide(stored, capacity) AS fill_level"
    )
