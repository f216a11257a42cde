"""Parallel bin packing of candidate blocks into the free capacity of sites.

Each task gets the move candidates for a fraction of the blocks, and the same fraction of every site's surplus and
free capacity. Tasks can thus fill their quotas greedily and independently without exceeding either site total.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from sys import intern
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowage.operators.joins import salted_join

MOVE_SCHEMA = (
    "block_name string, campaign string, from_site string, to_site string, size bigint"
)
# Batch size for converting rows between Arrow and Python.
ROWS_PER_BATCH = 500


class MoveCandidate(NamedTuple):
    """A replica that can be moved off its site. Each site's candidates are selected in ``position`` order."""

    position: int
    site: str
    block_name: str
    campaign: str
    size: int
    # Sites with free capacity that already hold the block.
    holders: tuple[str, ...]


def _bin_pack(
    candidates: list[MoveCandidate],
    preferred_sites: dict[str, list[str]],
    surplus: dict[str, int],
    room: dict[str, int],
) -> Iterator[tuple]:
    """Yield moves until no candidate fits. Each pass selects up to each site's surplus and places the largest first."""
    sites_by_block = {
        candidate.block_name: candidate.holders for candidate in candidates
    }
    while candidates:
        remaining_surplus, max_free_space, selected, deferred = (
            dict(surplus),
            max(room.values()),
            [],
            [],
        )
        for candidate in (
            candidate
            for candidate in candidates
            if candidate.size <= min(surplus[candidate.site], max_free_space)
        ):
            fits = candidate.size <= remaining_surplus[candidate.site]
            remaining_surplus[candidate.site] -= candidate.size * fits
            (selected if fits else deferred).append(candidate)
        for _, source, block, campaign, size, *_ in sorted(
            selected, key=lambda candidate: -candidate.size
        ):
            replica_sites = set(sites_by_block[block])
            target = next(
                (
                    site
                    for site in preferred_sites[campaign]
                    if room[site] >= size and site not in replica_sites
                ),
                None,
            )
            if target is None:
                free_space, target = max(
                    ((room[other], other) for other in room.keys() - replica_sites),
                    default=(0, None),
                )
                if free_space < size:
                    continue
                preferred_sites[campaign].append(target)
            surplus[source] -= size
            room[target] -= size
            sites_by_block[block] += (target,)
            yield block, campaign, source, target, size
        candidates = deferred


def _read_partition(
    batches: Iterable[pa.RecordBatch],
) -> tuple[list[MoveCandidate], dict[str, list[str]]]:
    """Return a partition's sorted candidates and preferred sites by campaign, interning site names to save memory."""
    candidates = []
    preferred_sites = defaultdict(list)
    chunks = (
        batch.slice(offset, ROWS_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), ROWS_PER_BATCH)
    )
    for row in (row for chunk in chunks for row in chunk.to_pylist()):
        if row["homes"] is not None:
            preferred_sites[row["campaign"]] = list(map(intern, row["homes"]))
        else:
            site = intern(row["site"])
            holders = tuple(map(intern, row["holders"] or ()))
            candidates.append(
                MoveCandidate(
                    row["position"],
                    site,
                    row["block_name"],
                    row["campaign"],
                    row["size"],
                    holders,
                )
            )
    return sorted(candidates), preferred_sites


def _bin_pack_partition(
    surplus: dict[str, int],
    room: dict[str, int],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moves = _bin_pack(*_read_partition(batches), dict(surplus), dict(room))
    while rows := [
        dict(zip(schema.names, move)) for move in islice(moves, ROWS_PER_BATCH)
    ]:
        yield pa.RecordBatch.from_pylist(rows, schema)


def assign_move_candidates(
    candidates: DataFrame,
    preferred_sites: DataFrame,
    surplus: dict[str, int],
    room: dict[str, int],
    num_tasks: int,
) -> DataFrame:
    """Assign target sites to rows with the ``MoveCandidate`` columns. With a single task, no feasible move is left.

    ``preferred_sites`` lists the sites with free capacity that hold each ``campaign``, largest share first. The list
    can include nearly every site, so it is sent to a task once as a separate row instead of with every candidate.
    """
    quotas = (
        {site: amount // num_tasks for site, amount in amounts.items()}
        for amounts in (surplus, room)
    )
    schema = StructType.fromDDL(MOVE_SCHEMA)
    candidates = candidates.select(
        *MoveCandidate._fields, pmod(F.hash("block_name"), lit(num_tasks)).alias("task")
    )
    task_sites = salted_join(
        candidates.select("campaign", "task").distinct(),
        preferred_sites,
        ["campaign"],
        "task",
    )
    partitioned_df = (
        candidates.unionByName(task_sites, allowMissingColumns=True)
        .repartitionById(num_tasks, "task")
        .drop("task")
    )
    return partitioned_df.mapInArrow(
        partial(_bin_pack_partition, *quotas, to_arrow_schema(schema)), schema
    )
