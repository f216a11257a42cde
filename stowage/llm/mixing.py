"""Mix data sources according to a curriculum that varies each source's weight during training.

Training progress is a position from 0 to 1. The integral of a source's weight up to a position is its cumulative
token demand, and the full integral determines its token target. Each source's documents repeat in the same shuffled
order every epoch, and each is assigned the position where cumulative demand reaches its midpoint. Sorting by
position produces a stream whose mixture follows the schedule throughout. Token counts here are word counts.

Only built-in Spark functions are used. Each source is split into hash-range buckets (``band``), so large sources
are distributed across all tasks and any number of sources is supported. The output is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    explode_outer,
    forall,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    sequence,
    shiftright,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stowage.functions.numbers import null_to_zero
from stowage.llm.frames import restore_columns, stash_columns, with_prefix_sums
from stowage.operators.bounded import broadcast_if_small
from stowage.operators.ranking import with_position
from stowage.workspace import checkpoint_frame

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return null_to_zero(regexp_count(text_col, lit(WORD_PATTERN))).cast("bigint")


def build_ramp_schedule(
    docs: DataFrame, weights: Sequence[float], smoothing: float = 0.25
) -> DataFrame:
    """Build a linear schedule, assigning ``weights`` round-robin to sources sorted by code point with nulls last.

    Training starts with a more uniform mixture, each weight shifted towards the mean by the fraction ``smoothing``,
    and ends with a more skewed one. Each source's average weight over the run equals its assigned weight.
    """
    sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    source_count = max(sources.count(), 1)
    full_cycles, remainder = divmod(source_count, len(weights))
    mean_weight = (full_cycles * sum(weights) + sum(weights[:remainder])) / source_count
    weight = lit([float(w) for w in weights])[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
    shift = least(smoothing * (mean_weight - weight), weight)
    return sources.select(
        "source", array(weight + shift, weight - shift).alias("weights")
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("queue")


def _integrate_schedule(weights: Column) -> Column:
    """Return the cumulative trapezoidal integral at each point of a schedule, assuming unit spacing."""

    def integrate_up_to(weight: Column, index: Column) -> Column:
        total = aggregate(
            F.slice(weights, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return total - (weights[0] + weight) / 2

    return transform(weights, integrate_up_to)


def _position_at_share(share: Column) -> Column:
    """Solve a quadratic for the position where a source's cumulative demand reaches ``share`` (> 0) of its total."""
    weights, areas = col("weights"), col("areas")
    target_area = share * element_at(areas, -1)
    segment = size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = target_area - areas[segment]
    intercept = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    offset = (
        2
        * residual
        / (
            intercept
            + sqrt(greatest(intercept * intercept + 2 * slope * residual, lit(0.0)))
        )
    )
    return (segment + offset) / (size(weights) - 1)


def _solve_token_rate(sources: DataFrame, budget: float) -> float:
    """Return the tokens per unit of ``weight`` after redistributing allocations that exceed a source's ``cap``.

    Each iteration can only increase the rate and cap more sources. Weights are summed as decimals so that the
    result does not depend on task order.
    """
    rate = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * rate
        remaining_tokens, uncapped_weight = sources.agg(
            budget * F.sum("source_size")
            - null_to_zero(F.sum(when(is_capped, col("cap")))),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))).cast(
                "double"
            ),
        ).first()
        if not uncapped_weight or remaining_tokens / uncapped_weight <= rate:
            return rate
        rate = remaining_tokens / uncapped_weight


def _compute_token_targets(
    source_sizes: DataFrame, schedule: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's schedule and token ``target``, its weighted share of the budget capped at ``max_epochs``."""
    raw_weights = col("weights").cast("array<double>")
    is_valid = (size(raw_weights) >= 2) & forall(
        raw_weights, lambda weight: weight >= 0
    )
    weights = when(is_valid, raw_weights).otherwise(
        raise_error("a schedule needs two or more weights, none negative")
    )
    curves = (
        schedule.select(_source_join_key(), weights.alias("weights"))
        .groupBy("queue")
        .agg(F.max("weights").alias("weights"))
    )
    sources = source_sizes.join(curves, "queue", "left").withColumn(
        "areas", _integrate_schedule(col("weights"))
    )

    weight = null_to_zero(element_at("areas", -1) / (size("weights") - 1))
    cap = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    sources = checkpoint_frame(sources.withColumns({"weight": weight, "cap": cap}))
    return sources.withColumn(
        "target", least("cap", col("weight") * _solve_token_rate(sources, budget))
    ).drop("weight", "cap")


def mix_by_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Build the training stream, with one row per document occurrence, globally sorted by ``position``.

    ``schedule`` has one row per ``source``, with ``weights`` at two or more evenly spaced training positions that
    are linearly interpolated. If a source has multiple rows, the maximum array is used. The total token budget is
    ``budget`` times the word count of ``docs``, and each source ends within half a document of its target.

    Adds ``size`` (word count), ``source_size``, ``target`` (per source), ``showings`` (occurrences per document),
    ``epoch`` (zero-based) and ``position``. With ``keep_unused``, unsampled documents are appended once with null
    epoch and position. These include all documents with no words or from sources missing from the schedule.
    Null is treated as its own source, duplicate rows are sampled separately, and empty input gives empty output.
    """
    shuffle_key = xxhash64(lit(seed), "doc_id", "text")
    bucket_bits = (
        4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    keyed_docs = stash_columns(
        docs,
        _source_join_key(),
        word_count("text").alias("size"),
        shuffle_key.alias("ticket"),
    )
    keyed_docs = keyed_docs.withColumn("band", shiftright("ticket", 64 - bucket_bits))

    bucket_sizes = checkpoint_frame(
        keyed_docs.groupBy("queue", "band").agg(F.sum("size").alias("size"))
    )
    source_sizes = bucket_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    source_targets = broadcast_if_small(
        _compute_token_targets(source_sizes, schedule, budget, max_epochs)
    )
    docs_with_offsets = with_prefix_sums(
        keyed_docs, bucket_sizes, ["queue"], ["ticket"]
    ).join(source_targets, "queue")

    midpoint = col("size_before") + col("size") / 2
    epoch_count = ceil((col("target") - midpoint) / col("source_size"))
    occurrence_count = (
        when(col("size") > 0, greatest(epoch_count, lit(0))).otherwise(0).cast("int")
    )
    epochs = when(col("showings") > 0, sequence(lit(0), col("showings") - 1))
    mixed_docs = (
        docs_with_offsets.withColumn("showings", occurrence_count)
        .withColumn("epoch", explode_outer(epochs) if keep_unused else explode(epochs))
        .withColumn(
            "share", try_divide(midpoint + col("epoch") * col("source_size"), "target")
        )
        .withColumn(
            "position",
            when(col("showings") > 0, _position_at_share(least("share", lit(1.0)))),
        )
        .orderBy(asc_nulls_last("position"), "queue", "ticket")
    )
    return restore_columns(
        mixed_docs, "size", "source_size", "target", "showings", "epoch", "position"
    )
