"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte is predicted in
the longest context that has seen it, at the price of one escape from each longer context that has not. Escapes
follow method C, with exclusion (Moffat, "Implementing the PPM data compression scheme", 1990). The trees are
frozen while scoring, so a text has an exact code length under each language, and the shortest one wins.

A gram is a byte with the bytes before it, packed in an integer whose lowest byte is the latest.

No gram is ever dropped. A model too large for one task is dealt into parts, each of which reads all texts. A large
tree is divided between its branches, the contexts that end in the same byte: a prediction needs only its own branch
and the root, so the bits that the branches give a text add up to its code length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from stowage.llm.batches import chunk_with_overlap, iter_texts
from stowage.llm.frames import restore_columns, stash_columns
from stowage.operators.bounded import broadcast_if_small, create_local_dataframe
from stowage.workspace import checkpoint_frame

UNDETERMINED_LANGUAGE = "und"
PREDICTION_SCHEMA = "lang_pred string, score double"
ALPHABET_SIZE = 256
MAX_ORDER = 6
# No UTF-8 text holds this byte, so it can stand for the context before a text's beginning.
START_BYTE = b"\xff"
NGRAMS_PER_BATCH = 1 << 20
NGRAMS_PER_MODEL_PART = 2_000_000
# The price of declaring a text foreign and storing its bytes as they are. It spares short texts with a rare letter.
FOREIGN_BITS = 64


class ContextLevel(NamedTuple):
    """The contexts of one length in one language's tree, and the bytes seen after them. Keys are ascending."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # What a context's bytes count in the next shorter context, where an escape has ruled them out.
    excluded: np.ndarray


class ContextSubtree(NamedTuple):
    """The root of one language's tree with its branches from byte ``start`` to before ``end``, level by level."""

    start: int
    end: int
    levels: list[ContextLevel]


class LanguageModel(NamedTuple):
    """A tree of contexts of up to ``order`` bytes for each of the ``languages``, in ascending order.

    Each of the ``parts`` is a list of subtrees. ``firsts`` says where each language begins among all subtrees.
    """

    order: int
    languages: list[str]
    firsts: list[int]
    parts: list[Broadcast]


def _low_bytes_mask(count: int) -> int:
    return (1 << 8 * count) - 1


def _iter_ngram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """One gram per byte of the texts, in bounded packs: the row of each run of grams, its start, and the grams."""
    rows, runs, filled = [], [], 0

    def pack():
        starts = np.cumsum([0, *map(len, runs[:-1])])
        return (
            rows,
            starts,
            np.concatenate(runs, dtype=np.int64) & _low_bytes_mask(order + 1),
        )

    for row, text in enumerate(iter_texts(texts)):
        for piece in (
            chunk_with_overlap(START_BYTE * 7 + text.encode(), 7) if text else ()
        ):
            rows.append(row)
            runs.append(np.ndarray(len(piece) - 7, ">i8", piece, strides=(1,)))
            filled += len(piece)
            if filled >= NGRAMS_PER_BATCH:
                yield pack()
                rows, runs, filled = [], [], 0
    if rows:
        yield pack()


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for _, _, grams in _iter_ngram_batches(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                narrow = grams.astype(np.min_scalar_type(_low_bytes_mask(order + 1)))
                distinct, counts = np.unique(narrow, return_counts=True)
                columns = {
                    "lang": pa.repeat(lang, len(counts)),
                    "gram": distinct.astype(np.int64),
                    "count": counts,
                }
                yield pa.record_batch(columns)


def _build_context_tree(
    depths: np.ndarray, all_grams: np.ndarray, all_counts: np.ndarray
) -> list[ContextLevel]:
    levels = []
    for depth in range(depths.max() + 1):
        grams = all_grams[depths == depth]
        counts = all_counts[depths == depth]
        contexts, first, kinds = np.unique(
            grams >> 8, return_index=True, return_counts=True
        )
        shorter = (
            levels[-1].counts[
                np.searchsorted(levels[-1].grams, grams & _low_bytes_mask(depth))
            ]
            if depth
            else counts
        )
        totals = np.add.reduceat(counts, first)
        excluded = np.add.reduceat(shorter, first)
        levels.append(ContextLevel(grams, counts, contexts, totals, kinds, excluded))
    return levels


def _split_by_capacity(sizes: Iterable[int], room: int) -> Iterator[slice]:
    """Consecutive runs of the sizes that each fit the room. What is too large for it gets a run of its own."""
    start = end = filled = 0
    for size in sizes:
        if filled and filled + size > room:
            yield slice(start, end)
            start, filled = end, 0
        end, filled = end + 1, filled + size
    if end:
        yield slice(start, end)


def _compute_subtree_bounds(
    grams: DataFrame, max_grams: int
) -> Iterator[tuple[str, int, int, int]]:
    """The language, start, end and size of each subtree. Equal trees are divided alike, so their ties stay exact."""
    branch = expr(f"if(depth = 0, {ALPHABET_SIZE}, shiftright(gram, 8) & 255)").alias(
        "branch"
    )
    branches = (
        grams.groupBy("lang", branch)
        .count()
        .groupBy("lang")
        .agg(collect_list(array("branch", "count")))
    )
    for lang, counted in sorted(branches.collect()):
        known = dict(counted)
        root = known[ALPHABET_SIZE]
        sizes = [known.get(byte, 0) for byte in range(ALPHABET_SIZE)]
        for run in _split_by_capacity(sizes, max(max_grams - root, *sizes)):
            yield lang, run.start, run.stop, root + sum(sizes[run])


def _part(grams: DataFrame, bounds: list[tuple[str, int, int, int]]) -> Broadcast:
    wanted = broadcast(
        create_local_dataframe(
            grams.sparkSession, bounds, "lang string, start int, end int, size bigint"
        )
    )
    held = grams.join(wanted, "lang").where(
        "depth = 0 OR (shiftright(gram, 8) & 255) BETWEEN start AND end - 1"
    )
    rows = held.drop("end", "size").toArrow()
    subtrees = []
    for lang, start, end, _ in bounds:
        own = rows.filter(
            pc.and_(pc.equal(rows["lang"], lang), pc.equal(rows["start"], start))
        ).sort_by("gram")
        subtrees.append(
            ContextSubtree(
                start,
                end,
                _build_context_tree(
                    *(own[name].to_numpy() for name in ("depth", "gram", "count"))
                ),
            )
        )
    return grams.sparkSession.sparkContext.broadcast(subtrees)


def train_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = NGRAMS_PER_MODEL_PART
) -> LanguageModel:
    """Count every byte of every ``text`` in its contexts of up to ``order`` bytes, per ``lang``.

    The counts cover all rows; those without a language or a text teach nothing, and repeated rows count again.
    Every tree is kept whole. It is gathered and broadcast in parts of ``max_grams`` grams, or of one branch where
    that is larger, which bounds what a task holds and changes no result. The model lasts as long as its session.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    longest = (
        docs.where(col("lang").isNotNull())
        .select("lang", "text")
        .mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang string, gram bigint, count bigint",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    masks = array(
        *(lit(_low_bytes_mask(depth + 1)).cast("bigint") for depth in range(order + 1))
    )
    grams = checkpoint_frame(
        longest.select("*", posexplode(masks).alias("depth", "mask"))
        .groupBy("lang", "depth", expr("gram & mask").alias("gram"))
        .agg(F.sum("count").alias("count"))
    )
    bounds = list(_compute_subtree_bounds(grams, max_grams))
    firsts = {
        lang: place for place, (lang, start, _, _) in enumerate(bounds) if start == 0
    }
    parts = [
        _part(grams, bounds[run])
        for run in _split_by_capacity((size for *_, size in bounds), max_grams)
    ]
    return LanguageModel(order, list(firsts), list(firsts.values()), parts)


def _search_sorted_keys(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def compute_ngram_probabilities(
    tree: list[ContextLevel], grams: np.ndarray
) -> np.ndarray:
    """The probability that one language's tree gives the last byte of each gram after the bytes before it."""
    probability = np.ones(len(grams))
    pending = np.arange(len(grams))
    excluded = np.zeros(len(grams), np.int64)
    for depth, level in reversed(list(enumerate(tree))):
        keys = grams[pending] & _low_bytes_mask(depth + 1)
        context, known = _search_sorted_keys(level.contexts, keys >> 8)
        gram, seen = _search_sorted_keys(level.grams, keys)
        escape = level.kinds[context]
        weight = np.where(seen, level.counts[gram], escape)
        total = level.totals[context] - excluded + escape
        probability[pending[known]] *= weight[known] / total[known]
        pending = pending[~seen]
        excluded = np.where(known, level.excluded[context], 0)[~seen]
    probability[pending] /= ALPHABET_SIZE - len(tree[0].grams)
    return probability


def _compute_subtree_code_lengths(
    subtrees: list[ContextSubtree], order: int, texts: pa.Array
) -> np.ndarray:
    """The bits of each text (row) for the bytes that each subtree (column) predicts."""
    bits = np.zeros((len(texts), len(subtrees)))
    for rows, starts, grams in _iter_ngram_batches(texts, order):
        codes, distinct = pd.factorize(grams)
        ascending = np.argsort(distinct)
        branches = distinct[ascending] >> 8 & 255
        for column, (start, end, levels) in enumerate(subtrees):
            own = ascending[(start <= branches) & (branches < end)]
            costs = np.zeros(len(distinct))
            costs[own] = -np.log2(compute_ngram_probabilities(levels, distinct[own]))
            np.add.at(bits[:, column], rows, np.add.reduceat(costs[codes], starts))
    return bits


def compute_code_lengths(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """The bits that each text (row) takes under each language (column), with the whole model in this process."""
    bits = (
        _compute_subtree_code_lengths(part.value, model.order, texts)
        for part in model.parts
    )
    return np.add.reduceat(
        np.hstack([np.empty((len(texts), 0)), *bits]), model.firsts, axis=1
    )


def _predict_languages(
    languages: list[str], bits: np.ndarray, sizes: pa.Array
) -> pa.Array:
    """The best language and its score, for texts of the given code lengths and ``sizes`` in bytes."""
    names = pa.array(languages).take(bits.argmin(axis=1))
    rivals = np.column_stack([bits, 8.0 * sizes.fill_null(0).to_numpy() + FOREIGN_BITS])
    odds = np.exp2(rivals.min(axis=1, keepdims=True) - rivals)
    score = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
    return pa.StructArray.from_arrays([names, pa.array(score)], ["lang_pred", "score"])


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _predict_with_partitioned_model(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The ``guess`` for the ``digest`` of each text with a letter. A task holds one part, and only bits are moved."""
    order, languages, firsts, parts = model

    def scored(number: int, part: Broadcast) -> DataFrame:
        def part_bits(texts: pa.Array) -> pa.Array:
            bits = _compute_subtree_code_lengths(part.value, order, texts)
            return pa.FixedSizeListArray.from_arrays(bits.ravel(), bits.shape[1]).cast(
                pa.list_(pa.float64())
            )

        bits = arrow_udf(part_bits, "array<double>")("text")
        size = octet_length("text")
        return lettered.select(
            _text_digest(),
            size.alias("size"),
            lit(number).alias("part"),
            bits.alias("bits"),
        )

    def best_language(bits: pa.Array, sizes: pa.Array) -> pa.Array:
        by_subtree = pc.list_flatten(bits).to_numpy().reshape(len(bits), -1)
        return _predict_languages(
            languages, np.add.reduceat(by_subtree, firsts, axis=1), sizes
        )

    lettered = docs.where(_has_letter())
    return (
        reduce(
            DataFrame.unionByName,
            (scored(number, part) for number, part in enumerate(parts)),
        )
        .dropDuplicates(["digest", "part"])
        .groupBy("digest", "size")
        .agg(
            flatten(sort_array(collect_list(struct("part", "bits")))["bits"]).alias(
                "bits"
            )
        )
        .select(
            "digest",
            arrow_udf(best_language, PREDICTION_SCHEMA)("bits", "size").alias("guess"),
        )
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language that codes the whole text in the fewest bits, and its ``score``.

    The score is that language's probability if all are equally likely beforehand. The text's plain bytes compete
    as well, so a text that no language can compress, such as one in an unknown script, scores near 0. A tie goes to
    the first language by code point. A text that is null or has no letter is ``und`` with score 0, as is every text
    if the model has learnt no language.
    """

    def best_language(texts: pa.Array) -> pa.Array:
        return _predict_languages(
            model.languages, compute_code_lengths(model, texts), pc.binary_length(texts)
        )

    guess = struct(
        lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), lit(0.0).alias("score")
    )
    if len(model.parts) > 1:
        guesses = broadcast_if_small(_predict_with_partitioned_model(docs, model))
        guessed = stash_columns(docs, _text_digest()).join(guesses, "digest", "left")
        guessed = guessed.withColumn("guess", coalesce("guess", guess))
    else:
        if model.parts:
            # Marked so that a later filter on the result is not pushed down as a second scoring.
            best = arrow_udf(best_language, PREDICTION_SCHEMA).asNondeterministic()
            guess = when(_has_letter(), best("text")).otherwise(guess)
        guessed = stash_columns(docs, guess.alias("guess"))
    return restore_columns(guessed.select("*", "guess.*"), "lang_pred", "score")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` whose language is identified with at least ``min_score``.

    A model without languages can tell nothing, so with it only the texts without a letter go.
    """
    if not model.languages:
        return docs.where(_has_letter())
    scored = identify_language(stash_columns(docs, "text"), model)
    return restore_columns(
        scored.where(
            (col("lang_pred") != UNDETERMINED_LANGUAGE) & (col("score") >= min_score)
        )
    )
