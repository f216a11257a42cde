"""Benchmark contamination detection in training documents, using spaced seeds to tolerate word substitutions.

Words are lowercased runs of letters, marks and digits; in scripts without spaces, each letter with its marks is a
word. A document overlaps a benchmark item if 13 consecutive words align with the item with at most 2 mismatches.
An item with fewer than 11 words must match in full, however short it is.

A seed is the hash of the words at a mask's 1 positions. For any two substitutions in a window, one of the masks fits
in the window with zeros at both, so no overlap is missed. Documents and items are joined on their seeds, and each
candidate match is verified against its context words. A size-bounded bitmap of the item seeds filters out almost all
other seeds as they are generated, so few false positives reach the join and no text is shuffled. An item that is too
short for the masks has a single seed, the hash of all its words.
"""

from __future__ import annotations

import logging
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    collect_set,
    element_at,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from stowage.functions.numbers import null_to_zero
from stowage.llm.batches import to_code_points, chunk_at_whitespace, iter_texts
from stowage.llm.frames import document_key, restore_columns, stash_columns
from stowage.operators.bounded import MAX_BROADCAST_ROWS, broadcast_if_small
from stowage.operators.joins import salted_join
from stowage.workspace import checkpoint_frame

log = logging.getLogger(__name__)

WINDOW, MAX_SUBSTITUTIONS = 13, 2
# At least one of these masks matches in any window with at most MAX_SUBSTITUTIONS mismatches.
SEED_MASKS = ("1011111", "1110001101")
MIN_MASK_LENGTH = min(map(len, SEED_MASKS))
# Maximum number of words that can precede a seed within a window.
LEADING_CONTEXT_WORDS = WINDOW - MIN_MASK_LENGTH
# Unicode character name prefixes for scripts written without spaces between words.
UNSPACED_SCRIPTS = (
    *(
        "CJK ",
        "IDEOGRAPHIC ",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO ",
        "YI ",
    ),
    *(
        "THAI ",
        "LAO ",
        "KHMER ",
        "MYANMAR ",
        "TAI ",
        "NEW TAI ",
        "JAVANESE ",
        "BALINESE ",
    ),
)
WORDS_PER_BATCH = 1 << 16
BITS_PER_SEED, MAX_BITMAP_BITS = 1024, 29
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _WordHasher:
    """Tokenizes text and hashes each word to an odd 32-bit value. Even values are reserved for padding."""

    def __init__(self):
        # Unicode has no letters or digits beyond its first four planes.
        self._folded = np.zeros(4 << 16, np.uint32)
        self._unspaced, self._marks = np.zeros((2, len(self._folded)), bool)
        for code_point, character in enumerate(map(chr, range(len(self._folded)))):
            if (category := unicodedata.category(character)[0]) in "LMN":
                self._folded[code_point], self._marks[code_point] = (
                    ord(character.lower()[0]),
                    category == "M",
                )
                self._unspaced[code_point] = unicodedata.name(character, "").startswith(
                    UNSPACED_SCRIPTS
                )
        self._first_unspaced = self._unspaced.argmax()
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, text: str) -> np.ndarray:
        chars = self._folded.take(to_code_points(f" {text}"), mode="clip")
        if len(chars) > len(self._powers):
            factors = (HASH_MULTIPLIER, pow(int(HASH_MULTIPLIER), -1, 1 << 64))
            self._powers, self._inverses = (
                np.cumprod(np.full(2 * len(chars), f, np.uint64)) for f in factors
            )
        in_word = chars != 0
        is_word_start = in_word[1:] > in_word[:-1]
        if chars.max() >= self._first_unspaced:
            is_unspaced = self._unspaced.take(chars)
            is_word_start |= (
                in_word[1:]
                & (is_unspaced[1:] | is_unspaced[:-1])
                & ~self._marks.take(chars[1:])
            )
        starts = np.flatnonzero(is_word_start) + 1
        # Polynomial hash of each word, scaled by the inverse power so that it is independent of the word's position.
        hashes = (
            np.add.reduceat(chars * self._powers[: len(chars)], starts)
            * self._inverses[starts]
        )
        return ((hashes ^ (hashes >> 29)) * HASH_MULTIPLIER >> 32).astype(np.uint32) | 1


def _iter_word_batches(
    texts: pa.Array, hasher: _WordHasher, padding: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row index, text start offsets, word hashes) per batch of texts, with padding around each text."""
    separator = np.full(WINDOW, padding, np.uint32)
    first_row = 0
    starts = []
    chunks = [separator]
    offset = WINDOW
    for row_number, text in enumerate(iter_texts(texts), 1):
        starts.append(offset)
        word_chunks = [*map(hasher, chunk_at_whitespace(text)), separator]
        chunks += word_chunks
        offset += sum(map(len, word_chunks))
        if offset >= WORDS_PER_BATCH or row_number == len(texts):
            yield first_row, np.array(starts), np.concatenate(chunks)
            first_row = row_number
            starts = []
            chunks = [separator]
            offset = WINDOW


def _extract_seeds(
    words: np.ndarray, mask: str, bitmap: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and seeds where the mask does not overlap padding, filtered by ``bitmap`` if given."""
    count = len(words) - len(mask) + 1
    seeds = np.full(count, int(mask, 2) << 32, np.uint64)
    for offset in (offset for offset, flag in enumerate(mask) if flag == "1"):
        seeds ^= words[offset : offset + count]
        seeds *= HASH_MULTIPLIER
    seeds = (seeds ^ (seeds >> 32)).view(np.int64)
    is_valid = words[:count] & words[len(mask) - 1 :] & 1
    if bitmap is not None:
        is_valid = is_valid & (bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63))
    positions = np.flatnonzero(is_valid)
    return positions, seeds[positions]


def _extract_short_item_seeds(
    words: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and full-text seeds of texts that are too short for any spaced mask."""
    lengths = np.diff(starts, append=len(words)) - WINDOW
    for length in np.intersect1d(lengths, range(1, MIN_MASK_LENGTH)):
        positions, seeds = _extract_seeds(words, "1" * length, None)
        is_full_text = np.isin(positions, starts[lengths == length])
        yield positions[is_full_text], seeds[is_full_text]


def _build_seed_rows(
    texts: DataFrame,
    key: str,
    hasher: _WordHasher,
    bitmap: Broadcast | None = None,
    masks: Sequence[str] = SEED_MASKS,
) -> DataFrame:
    """Return one row per ``seed`` with its text's ``key``, start position (``word``) and context (``around``)."""
    # Documents and items use different padding values, so positions outside the texts never match.
    padding = 0 if bitmap is None else 2

    def build_batch(
        keys: pa.Array,
        starts: np.ndarray,
        words: np.ndarray,
        positions: np.ndarray,
        seeds: np.ndarray,
    ):
        row_indices = np.searchsorted(starts, positions, side="right") - 1
        context_words = words.view(np.int32)[
            positions[:, None] + np.arange(-LEADING_CONTEXT_WORDS, WINDOW)
        ].ravel()
        contexts = pa.FixedSizeListArray.from_arrays(
            context_words, LEADING_CONTEXT_WORDS + WINDOW
        ).cast(pa.list_(pa.int32()))
        return pa.record_batch(
            [keys.take(row_indices), seeds, positions - starts[row_indices], contexts],
            schema.names,
        )

    def generate_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, starts, words in _iter_word_batches(
                batch["text"], hasher, padding
            ):
                short_seeds = (
                    _extract_short_item_seeds(words, starts) if bitmap is None else ()
                )
                all_seeds = np.hstack(
                    [
                        *(
                            _extract_seeds(words, mask, bitmap and bitmap.value)
                            for mask in masks
                        ),
                        *short_seeds,
                    ]
                )
                for i in range(0, all_seeds.shape[1], WORDS_PER_BATCH):
                    yield build_batch(
                        batch[key][first_row:],
                        starts,
                        words,
                        *all_seeds[:, i : i + WORDS_PER_BATCH],
                    )

    schema = StructType(
        [
            texts.schema[key],
            *StructType.fromDDL("seed bigint, word bigint, around array<int>"),
        ]
    )
    return texts.select(key, "text").mapInArrow(generate_seeds, schema)


def _build_seed_bitmap(seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a bitmap sized for ``seed_count`` seeds, setting the bit indexed by each seed's low-order bits."""
    bitmap = np.zeros(
        1
        << (min(((seed_count + 1) * BITS_PER_SEED).bit_length(), MAX_BITMAP_BITS) - 6),
        np.int64,
    )
    cell_index = shiftright("seed", 6).bitwiseAND(len(bitmap) - 1).alias("cell")
    cells = (
        seeds.groupBy(cell_index)
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
        .toArrow()
    )
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _max_matching_words() -> Column:
    """Return the maximum number of positions where the document and item match in any window around a seed hit."""
    match_bits = expr(
        " + ".join(
            f"if(around[{i}] = expected[{i}], {1 << i}, 0)"
            for i in range(LEADING_CONTEXT_WORDS + WINDOW)
        )
    )
    window_masks = [
        ((1 << WINDOW) - 1) << start for start in range(LEADING_CONTEXT_WORDS + 1)
    ]

    def count_max_matches(bits: Column) -> Column:
        return greatest(*(bit_count(bits.bitwiseAND(mask)) for mask in window_masks))

    # As a lambda argument the bitmask is evaluated once; a column expression would be inlined for each window.
    return transform(array(match_bits), count_max_matches)[0]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, max_broadcast_seeds: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return one row per contaminated ``document`` (a struct containing its ``doc_id``).

    ``item_id`` is the smallest overlapping item id, ``first_word`` is the zero-based position of the first verified
    seed, and ``matching_words`` is the highest match count in any window. A benchmark with more than
    ``max_broadcast_seeds`` seeds uses a shuffle join, with frequent seeds salted. Items with no words cannot be
    searched for; their count is logged as a warning.
    """
    if empty_count := benchmark.filter(
        ~col("text").rlike(r"[\p{L}\p{M}\p{N}]").eqNullSafe(True)
    ).count():
        log.warning(
            "%d benchmark items have no word and cannot be searched for", empty_count
        )
    hasher = _WordHasher()
    item_seeds = _build_seed_rows(benchmark, "item_id", hasher).withColumnRenamed(
        "around", "expected"
    )
    # Deduplicate passages shared by several items so that each is verified once.
    passages = item_seeds.groupBy("seed", "expected").agg(
        F.min("item_id").alias("item_id")
    )
    word_count = size(F.filter("expected", lambda word: word != 0))
    is_full_item = (element_at("expected", 1) == 0) & (element_at("expected", -1) == 0)
    min_matches = least(when(is_full_item, word_count), lit(WINDOW - MAX_SUBSTITUTIONS))
    passages = checkpoint_frame(passages.withColumn("needed", min_matches))

    seed_count, lengths = passages.agg(F.count("*"), collect_set("needed")).first()
    masks = [
        *SEED_MASKS,
        *("1" * length for length in sorted(lengths) if length < MIN_MASK_LENGTH),
    ]
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(passages, seed_count)
    )
    candidates = _build_seed_rows(
        docs.select(document_key(), "text"), "document", hasher, bitmap, masks
    )
    if seed_count <= max_broadcast_seeds:
        hits = candidates.join(broadcast(passages), "seed")
    else:
        hits = salted_join(checkpoint_frame(candidates), passages, ["seed"], "document")

    return (
        hits.withColumn("matching_words", _max_matching_words())
        .filter("matching_words >= needed")
        .groupBy("document")
        .agg(
            F.min("item_id").alias("item_id"),
            F.min("word").alias("first_word"),
            F.max("matching_words").alias("matching_words"),
        )
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag and ``item_id``, ``first_word`` and ``matching_words`` from ``find_overlaps``.

    For a clean document those three are null, null and 0. Null and empty texts are clean, as are all documents if
    the benchmark is empty. Each row is evaluated on its own text, even if its ``doc_id`` is null or duplicated.
    """
    overlaps = broadcast_if_small(find_overlaps(docs, benchmark))
    flagged = stash_columns(docs, document_key()).join(overlaps, "document", "left")
    flag_cols = {
        "contaminated": col("matching_words").isNotNull(),
        "matching_words": null_to_zero("matching_words"),
    }
    return restore_columns(
        flagged.withColumns(flag_cols),
        "contaminated",
        "item_id",
        "first_word",
        "matching_words",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contamination`` marks as contaminated."""
    flagged = flag_contamination(stash_columns(docs, "doc_id", "text"), benchmark)
    return restore_columns(flagged.filter("NOT contaminated"))
