"""Near-duplicate detection with SimHash (Charikar, 2002), using the Gray-order index to group documents.

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the search, so any number of
duplicates takes one index entry. The joins that map groups back to documents are salted to handle skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from stowage.llm.batches import chunk_at_whitespace, iter_texts
from stowage.llm.frames import document_key, restore_columns, stash_columns
from stowage.llm.gray_index import find_spanning_edges
from stowage.operators.components import connected_components
from stowage.operators.joins import salted_join
from stowage.workspace import checkpoint_frame

SHINGLE_WORDS, MAX_DISTANCE = 3, 3
HASH_SEED = 42


def _iter_shingle_hashes(text: str, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of a text's shingles, one chunk at a time."""
    words, word_count = [], 0
    for chunk in chunk_at_whitespace(text):
        # On bytes, lower() only affects A-Z and split() only recognises ASCII whitespace.
        chunk_words = chunk.encode().lower().split()
        words, word_count = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + chunk_words, word_count + len(chunk_words)
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        yield np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
    if 0 < word_count < shingle_words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def _compute_simhash(text: str, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for hashes in _iter_shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0]


def simhash_fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text column as a bigint.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the
    shingle hashes, including duplicates. A text shorter than one shingle is treated as a single shingle. Null texts
    and texts without words hash to zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in iter_texts(texts)],
            pa.int64(),
        )

    return arrow_udf(simhash, "bigint")(text_col)


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and its group's first document (``leader``)."""
    sort_key = struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    distinct_df = checkpoint_frame(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components_df = connected_components(
        checkpoint_frame(find_spanning_edges(distinct_df, max_distance))
    )
    members_df = checkpoint_frame(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
    )

    connected_df = members_df.filter(col("component").isNotNull())
    representatives_df = connected_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    singletons_df = members_df.filter(col("component").isNull()).withColumn(
        "leader", col("first")
    )
    return (
        salted_join(connected_df, representatives_df, ["component"], "fingerprint")
        .unionByName(singletons_df)
        .drop("component")
    )


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    return checkpoint_frame(
        docs_df.select(
            document_key(),
            simhash_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Texts without words
    have fingerprint zero and are matched like any other. Null ids are included; a group with only null ids has a
    null ``component_id``. Texts are never truncated, duplicate rows are preserved, and empty input returns no rows.
    """
    fingerprints_df = _compute_fingerprints(docs_df, shingle_words)
    groups_df = _find_group_representatives(fingerprints_df, max_distance).selectExpr(
        "fingerprint", "leader.document.doc_id AS component_id"
    )
    grouped_df = salted_join(fingerprints_df, groups_df, ["fingerprint"], "document")
    return grouped_df.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, choosing one with the minimum id.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    representatives_df = _find_group_representatives(
        _compute_fingerprints(docs_df, shingle_words), max_distance
    ).filter("first = leader")
    deduplicated_df = stash_columns(docs_df, document_key()).dropDuplicates(
        ["document"]
    )
    return restore_columns(
        deduplicated_df.join(
            representatives_df.select("leader.document"), "document", "left_semi"
        )
    )
