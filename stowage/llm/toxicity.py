"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Each text is represented as a bag of hashed 3- to 8-character n-grams from its lowercased, space-padded words.
Each feature is scaled by the log-likelihood ratio of its n-gram in toxic versus non-toxic texts, so regularisation
shrinks uninformative n-grams while barely affecting discriminative ones (Wang and Manning, "Baselines and bigrams",
2012). Term frequencies are log-scaled. There is no length normalisation, so a toxic passage is not diluted in a
long text. Counting and fitting are distributed and use every labelled row.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stowage.llm.batches import to_code_points, chunk_at_whitespace, iter_texts
from stowage.llm.frames import prefilter_by_key_hash
from stowage.operators.bounded import broadcast_if_small
from stowage.workspace import checkpoint_frame

SHORTEST_GRAM, LONGEST_GRAM = 3, 8
HASH_BITS = 22
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Minimum G statistic and absolute log-count ratio for an n-gram to be selected as a feature.
MIN_EVIDENCE, MIN_RATIO = 8.0, 1.0
MAX_FEATURES = 1 << 17
SMOOTHING = 2.0
EXAMPLES_PER_TASK = 125_000
# Counts are shuffled as compressed blocks of this many hashes; one row per hash takes ten times the bytes.
HASHES_PER_BLOCK = 1 << 14


class ToxicityModel(NamedTuple):
    """Linear model: the log-odds are ``intercept`` plus ``weights`` times the log-scaled counts of hashed ``grams``."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def _count_chunk_ngrams(
    chunk: str, ngram_mask: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    code_points = to_code_points(f" {' '.join(chunk.lower().split())} ")
    rolling_hash = code_points * HASH_MULTIPLIER
    is_word_char = code_points != ord(" ")
    ngram_arrays = []
    in_word = np.ones(len(code_points) - 1, bool)
    for length in range(2, LONGEST_GRAM + 1):
        rolling_hash = (
            (rolling_hash[:-1] ^ (rolling_hash[:-1] >> 15)) + code_points[length - 1 :]
        ) * HASH_MULTIPLIER
        if length >= SHORTEST_GRAM:
            ngrams = rolling_hash >> (32 - HASH_BITS)
            ngram_arrays.append(
                ngrams[
                    in_word if ngram_mask is None else in_word & ngram_mask.take(ngrams)
                ]
            )
        in_word = in_word[:-1] & is_word_char[length - 1 : -1]
    return np.unique(np.concatenate(ngram_arrays), return_counts=True)


def hash_ngrams(
    text: str, ngram_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-gram hashes and log-scaled counts, optionally filtered by ``ngram_mask``."""
    chunk_results = (
        _count_chunk_ngrams(chunk, ngram_mask) for chunk in chunk_at_whitespace(text)
    )
    ngrams, counts = next(chunk_results)
    for chunk_ngrams, chunk_counts in chunk_results:
        ngrams, indices = np.unique(
            np.concatenate([ngrams, chunk_ngrams]), return_inverse=True
        )
        counts = np.bincount(indices, np.concatenate([counts, chunk_counts]))
    return ngrams, 1 + np.log(counts)


def _build_ngram_mask(ngrams: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << HASH_BITS, bool)
    mask[ngrams] = True
    return mask


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = None
    for batch in batches:
        counts = np.zeros((2, 1 << HASH_BITS), np.int32) if counts is None else counts
        for text, label in zip(iter_texts(batch["text"]), batch["label"].to_pylist()):
            counts[label][hash_ngrams(text)[0]] += 1
    if counts is not None:
        offsets = range(0, 1 << HASH_BITS, HASHES_PER_BLOCK)
        blocks = (
            counts[:, offset : offset + HASHES_PER_BLOCK].tobytes()
            for offset in offsets
        )
        compressed = [pa.compress(block, "zstd", asbytes=True) for block in blocks]
        yield pa.record_batch({"first": list(offsets), "packed": compressed})


def _sum_count_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros((2, HASHES_PER_BLOCK), np.int64))
    for batch in batches:
        for offset, compressed in zip(batch["first"].to_pylist(), batch["packed"]):
            block = pa.decompress(
                compressed.as_buffer(),
                2 * HASHES_PER_BLOCK * np.dtype(np.int32).itemsize,
                "zstd",
            )
            totals[offset] += np.frombuffer(block, np.int32).reshape(2, -1)
    for offset, (clean_counts, toxic_counts) in totals.items():
        nonzero = np.flatnonzero(clean_counts | toxic_counts)
        yield pa.record_batch(
            {
                "gram": offset + nonzero,
                "clean": clean_counts[nonzero],
                "toxic": toxic_counts[nonzero],
            }
        )


def compute_log_count_ratios(
    examples_df: DataFrame, max_features: int = MAX_FEATURES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and log-count ratios of the discriminative n-grams in ``text`` and ``label`` rows."""
    blocks_df = examples_df.mapInArrow(
        _count_document_frequencies, "first bigint, packed binary"
    ).repartition("first")
    counts_df = checkpoint_frame(
        blocks_df.mapInArrow(
            _sum_count_blocks, "gram bigint, clean bigint, toxic bigint"
        )
    )
    totals = (
        counts_df.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .first()
        .asDict()
    )
    if not all(totals.values()):
        return np.empty(0, np.uint32), np.empty(0)
    proportions = {name: total / sum(totals.values()) for name, total in totals.items()}
    doc_freq = col("clean") + col("toxic")
    ratio = log(
        (col("toxic") / proportions["toxic"] + SMOOTHING)
        / (col("clean") / proportions["clean"] + SMOOTHING)
    )
    g_statistic = 2 * sum(
        col(name) * log(greatest(name, lit(1)) / (doc_freq * p))
        for name, p in proportions.items()
    )
    scored_df = counts_df.select(
        "gram", ratio.alias("ratio"), g_statistic.alias("evidence")
    ).where(F.abs("ratio") >= MIN_RATIO)
    # Relax the threshold for small training sets: their top n-grams are not significant, but beat having no features.
    threshold = min(
        MIN_EVIDENCE, (scored_df.agg(F.max("evidence")).first()[0] or 0) / 2
    )
    ranked_df = scored_df.where(col("evidence") >= threshold).orderBy(
        desc("evidence"), "gram"
    )
    top_features = ranked_df.limit(max_features).toArrow().sort_by("gram")
    return (
        top_features["gram"].to_numpy().astype(np.uint32),
        top_features["ratio"].to_numpy(),
    )


def _build_feature_vectors(
    examples_df: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    features_broadcast = examples_df.sparkSession.sparkContext.broadcast(
        (ngrams, ratios)
    )
    vector_type = to_arrow_type(VectorUDT())

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, scales = features_broadcast.value
        ngram_mask = _build_ngram_mask(vocabulary)

        def to_sparse_vector(text: str) -> dict:
            hashes, term_freqs = hash_ngrams(text, ngram_mask)
            indices = np.searchsorted(vocabulary, hashes).astype(np.int32)
            return {
                "type": 0,
                "size": len(vocabulary),
                "indices": indices,
                "values": scales[indices] * term_freqs,
            }

        for batch in batches:
            features = pa.array(
                map(to_sparse_vector, iter_texts(batch["text"])),
                vector_type,
                size=len(batch),
            )
            yield pa.record_batch({"label": batch["label"], "features": features})

    return examples_df.mapInArrow(
        vectorize_batches,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    l2_penalty: float = 1.0,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train on the texts whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels_df``; other rows are ignored.

    A document with both labels is treated as toxic, and documents are not deduplicated. ``l2_penalty`` weights the
    squared coefficients relative to the summed loss. All n-grams are counted, and the top ``max_features`` by
    G statistic are selected. If a class is missing or no n-gram is discriminative, the model predicts the smoothed
    fraction of toxic examples for every text, or 0 if there are no toxic examples.
    """
    doc_labels_df = (
        labels_df.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    texts_df = prefilter_by_key_hash(
        docs_df.select("doc_id", "text"),
        doc_labels_df,
        xxhash64(col("doc_id").cast("string")),
    )
    examples_df = checkpoint_frame(
        texts_df.join(broadcast_if_small(doc_labels_df), "doc_id").drop("doc_id")
    )
    num_examples, num_toxic = examples_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    ngrams, ratios = compute_log_count_ratios(examples_df, max_features)
    if not len(ngrams):
        return ToxicityModel(
            ngrams,
            ratios,
            (
                math.log(num_toxic / (num_examples - num_toxic + 1))
                if num_toxic
                else -math.inf
            ),
        )

    # Each partition sends a dense gradient per iteration, so small partitions would send more data than they hold.
    features_df = checkpoint_frame(
        _build_feature_vectors(examples_df, ngrams, ratios)
    ).coalesce(num_examples // EXAMPLES_PER_TASK + 1)
    # Standardising the features would undo their scaling.
    model = LogisticRegression(
        regParam=l2_penalty / num_examples, standardization=False, maxIter=60, tol=1e-4
    ).fit(features_df)
    return ToxicityModel(ngrams, model.coefficients.toArray() * ratios, model.intercept)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability of the full text, to every row.

    Null and empty texts are scored from the intercept alone. A passage's contribution is independent of text length.
    """
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngrams, weights, intercept = model_broadcast.value
        ngram_mask = _build_ngram_mask(ngrams)
        for texts in batches:
            features = (hash_ngrams(text, ngram_mask) for text in iter_texts(texts))
            dot_products = np.array(
                [
                    weights[np.searchsorted(ngrams, hashes)] @ term_freqs
                    for hashes, term_freqs in features
                ]
            )
            yield pa.array(np.exp(-np.logaddexp(0, -(dot_products + intercept))))

    return docs_df.withColumn("score", arrow_udf(predict_toxicity, "double")("text"))
