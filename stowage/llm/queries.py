"""Queries that run each corpus operator with its production settings on the full tables under a root directory.

The results hold flags and digests rather than text, so they are cheap to store and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from stowage.llm.decontamination import flag_contamination
from stowage.llm.embedding_dedup import find_embedding_duplicates
from stowage.llm.html_extraction import extract_main_text
from stowage.llm.language import identify_language, train_language_model
from stowage.llm.mixing import mix_by_curriculum, build_ramp_schedule
from stowage.llm.personal_data import DISCOVERED_KIND, SEED_FORMATS, find_personal_data
from stowage.llm.sharding import shard_by_bytes
from stowage.llm.simhash import find_near_duplicate_groups
from stowage.llm.tables import read_corpus_table
from stowage.llm.token_counts import compute_length_histogram, with_token_count
from stowage.llm.toxicity import score_toxicity, train_toxicity_model

NUM_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string is ``fold`` modulo ``num_folds``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Return each vector's matches at cosine 0.98 within its label, its duplicate group, and whether to keep it."""
    return find_embedding_duplicates(read_corpus_table(spark, root, "embeddings"))


def token_length_histogram(
    spark: SparkSession, root: str, tokenizer: str | None = None
) -> DataFrame:
    """Count documents per token length, with the quantile and the tokens retained by truncating at each length."""
    return compute_length_histogram(
        with_token_count(read_corpus_table(spark, root, "documents"), tokenizer)
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Return the article text of every page and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, root, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's span counts by kind, a digest of its seed spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(read_corpus_table(spark, root, "documents")).select(
        "doc_id",
        *map(count_spans, SEED_FORMATS),
        sha2(format_spans(filter_spans(*SEED_FORMATS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    docs = read_corpus_table(spark, root, "documents")
    held_out = _in_fold(2, 4)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, root, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def shard_assignment(
    spark: SparkSession, root: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text after sharding.

    The sharding strategy (``law``) is ``bytes``: shards are of near-equal size. Adding a shard would move every
    boundary, so ``grown_shard`` is always null.
    """
    return shard_by_bytes(read_corpus_table(spark, root, "documents"), shards).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Return how many words the curriculum samples from each document, and its first position in training order."""
    docs = read_corpus_table(spark, root, "documents")
    stream = mix_by_curriculum(
        docs, build_ramp_schedule(docs, SOURCE_WEIGHTS), keep_unused=True
    )
    return stream.filter("epoch = 0 OR epoch IS NULL").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * showings AS taken",
        "position AS first_position",
    )


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its group of near-duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matching item and its position."""
    flagged = flag_contamination(
        *(read_corpus_table(spark, root, table) for table in ("documents", "benchmark"))
    )
    return flagged.select(
        "doc_id", "contaminated", "item_id", "first_word", "matching_words"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    docs = read_corpus_table(spark, root, "documents")
    held_out = _in_fold(0, 5)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
