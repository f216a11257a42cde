"""Token statistics from an exact histogram of tokenized document lengths.

Documents are tokenized once and aggregated by length. Suffix sums over the lengths then give totals, quantiles
and the tokens remaining after truncation at any context limit, without rescanning the texts. The histogram is small:
a corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, floor, lit, when

from stowage.functions.numbers import null_to_zero
from stowage.llm.batches import CHUNK_LENGTH, iter_texts
from stowage.llm.frames import with_prefix_sums
from stowage.workspace import checkpoint_frame

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 1 << 27
LENGTHS_PER_BAND = 64
# Pre-tokenization pattern for byte-level BPE. Rank files do not include it.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _make_tiktoken_counter(vocabulary: bytes) -> Callable[[str], int]:
    import regex
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    pretoken_encoding = tiktoken.Encoding(
        "pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )
    text_encoding = tiktoken.Encoding(
        "texts", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        if len(text) <= CHUNK_LENGTH:
            return len(text_encoding.encode_ordinary(text))
        # tiktoken's pre-tokenizer overflows its stack on very long runs of a single character class.
        return sum(
            len(pretoken_encoding.encode_ordinary(match[0]))
            for match in regex.finditer(BYTE_BPE_PATTERN, text)
        )

    return count_tokens


def _make_huggingface_counter(vocabulary: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(vocabulary: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


# Each file format needs its own library, which is imported only when that format is used.
_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_huggingface_counter,
    ".model": _make_sentencepiece_counter,
}


def get_default_tokenizer_path() -> str:
    """Return the path of the default vocabulary in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def with_token_count(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of the untruncated text, or 0 if it is null or empty.

    ``tokenizer_path`` is a local ``.tiktoken``, ``.json`` or SentencePiece ``.model`` file, which is broadcast
    to the executors. No special tokens are added, and any that appear in a text are encoded as ordinary text.
    """
    path = Path(tokenizer_path or get_default_tokenizer_path())
    if (
        path.suffix not in _COUNTER_FACTORIES
        or path.stat().st_size > MAX_VOCABULARY_BYTES
    ):
        raise ValueError(
            f"{path} is not a tokenizer file of one of the kinds {', '.join(_COUNTER_FACTORIES)}"
        )
    make_counter = _COUNTER_FACTORIES[path.suffix]
    vocabulary_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        path.read_bytes()
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = make_counter(vocabulary_broadcast.value)
        for texts in batches:
            yield pa.array(
                [count_tokens(text) for text in iter_texts(texts)], pa.int64()
            )

    return docs_df.withColumn(
        "n_tokens", arrow_udf(count_batch_tokens, "bigint")("text")
    )


def compute_length_histogram(token_counts_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, as ``length``. Duplicate rows are counted; empty input gives no rows.

    - ``documents`` and ``tokens``: counts for exactly that length.
    - ``documents_at_least`` and ``tokens_at_least``: suffix sums over that length and all greater ones.
    - ``total_documents`` and ``total_tokens``: corpus totals.
    - ``quantile``: the fraction of documents of that length or shorter.
    - ``truncated_tokens``: the tokens remaining if every document is truncated to that length.
    """
    lengths_df = token_counts_df.groupBy(null_to_zero("n_tokens").alias("length")).agg(
        count("*").alias("documents")
    )
    length = col("length")
    descending_keys = {"band": floor(-length / LENGTHS_PER_BAND), "rank": -length}
    bins_df = checkpoint_frame(
        lengths_df.withColumns({"tokens": length * col("documents"), **descending_keys})
    )

    bands_df = bins_df.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in ("documents", "tokens"))
    )
    totals_df = bands_df.select(
        "band",
        *(
            F.sum(name).over(Window.partitionBy()).alias(f"total_{name}")
            for name in ("documents", "tokens")
        ),
    )
    return (
        with_prefix_sums(bins_df, bands_df, [], ["rank"])
        .join(totals_df, "band")
        .selectExpr(
            "length",
            "documents",
            "tokens",
            "documents_before + documents AS documents_at_least",
            "tokens_before + tokens AS tokens_at_least",
            "total_documents",
            "total_tokens",
            "(total_documents - documents_before) / total_documents AS quantile",
            "total_tokens - tokens_before + length * documents_before AS truncated_tokens",
        )
    )


def compute_truncation_totals(
    histogram_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for truncation at each ``context_limit``."""
    limit = col("context_limit")

    def sum_above_limit(suffix_sum_col: str):
        return null_to_zero(F.max(when(col("length") > limit, col(suffix_sum_col))))

    tokens_lost = sum_above_limit("tokens_at_least") - limit * sum_above_limit(
        "documents_at_least"
    )
    return (
        histogram_df.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy(limit)
        .agg(
            sum_above_limit("documents_at_least").alias("documents_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def compute_length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``) in [0, 1], return the minimum ``length`` covering that fraction of documents."""
    exploded_df = histogram_df.withColumn(
        "share", explode(lit([float(p) for p in probabilities]))
    )
    return (
        exploded_df.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )
