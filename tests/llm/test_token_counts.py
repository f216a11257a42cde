"""Test token statistics against per-document reference counts."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stowage.llm.queries import token_length_histogram
from stowage.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
    with_token_count,
)
from stowage.operators.bounded import create_local_dataframe
from tests.checking import run_sql, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    make_documents,
    with_conflicting_columns,
)


def get_vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_counts(texts):
    """Return sorted token counts for the default vocabulary, using a different library from the one under test."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return sorted(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    )


def reference_histogram(lengths):
    return [
        (
            limit,
            lengths.count(limit),
            lengths.count(limit) * limit,
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            len(lengths),
            sum(lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in sorted(set(lengths))
    ]


def test_sample_corpus_histogram_matches_reference(spark, sample_root):
    lengths = reference_token_counts(
        text for (text,) in run_sql(sample_root, "SELECT text FROM documents")
    )
    assert collect_sorted(
        token_length_histogram(spark, sample_root)
    ) == reference_histogram(lengths)


def test_edge_case_texts_are_tokenized_without_truncation(spark):
    rows = [*EDGE_CASE_ROWS, (1, "<|endoftext|> it's"), (2, "\n" * 1_100_000 + "end")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    result = with_token_count(docs)
    assert [
        count for (count,) in collect_sorted(result, "n_tokens")
    ] == reference_token_counts(text for _, text in rows)
    assert_preserves_other_columns(result, docs, "n_tokens")


def test_supports_json_and_sentencepiece_tokenizers_and_rejects_unknown_format(spark):
    text = "<|endoftext|> Größe <s> 12"
    docs = make_documents(spark, [(1, text), (2, None)])
    piece_ids = SentencePieceProcessor(
        model_file=get_vocabulary_path("piece_bpe_32k.model")
    ).encode(text)
    for name, length in {
        "byte_bpe_50k.json": reference_token_counts([text])[0],
        "piece_bpe_32k.model": len(piece_ids),
    }.items():
        assert collect_sorted(
            with_token_count(docs, get_vocabulary_path(name)), "n_tokens"
        ) == [(0,), (length,)]
    with pytest.raises(ValueError, match="not a tokenizer"):
        with_token_count(docs, "vocabulary.txt")


def test_computes_truncation_totals_and_quantiles_from_histogram(spark, many_tasks):
    rng = random.Random(1)
    lengths = sorted([0, 64, *[7] * 100, *(rng.randrange(900) for _ in range(298))])
    histogram = compute_length_histogram(
        create_local_dataframe(
            spark, [(length or None,) for length in lengths], "n_tokens bigint"
        )
    )
    limits = [0, 6, 7, 8, 500, 10**12]
    excess_by_limit = {
        limit: [length - limit for length in lengths if length > limit]
        for limit in limits
    }
    expected = [
        (limit, len(excess), sum(lengths) - sum(excess), sum(excess))
        for limit, excess in excess_by_limit.items()
    ]
    assert collect_sorted(compute_truncation_totals(histogram, limits)) == expected
    expected = [(0.0, 0), (0.25, lengths[99]), (0.5, lengths[199]), (1.0, lengths[-1])]
    assert (
        collect_sorted(compute_length_quantiles(histogram, [0, 0.25, 0.5, 1]))
        == expected
    )


def test_empty_input_returns_empty_histogram(spark):
    assert (
        collect_sorted(
            compute_length_histogram(with_token_count(make_documents(spark, [])))
        )
        == []
    )
