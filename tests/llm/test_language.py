"""Test code lengths against a reference PPM implementation, and accuracy on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from stowage.llm.language import (
    compute_code_lengths,
    drop_unidentified,
    identify_language,
    train_language_model,
)
from stowage.llm.queries import document_languages
from tests.checking import run_sql, collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

NORDIC_TEXT_OPTIONS = {"syllables": ("skr", "ång", "fjo", "rd", "øy", "ka")}


def reference_code_length(training_texts, text, order):
    def count_ngrams(text):
        padded = b"\xff" * order + text.encode()
        return Counter(
            (padded[pos - order : pos], padded[pos])
            for pos in range(order, len(padded))
        )

    counts = defaultdict(Counter)
    for (context, byte), frequency in sum(
        map(count_ngrams, training_texts), Counter()
    ).items():
        for start in range(order + 1):
            counts[context[start:]][byte] += frequency

    def compute_probability(context, byte):
        escape_prob, excluded = 1, set()
        for byte_counts in filter(
            None, (counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return escape_prob * byte_counts[byte] / total
            escape_prob, excluded = escape_prob * len(
                byte_counts
            ) / total, excluded | set(byte_counts)
        return escape_prob / (256 - len(excluded))

    return -sum(
        frequency * math.log2(compute_probability(*ngram))
        for ngram, frequency in count_ngrams(text).items()
    )


@pytest.fixture(scope="module")
def training():
    return {
        "north": [generate_text(n, 60, **NORDIC_TEXT_OPTIONS) for n in range(5)],
        "south": [generate_text(n, 60) for n in range(5)] + ["a"],
    }


def train_model(spark, texts_by_lang, **options):
    rows = [
        (None, text, lang) for lang in texts_by_lang for text in texts_by_lang[lang]
    ]
    invalid_rows = [
        (1, "no language", None),
        (2, None, "north"),
        (3, "", "never written"),
    ]
    return train_language_model(
        with_conflicting_columns(make_documents(spark, rows + invalid_rows)), **options
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, training, order):
    texts = [
        "",
        "k",
        "never seen: \U0001d518\x00",
        generate_text(9, 40, **NORDIC_TEXT_OPTIONS),
        LONG_TEXT[:300_000] + "ø",
        generate_text(9, 40),
    ]
    code_lengths = compute_code_lengths(
        train_model(spark, training, order=order), pa.array(texts)
    )
    expected = [
        reference_code_length(training[lang], text, order)
        for text in texts
        for lang in training
    ]
    assert code_lengths.ravel().tolist() == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("max_grams", [10**6, 120])
def test_handles_edge_case_rows_with_sharded_and_unsharded_models(
    spark, training, max_grams
):
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (1, generate_text(9, 30, **NORDIC_TEXT_OPTIONS)),
                (2, "12 + 3 = ½"),
            ],
        )
    )
    model = train_model(spark, training, max_grams=max_grams)
    identified = identify_language(docs, model)
    predictions = {
        row.doc_id: (row.lang_pred, round(row.score, 3)) for row in identified.collect()
    }
    assert [predictions[doc_id] for doc_id in (1, 905, 906)] == [
        ("north", 1),
        ("south", 1),
        ("south", 1),
    ]
    assert {predictions[doc_id] for doc_id in (2, 901, 902, 903)} == {("und", 0)}
    assert predictions[904][0] in training and predictions[904][1] == 0
    assert_preserves_other_columns(identified, docs, "lang_pred", "score")
    assert [
        doc_id for (doc_id,) in collect_sorted(drop_unidentified(docs, model), "doc_id")
    ] == [1, 905, 906, 906, 906, None]


def test_sharded_model_preserves_low_resource_language_and_exact_code_lengths(
    spark, training
):
    skewed_training = {lang: texts * 20 for lang, texts in training.items()} | {
        "tiny": ["μικρή γλώσσα"]
    }
    texts = [
        "μικρή γλώσσα",
        "ka",
        "never seen",
        generate_text(9, 40),
        generate_text(9, 40, **NORDIC_TEXT_OPTIONS),
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    model = train_model(spark, skewed_training, max_grams=400)
    predictions = collect_sorted(
        identify_language(docs, model), "doc_id", "lang_pred", "score"
    )
    assert predictions[0][1] == "tiny"
    unsharded_predictions = collect_sorted(
        identify_language(docs, train_model(spark, skewed_training)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predictions == [
        (doc_id, lang, pytest.approx(score, rel=1e-9))
        for doc_id, lang, score in unsharded_predictions
    ]
    expected = [
        reference_code_length(skewed_training[lang], text, 3)
        for text in texts
        for lang in skewed_training
    ]
    assert compute_code_lengths(
        model, pa.array(texts)
    ).ravel().tolist() == pytest.approx(expected, rel=1e-9)
    shard_sizes = [
        sum(len(level.grams) for subtree in shard.value for level in subtree.levels)
        for shard in model.parts
    ]
    assert len(shard_sizes) > len(skewed_training) and max(shard_sizes) <= 400


def test_drops_unknown_script_but_keeps_foreign_quotation_and_rare_letter(
    spark, training
):
    greek_text = "Αυτό το κείμενο είναι γραμμένο σε άλλη γλώσσα."
    docs = make_documents(
        spark,
        [(1, greek_text * 5), (2, f"{generate_text(9, 200)} {greek_text}"), (3, "Q.")],
    )
    assert collect_sorted(
        drop_unidentified(docs, train_model(spark, training)), "doc_id"
    ) == [(2,), (3,)]


def test_breaks_ties_alphabetically_and_drops_low_confidence_documents(spark):
    docs = make_documents(spark, [(1, "same")])
    model = train_model(spark, dict.fromkeys("cab", ["same"]))
    assert collect_sorted(identify_language(docs, model), "lang_pred", "score") == [
        ("a", 1 / 3)
    ]
    assert collect_sorted(drop_unidentified(docs, model)) == []


def test_empty_model_predicts_undetermined_language(spark):
    docs = make_documents(spark, [(1, "text"), (2, "42")])
    model = train_language_model(make_documents(spark, []))
    assert (
        collect_sorted(identify_language(docs, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted(drop_unidentified(docs, model), "doc_id") == [(1,)]


def test_accuracy_on_held_out_documents(spark, sample_root):
    true_labels = dict(run_sql(sample_root, "SELECT doc_id, lang FROM documents"))
    rows = collect_sorted(document_languages(spark, sample_root))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id in sorted(true_labels)
    ]
    is_correct = [
        lang == true_labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
