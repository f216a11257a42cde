"""Test the toxicity classifier on unseen texts. The insults are made up for the tests."""

import math

import pytest

from stowage.llm.queries import toxicity_scores
from stowage.llm.toxicity import (
    hash_ngrams,
    compute_log_count_ratios,
    score_toxicity,
    train_toxicity_model,
)
from stowage.operators.bounded import create_local_dataframe
from tests.checking import run_sql, collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def test_classifies_held_out_documents_accurately(spark, large_root):
    true_labels = dict(run_sql(large_root, "SELECT doc_id, toxic FROM labels"))
    rows = collect_sorted(toxicity_scores(spark, large_root))
    assert len(rows) == run_sql(large_root, "SELECT count(*) FROM documents")[0][0]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in true_labels
    ]
    assert pairs.count((1, 1)) >= 15 * (pairs.count((0, 1)) + pairs.count((1, 0)))


def test_log_count_ratio_compares_relative_document_frequencies(spark):
    examples = create_local_dataframe(
        spark, [("a", 1)] * 10 + [("b", 0)] * 30, "text string, label int"
    )
    ratios = dict(zip(*compute_log_count_ratios(examples)))
    (toxic_feature,), (clean_feature,) = (
        hash_ngrams(text)[0] for text in (" A\n", "b")
    )
    assert ratios == pytest.approx(
        {toxic_feature: math.log(21), clean_feature: -math.log(21)}
    )


def test_detects_insult_at_end_of_long_text_and_scores_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 40) + " you grobnax" * (n % 4 == 0)) for n in range(200)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (901, 0),
        (5000, 1),
    ]
    model = train_toxicity_model(
        with_conflicting_columns(make_documents(spark, rows + EDGE_CASE_ROWS)),
        with_conflicting_columns(labels(spark, label_rows)),
    )

    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (1, LONG_TEXT + " YOU\nGROBNAX")])
    )
    scored = score_toxicity(docs, model)
    (_, toxic_score), *other_rows = collect_sorted(scored, "doc_id", "score")
    assert (
        toxic_score > 0.9
        and len(other_rows) == len(EDGE_CASE_ROWS)
        and all(0 < score < 0.3 for _, score in other_rows)
    )
    assert_preserves_other_columns(scored, docs, "score")


@pytest.mark.parametrize(
    ("verdicts", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 0.5)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, verdicts, score):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    model = train_toxicity_model(docs, labels(spark, verdicts))
    assert collect_sorted(score_toxicity(docs, model), "score") == [(score,)] * 2
    assert collect_sorted(score_toxicity(make_documents(spark, []), model)) == []
