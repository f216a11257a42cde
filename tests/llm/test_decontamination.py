"""Test spaced-seed contamination search against brute-force alignment."""

import random
import re
from itertools import combinations

import pytest

from stowage.llm.decontamination import (
    SEED_MASKS,
    MAX_SUBSTITUTIONS,
    WINDOW,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from stowage.llm.queries import benchmark_contamination
from stowage.llm.tables import SCHEMAS
from stowage.operators.bounded import create_local_dataframe
from tests.checking import run_sql, sort_rows, collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    make_documents,
    generate_text,
    with_conflicting_columns,
    generate_words,
)


def make_benchmark(spark, texts):
    return create_local_dataframe(
        spark, enumerate(texts), SCHEMAS["benchmark"]
    ).coalesce(1)


def find_best_window(document, item):
    best_score = 0
    for shift in range(-len(item), len(document)):
        matches = [
            0 <= shift + pos < len(document) and document[shift + pos] == word
            for pos, word in enumerate(item)
        ]
        best_score = max(
            best_score,
            *(sum(matches[start : start + 13]) for start in range(len(item))),
        )
    return best_score


def test_seed_masks_tolerate_substitutions_at_any_position():
    shifted_masks = [
        int(mask[::-1], 2) << shift
        for mask in SEED_MASKS
        for shift in range(WINDOW - len(mask) + 1)
    ]
    for positions in combinations(range(WINDOW), MAX_SUBSTITUTIONS):
        assert any(
            not bitmask & sum(1 << pos for pos in positions)
            for bitmask in shifted_masks
        )


@pytest.mark.parametrize("max_broadcast_seeds", [10**6, 0])
def test_overlaps_with_substitutions_match_brute_force(
    spark, many_tasks, max_broadcast_seeds
):
    rng = random.Random(1)
    items = [
        generate_words(rng, length) for length in (7, 8, 9, 10, 11, 12, 13, 14, 20, 40)
    ]
    items.append(items[-1][:25] + generate_words(rng, 9))
    texts = []
    for _ in range(400):
        passage = [
            word if rng.random() > 0.13 else "other"
            for word in rng.choice(items)[rng.choice([0, 0, 2]) :]
        ]
        texts.append(
            generate_words(rng, rng.choice([0, 1, 9]))
            + passage
            + generate_words(rng, rng.choice([0, 1, 9]))
        )

    expected = []
    for doc_id, text in enumerate(texts):
        scores = {
            item_id: find_best_window(text, item) for item_id, item in enumerate(items)
        }
        if matches := {
            item_id: score
            for item_id, score in scores.items()
            if score >= min(11, len(items[item_id]))
        }:
            expected.append((doc_id, min(matches), max(matches.values())))
    docs = make_documents(spark, list(enumerate(map(" ".join, texts))))
    overlaps = find_overlaps(
        docs, make_benchmark(spark, map(" ".join, items)), max_broadcast_seeds
    )
    assert 100 < len(expected) < 300
    assert (
        collect_sorted(overlaps, "document.doc_id", "item_id", "matching_words")
        == expected
    )


def test_flags_sample_documents_that_share_an_ngram_with_the_benchmark(
    spark, sample_root
):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(11))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in run_sql(sample_root, "SELECT text FROM benchmark")
        )
    )
    docs = run_sql(sample_root, "SELECT doc_id, text FROM documents ORDER BY 1")
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams)) for doc_id, text in docs
    ]
    assert (
        collect_sorted(
            benchmark_contamination(spark, sample_root), "doc_id", "contaminated"
        )
        == expected
    )


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    item = generate_text("item", 15)
    contaminated_rows = [
        (1, f"{LONG_TEXT} {item}"),
        (906, item.upper().replace(" ", ",\n“")),
        (None, f"a b {item}"),
        (None, item),
    ]
    benchmark = make_benchmark(spark, [None, "", "...", item, item])
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    flagged = flag_contamination(docs, with_conflicting_columns(benchmark))
    expected = [(1, 3, 120_000), (906, 3, 0), (None, 3, 0), (None, 3, 2)]
    assert (
        collect_sorted(
            flagged.filter("contaminated"), "doc_id", "item_id", "first_word"
        )
        == expected
    )
    assert_preserves_other_columns(
        flagged, docs, "contaminated", "item_id", "first_word", "matching_words"
    )

    clean_docs = drop_contaminated(docs, benchmark)
    assert collect_sorted(clean_docs, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert_preserves_other_columns(clean_docs, docs)


def test_short_items_require_full_match_and_empty_item_count_is_logged(spark, caplog):
    items = [
        " ".join(f"w{length}x{pos}" for pos in range(length)) for length in range(8)
    ]
    texts = [
        text
        for item in items[1:]
        for text in (item, f"so, {item.upper()}! and on", f"{item}x and on")
    ]
    flagged = flag_contamination(
        make_documents(spark, list(enumerate(texts))),
        make_benchmark(spark, [*items, None, "?!"]),
    )
    expected = [
        (3 * (length - 1) + offset, length, offset, length)
        for length in range(1, 8)
        for offset in (0, 1)
    ]
    assert (
        collect_sorted(
            flagged.filter("contaminated"),
            "doc_id",
            "item_id",
            "first_word",
            "matching_words",
        )
        == expected
    )
    assert "3 benchmark items have no word" in caplog.text


def test_matches_items_within_clauses_in_unsegmented_scripts(spark):
    # These questions and their modified copies are synthetic test data.
    items = [
        "小明有三个苹果又买了五个请问一共有几个",
        "いちばん高い山はどこ",
        "แมวกินปลา",
        "\U00020bb7田",
    ]
    texts = [f"问{item}答" for item in items]
    texts += [items[0].replace("三", "四"), "いちばん低い山はどこ", "แมวกนปลา", "山田"]
    flagged = flag_contamination(
        make_documents(spark, list(enumerate(texts))), make_benchmark(spark, items)
    )
    expected = [(0, 0, 13), (1, 1, 10), (2, 2, 8), (3, 3, 2), (4, 0, 13)]
    assert (
        collect_sorted(
            flagged.filter("contaminated"), "doc_id", "item_id", "matching_words"
        )
        == expected
    )


def test_empty_inputs_report_no_contamination(spark):
    text = generate_text("item", 15)
    flagged = flag_contamination(
        make_documents(spark, [(1, text)]), make_benchmark(spark, [])
    )
    assert collect_sorted(flagged, "contaminated") == [(False,)]
    assert (
        collect_sorted(
            flag_contamination(make_documents(spark, []), make_benchmark(spark, [text]))
        )
        == []
    )
