"""Test seed detection against reference regexes, and pattern bootstrapping on synthetic contexts.

All addresses, numbers and handles here are made up for the tests.
"""

import hashlib
import random
import re

from stowage.llm.personal_data import find_personal_data
from stowage.llm.queries import personal_data_report
from tests.checking import run_sql, get_executed_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    if not re.search("[0-9@]", text or ""):
        return []
    matches = [
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if RULES[kind][1](match[0])),
        key=lambda span: span[1],
    )


def collect_spans_by_text(docs, **options):
    return [
        (row.text, list(map(tuple, row.spans)))
        for row in find_personal_data(docs, **options).collect()
    ]


def test_sample_corpus_report_contains_only_seed_matches(spark, sample_root):
    expected = []
    for doc_id, text in run_sql(
        sample_root, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    report = personal_data_report(spark, sample_root)
    assert collect_sorted(report) == expected
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report))


def test_seed_spans_match_reference_on_random_and_edge_case_texts(spark, many_tasks):
    rng = random.Random(1)
    parts = [
        "a",
        "@",
        ".",
        "-",
        "_",
        "+",
        " ",
        "(",
        "é",
        "\U0001d518",
        "\n",
        "0",
        "25",
        "256",
    ]
    parts += [
        "a@b.c",
        "1.2.3.4",
        "+1",
        "4111 1111 1111 1111",
        "00000000000000",
        "555 0100 123",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(parts, k=14))) for n in range(400)),
    ]
    rows += [(None, "a@b.c"), *[(906, "x 1.2.3.4")] * 2, (1, "1.2.3.4, " * 20_000)]
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = collect_spans_by_text(docs)
    assert len(actual) == len(rows)
    for text, spans in actual:
        assert [span for span in spans if span[0] != "identifier"] == reference_spans(
            text
        )


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    long_email = "me@" + "a." * 200_000 + "b"
    expected = {
        "1 " * 300_000: [],
        "7" * 600_000: [],
        "a" * 600_000 + " @": [],
        long_email: [("email", 0, len(long_email))],
    }
    docs = with_conflicting_columns(make_documents(spark, list(enumerate(expected))))
    assert dict(collect_spans_by_text(docs)) == expected


def test_bootstrapping_discovers_new_identifiers_and_patterns(spark):
    sentences = [f"reach me on user{n}@example.org," for n in range(12)]
    sentences += [f"Reach me on: handle_{n}." for n in range(6)]
    sentences += [f"signed handle_{n}" for n in range(6)] + [
        "signed 555 0100-99",
        "reach me on Mondays",
    ]
    sentences += (
        [f"the 10.0.0.{n}" for n in range(9)]
        + ["the part_7781", "order 4471-22"]
        + ["the end"] * 80
    )
    sentences += ["copied 10.1.1.1"] * 30 + ["copied serial_1"]
    docs = make_documents(
        spark,
        [
            (n, f"{generate_text(n, 5)} {text} {generate_text(-n, 5)}")
            for n, text in enumerate(sentences, 1)
        ],
    )

    def collect_identifiers(**options):
        text_spans = collect_spans_by_text(docs, **options)
        return sorted(
            text[start:end]
            for text, spans in text_spans
            for kind, start, end in spans
            if kind == "identifier"
        )

    handles = [f"handle_{n}" for n in range(6)]
    assert collect_identifiers(passes=1) == handles
    assert collect_identifiers() == sorted(["555 0100-99", *handles, *handles])


def test_bootstrapping_reaches_end_of_long_pattern_chain(spark):
    contexts = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot"]
    groups = [[f"user{n}@example.org" for n in range(729)]]
    groups += [
        [f"{context}_{n}" for n in range(3 ** (5 - step))]
        for step, context in enumerate(contexts)
    ]
    texts = [
        f"{context} {value}"
        for step, context in enumerate(contexts)
        for value in groups[step] + groups[step + 1]
    ]
    spans_by_text = dict(
        collect_spans_by_text(
            make_documents(spark, list(enumerate(texts))), min_confidence=0.05
        )
    )
    assert spans_by_text["foxtrot foxtrot_0"] == [("identifier", 8, 17)]


def test_scoring_continues_while_pattern_can_reach_confidence_threshold(spark):
    texts = [f"contact user{n}@example.org" for n in range(10)] + [
        f"contact handle_{n}" for n in range(19)
    ]
    texts += [f"signed handle_{n}" for n in range(5)] + [
        f"signed other_{n}" for n in range(4)
    ]
    spans_by_text = dict(
        collect_spans_by_text(make_documents(spark, list(enumerate(texts))))
    )
    assert spans_by_text["signed other_0"] == [("identifier", 7, 14)]


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(make_documents(spark, [(1, "a@b.c")]))
    assert_preserves_other_columns(find_personal_data(docs), docs, "spans")
    assert collect_spans_by_text(make_documents(spark, [])) == []
