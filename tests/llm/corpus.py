"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

from stowage.llm.tables import SCHEMAS
from stowage.operators.bounded import create_local_dataframe

# Column names that the operators add or use internally.
CONFLICTING_COLUMNS = (
    "given_text size score shard slot key piece position epoch target band queue ticket document fingerprint "
    "component_id spans contaminated item_id lang_pred n_tokens label node blocks closest count _salt"
).split()


def generate_words(
    rng, count, syllables=("ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "vé", "zu")
):
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed, count, **options):
    return " ".join(generate_words(random.Random(seed), count, **options))


LONG_TEXT = generate_text("long", 120_000)
# Null and empty texts, one very long word, a multi-chunk text, null IDs, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "x" * 600_000),
    (905, LONG_TEXT),
    (None, None),
    (None, generate_text("unnamed", 30)),
    (906, generate_text("repeated", 30)),
    (906, generate_text("repeated", 30)),
    (906, "Ünïcödé \U0001d518 İ\x00 " + generate_text("reused", 30)),
]


def make_documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from partial rows, padding the trailing columns with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_local_dataframe(spark, padded_rows, SCHEMAS["documents"]).coalesce(
        num_partitions
    )


def with_conflicting_columns(df):
    """Add string columns whose names conflict with operator columns, plus one whose name needs quoting."""
    extra_columns = [
        name for name in (*CONFLICTING_COLUMNS, "odd.name") if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))


def assert_preserves_other_columns(result_df, input_df, *added_columns):
    """Assert that each input column appears once and conflicting columns not in ``added_columns`` are unchanged."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_columns})
    row = result_df.first()
    assert all(
        row[name] == "mine"
        for name in (*CONFLICTING_COLUMNS, "odd.name")
        if name not in added_columns
    )
