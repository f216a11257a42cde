"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stowage.llm.gray_index import find_spanning_edges
from stowage.llm.queries import simhash_groups
from stowage.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from stowage.operators.bounded import create_local_dataframe
from tests.brute_force import reference_connected_components
from tests.checking import run_sql, sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components([*edges, *zip(fingerprints, fingerprints)])


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = []
    for group in reference_components(list({value for _, value in fingerprints})):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    return expected


def test_sample_corpus_groups_match_reference(spark, sample_root):
    expected = reference_groups(
        run_sql(sample_root, "SELECT doc_id, text FROM documents")
    )
    assert collect_sorted(simhash_groups(spark, sample_root)) == sorted(
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    )


def test_groups_match_reference_on_edge_case_rows_and_short_texts(spark, many_tasks):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "One"),
        (2, "one\x0b"),
        (3, "É b"),
        (4, "é b"),
        (5, "a b c"),
        (6, "a b c"),
    ]
    rows += [(100 + number, "a flood of copies") for number in range(40)]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert sort_rows(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == sort_rows(reference_groups(rows))


@pytest.mark.parametrize(
    ("distance", "block_size", "fanout"),
    [(3, 8192, 64), (3, 7, 4), (4, 50, 64), (1, 1, 32)],
)
def test_index_preserves_connected_components_for_any_differing_bits(
    spark, distance, block_size, fanout
):
    rng = random.Random(block_size)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    values += [
        values[5] ^ (1 << a) ^ (1 << b) for a, b in combinations(range(0, 64, 3), 2)
    ]
    values = list({(value + 2**63) % 2**64 - 2**63 for value in values})

    df = create_local_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    actual = reference_connected_components(
        [
            *collect_sorted(find_spanning_edges(df, distance, block_size, fanout)),
            *zip(values, values),
        ]
    )
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, reference_components(values, distance))
    )


def test_dense_cluster_yields_fewer_than_two_edges_per_fingerprint(spark):
    values = [
        (sum(1 << bit for bit in bits),) for bits in combinations(range(0, 63, 2), 3)
    ]
    assert find_spanning_edges(
        create_local_dataframe(spark, values, "fingerprint bigint"), 3
    ).count() < 2 * len(values)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text("original", 2000)
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (None, text),
                (8, text + " more"),
                (7, text.replace(" ", "\n")),
            ],
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated, "doc_id")] == [
        7,
        901,
        904,
        905,
        906,
        906,
        None,
    ]
    assert_preserves_other_columns(deduplicated, docs)


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted(find_near_duplicate_groups(make_documents(spark, []))) == []
