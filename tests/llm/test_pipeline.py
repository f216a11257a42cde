"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import COLUMNS, STAGES, run_pipeline
from stowage.llm.tables import SCHEMAS
from stowage.operators.bounded import create_local_dataframe
from tests.checking import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 20)


def write_corpus(spark, root, rows):
    make_documents(spark, rows).write.parquet(f"{root}/documents.parquet")
    create_local_dataframe(spark, [(1, QUESTION)], SCHEMAS["benchmark"]).write.parquet(
        f"{root}/benchmark.parquet"
    )
    return str(root)


def read_doc_ids(folder):
    return [
        doc_id
        for part_file in sorted(folder.glob("part-*"))
        for doc_id in pq.read_table(part_file)["doc_id"].to_pylist()
    ]


def test_applies_each_stage_and_shards_preserve_curriculum_order(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 50), "xx", "abc"[n % 3]) for n in range(240)]
    bad_texts = {
        500: "12345",
        501: None,
        502: generate_text(7, 50).replace("k", "K"),
        503: f"{generate_text(503, 30)} {QUESTION}",
    }
    root = write_corpus(
        spark,
        tmp_path,
        clean_rows + [(n, text, "xx", "a") for n, text in bad_texts.items()],
    )
    shards = run_pipeline(spark, root, str(tmp_path / "out"))

    identified, deduplicated, decontaminated, mixed, _ = (
        read_doc_ids(tmp_path / "out" / name) for name, _ in STAGES
    )
    assert sorted(identified) == [*range(240), 502, 503]
    assert sorted(deduplicated) == [*range(240), 503]
    assert sorted(decontaminated) == [*range(240)]
    assert Counter(n % 3 for n in mixed) == {0: 150, 1: 60, 2: 30}
    assert sum(n % 3 == 0 for n in mixed[:120]) < sum(n % 3 == 0 for n in mixed[120:])
    assert [
        doc_id for *_, doc_id in collect_sorted(shards, "shard", "slot", "doc_id")
    ] == mixed
    assert len(set(collect_sorted(shards, "shard"))) == 24


@pytest.mark.parametrize(
    ("stage", "rows_out"), list(zip(dict(STAGES).values(), [6, 6, 10, 6, 10]))
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, stage, rows_out
):
    result = stage(
        spark,
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)),
        write_corpus(spark, tmp_path, []),
    )
    assert result.columns == COLUMNS + ["size", "shard", "slot"] * (
        stage is STAGES[-1][1]
    )
    assert len(result.collect()) == rows_out


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert collect_sorted(run_pipeline(spark, write_corpus(spark, tmp_path, []))) == []
