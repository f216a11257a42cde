"""Test the shared corpus operator helpers and the CLI."""

import pytest
from pyspark.sql.functions import xxhash64

from stowage import cli
from stowage.llm.__main__ import COMMANDS
from stowage.llm.batches import chunk_with_overlap, chunk_at_whitespace
from stowage.llm.frames import prefilter_by_key_hash
from tests.checking import collect_sorted


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    retained_ids = {
        row_id
        for (row_id,) in collect_sorted(
            prefilter_by_key_hash(df, df.filter("id % 10 = 0"), xxhash64("id"))
        )
    }
    assert retained_ids >= set(range(0, 100_000, 10)) and len(retained_ids) < 10_100


@pytest.mark.parametrize("text", ["", " ", "one", "a bb\tccc\n\ndddddddddddd e "])
def test_chunks_contain_every_word_and_ngram_exactly_once(text):
    chunks = list(chunk_at_whitespace(text, 3))
    assert (
        "".join(chunks) == text
        and [word for chunk in chunks for word in chunk.split()] == text.split()
    )

    def extract_trigrams(data):
        return [data[start : start + 3] for start in range(len(data) - 2)]

    assert [
        trigram
        for chunk in chunk_with_overlap(text.encode(), 2, 4)
        for trigram in extract_trigrams(chunk)
    ] == extract_trigrams(text.encode())


def test_cli_runs_corpus_query(spark, sample_root, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "shard_assignment",
            sample_root,
            "--shards",
            "2",
            "--save",
            str(tmp_path / "saved"),
        ],
        COMMANDS,
    )
    assert set(
        collect_sorted(spark.read.parquet(str(tmp_path / "saved")), "shard")
    ) == {(0,), (1,)}
