"""Test that shards are balanced, ordered and complete."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from stowage.llm.queries import shard_assignment
from stowage.llm.sharding import shard_by_bytes, with_stored_order, write_shards
from tests.checking import run_sql, sort_rows, get_executed_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    make_documents,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(sharded, num_shards, tolerance=0.01):
    rows = collect_sorted(sharded, "shard", "slot", "size")
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, slot, size in rows:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert set(slots_by_shard) <= set(range(num_shards)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_size = shard_sizes.total() / num_shards
    max_doc_size = max(size for *_, size in rows)
    assert all(
        abs(shard_sizes[shard] - mean_size) <= max(tolerance * mean_size, max_doc_size)
        for shard in range(num_shards)
    )


def test_shards_entire_sample_corpus_with_one_shuffle(spark, sample_root):
    texts = {
        n: text.encode()
        for n, text in run_sql(
            sample_root, "SELECT doc_id, text FROM documents ORDER BY 1"
        )
    }
    sharded = shard_assignment(spark, sample_root)
    assert get_executed_plan(sharded).count("Exchange") == 1
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert collect_sorted(sharded.drop("shard", "slot")) == expected
    assert_shards_balanced_and_contiguous(sharded, 24)
    assert len(set(collect_sorted(sharded, "text_crc32", "shard"))) == len(
        set(texts.values())
    )


def test_sharding_splits_hot_key_and_is_independent_of_input_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (n, "copy" * 10 if n % 3 == 0 else f"{n}é" * rng.randrange(20))
        for n in range(6000)
    ]
    sharded = shard_by_bytes(
        make_documents(spark, rows), 7, tolerance=0.005, piece_bytes=10_000
    )
    assert_shards_balanced_and_contiguous(sharded, 7, 0.005)
    assert (
        max(
            size
            for _, size in collect_sorted(
                sharded.groupBy(spark_partition_id()).sum("size")
            )
        )
        <= 15_000
    )
    resharded = shard_by_bytes(
        make_documents(spark, rows[::-1], 1), 7, tolerance=0.005, piece_bytes=10_000
    )
    assert collect_sorted(resharded) == collect_sorted(sharded)


def test_written_shards_preserve_order_with_skewed_sort_key(spark, tmp_path):
    ids = sorted({-(2**63), 2**63 - 1, *range(500), *(3**n for n in range(39))})
    sharded = shard_by_bytes(
        make_documents(spark, [(n, "text") for n in ids[::-1]]),
        5,
        col("doc_id"),
        piece_bytes=500,
    )
    assert_shards_balanced_and_contiguous(sharded, 5)
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/part-*"))
    assert [
        doc_id for path in files for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ] == ids


def test_stored_order_is_independent_of_file_read_order(spark, tmp_path):
    source_df = spark.range(0, 300, numPartitions=12).selectExpr(
        "id", "repeat(uuid(), int(id)) AS padding"
    )
    source_df.write.option("maxRecordsPerFile", 10).parquet(str(tmp_path / "rows"))
    for df in (spark.read.parquet(str(tmp_path / "rows")), source_df):
        assert [
            n for _, n in collect_sorted(with_stored_order(df), "stored_order", "id")
        ] == list(range(300))


@pytest.mark.parametrize("shards", [1, 24])
def test_assigns_slot_to_every_edge_case_row(spark, shards):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    sharded = shard_by_bytes(docs, shards)
    assert collect_sorted(sharded, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert_shards_balanced_and_contiguous(sharded, shards)
    assert_preserves_other_columns(sharded, docs, "size", "shard", "slot")


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(shard_by_bytes(make_documents(spark, []), 24)) == []
