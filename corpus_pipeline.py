"""Build training shards from raw documents: language ID, deduplication, decontamination, mixing and sharding.

Each stage takes a SparkSession, the previous stage's output and the corpus table directory. All stages except the
last return only the ``documents`` columns. Null text is treated as empty, null sources are grouped as one source,
and empty input produces empty output. Each stage's output is written to Parquet for recovery after executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowage.llm.decontamination import drop_contaminated
from stowage.llm.language import drop_unidentified, train_language_model
from stowage.llm.mixing import mix_by_curriculum, build_ramp_schedule
from stowage.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from stowage.llm.sharding import shard_by_bytes, with_stored_order
from stowage.llm.simhash import drop_near_duplicates
from stowage.llm.tables import get_column_names, read_corpus_table
from stowage.workspace import resolve_output_folder

COLUMNS = get_column_names("documents")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language ID on the labelled documents and drop texts with no letters or an ambiguous or unknown language."""
    return drop_unidentified(docs.select(COLUMNS), train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (SimHash Hamming distance <= 3), keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs.select(COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times by source weight, in curriculum order. Empty texts are dropped."""
    return mix_by_curriculum(
        docs.select(COLUMNS), build_ramp_schedule(docs, SOURCE_WEIGHTS)
    ).select(COLUMNS)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Sorting by shard and slot reproduces the stored row order."""
    ordered_df = with_stored_order(docs.select(COLUMNS))
    return shard_by_bytes(ordered_df, NUM_SHARDS, col("stored_order")).drop(
        "stored_order"
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir`` and return the sharded corpus.

    Each stage's output is written to a new subdirectory of ``out``, by default under ``spark.checkpoint.dir``.
    """
    output_dir = resolve_output_folder(spark, out, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs
