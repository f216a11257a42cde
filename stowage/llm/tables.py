"""Schemas and reader for the corpus tables, each stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def get_column_names(table: str) -> list[str]:
    """Return the column names of a corpus table."""
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]


def read_corpus_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a corpus table, selecting only the columns declared in its schema."""
    return spark.read.parquet(f"{root}/{table}.parquet").select(
        *get_column_names(table)
    )
