"""Catalog export jobs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stowage.arguments import DEFAULT_INSTANCE
from stowage.jobs.together import run_concurrently
from stowage.plans.catalog.audits import count_ids
from stowage.plans.catalog.totals import compute_declared_dataset_totals
from stowage.sinks.csv import write_csv
from stowage.sinks.folders import create_overwrite_writer
from stowage.sources.catalog import Catalog
from stowage.sources.schemas import ACCESS_TYPES, BLOCKS, DATASETS, FILES, Table
from stowage.sources.tables import read_table
from stowage.workspace import resolve_output_folder

DATASET_TOTALS_FOLDER = "datasets"
ID_COLUMNS = {
    DATASETS: "dataset_id",
    BLOCKS: "block_id",
    FILES: "file_id",
    ACCESS_TYPES: "access_type_id",
}


def dataset_file_totals(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    instance: str = DEFAULT_INSTANCE,
    **selection: str | None,
) -> DataFrame:
    """Sum declared files, events and bytes per selected dataset name. Writes ``<out>/datasets`` if ``out`` is given."""
    totals_df = compute_declared_dataset_totals(
        Catalog.of_instance(spark, root, instance, **selection)
    )
    if out:
        write_csv(totals_df, f"{out}/{DATASET_TOTALS_FOLDER}")
    return totals_df


def instance_union_counts(
    spark: SparkSession, root: str, out: str | None = None, instances: str = ""
) -> DataFrame:
    """Union the given catalog instances (all by default) and count rows, IDs and ID collisions per instance.

    The combined tables are partitioned by instance under ``<out>/catalog``, which can be used as an input root.
    """
    catalog = Catalog(spark, root, instances)
    combined_root = f"{resolve_output_folder(spark, out, 'instance_union')}/catalog"

    def write_and_count(table: Table) -> DataFrame:
        combined_df = catalog.read(table).toDF(*table.stored_names)
        create_overwrite_writer(combined_df).partitionBy("inst").parquet(
            f"{combined_root}/{table.name}.parquet"
        )
        counts_df = count_ids(
            read_table(spark, combined_root, table), ID_COLUMNS[table]
        )
        return counts_df.select(lit(table.name).alias("table_name"), "*")

    counts_by_table = run_concurrently(
        spark, {table.name: partial(write_and_count, table) for table in ID_COLUMNS}
    )
    return reduce(DataFrame.unionByName, counts_by_table.values())
