"""Registering landed dumps as text tables in any session, and reconciling with stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.concurrency import map_concurrently
from cinelake.plans.ingest.load import load_dump
from cinelake.registry import query
from cinelake.session import clone_session
from cinelake.sources.catalogue import Catalogue, DataFolder
from cinelake.sources.dump_files import read_dump, write_dump
from cinelake.sources.dump_rows import parse_rows
from cinelake.sources.schemas import DATASETS, Dataset
from cinelake.sources.scratch import materialise, create_scratch_folder
from cinelake.sources.warehouse import Warehouse


def register_landing_tables(warehouse: Warehouse, landing: str) -> Catalogue:
    """Register each dataset's folder under ``landing`` as the SQL view ``<database>_<dataset>``.

    The schema is applied on read, and each row includes its ``file_name``. No files are copied or
    modified. Returns the four tables, read by their registered names.
    """

    def register_view(dataset: Dataset) -> DataFrame:
        lines = read_dump(warehouse.spark, f"{landing}/{dataset.name}")
        return warehouse.expose(
            dataset.name, parse_rows(lines, dataset, keep=["file_name"])
        )

    return Catalogue.of({dataset: register_view(dataset) for dataset in DATASETS})


def compute_file_stats(text_tables: Catalogue) -> DataFrame:
    """Count the rows, distinct IDs and null values in each landed file."""

    def compute_row_stats(dataset: Dataset) -> DataFrame:
        return text_tables.table(dataset).select(
            F.lit(dataset.name).alias("table_name"),
            "file_name",
            F.col(dataset.id_column).alias("id"),
            sum(F.isnull(name).cast("int") for name in dataset.columns).alias(
                "n_nulls"
            ),
        )

    row_stats = reduce(DataFrame.unionByName, map(compute_row_stats, DATASETS))
    return row_stats.groupBy("table_name", "file_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.sum("n_nulls").alias("n_nulls"),
    )


def reconcile(landed: Catalogue, stored: Catalogue) -> DataFrame:
    """Count each side's total and unmatched rows per ``dataset``, matching equal rows one to one."""

    def reconcile_dataset(dataset: Dataset) -> DataFrame:
        tagged_dfs = [
            side.table(dataset).select(
                *dataset.columns, F.lit(side is landed).alias("is_landed")
            )
            for side in (landed, stored)
        ]
        n_landed = F.count_if("is_landed")
        n_stored = F.count_if(~F.col("is_landed"))
        counts = {
            "n_landed": n_landed,
            "n_stored": n_stored,
            "n_only_landed": n_landed - F.least(n_landed, n_stored),
            "n_only_stored": n_stored - F.least(n_landed, n_stored),
        }
        grouped = DataFrame.union(*tagged_dfs).groupBy(dataset.columns)
        row_counts = grouped.agg(*(count.alias(name) for name, count in counts.items()))
        totals = (F.zeroifnull(F.sum(name)).alias(name) for name in counts)
        return row_counts.agg(F.lit(dataset.name).alias("dataset"), *totals)

    in_sync = F.col("n_only_landed") + F.col("n_only_stored") == 0
    return reduce(DataFrame.unionByName, map(reconcile_dataset, DATASETS)).withColumn(
        "in_sync", in_sync
    )


def restore_landing(data: DataFolder) -> str:
    """Restore the four archived dumps to a landing folder as plain text and return its path."""
    landing = create_scratch_folder(data.spark, "landing").path

    def restore_dataset(dataset: Dataset) -> None:
        write_dump(data.dump_lines(dataset), f"{landing}/{dataset.name}", gzipped=False)

    map_concurrently(data.spark, restore_dataset, DATASETS)
    return landing


@query
def attach_text_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register landed dumps as text tables in a new session and return per-file statistics."""
    landing = restore_landing(DataFolder(spark, data_dir))
    new_session = clone_session(spark, {})
    return compute_file_stats(
        register_landing_tables(Warehouse.scratch(new_session), landing)
    )


@query
def reconcile_catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landed dumps with the stored tables, before and after loading them."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.copy_of(data)
    landing = restore_landing(data)

    def reconcile_stage(stage: str) -> DataFrame:
        counts = reconcile(
            register_landing_tables(warehouse, landing), warehouse.catalogue()
        )
        return counts.select(
            "dataset", F.lit(stage).alias("stage"), *counts.columns[1:]
        )

    def reload_dataset(dataset: Dataset) -> None:
        load_dump(warehouse, dataset, f"{landing}/{dataset.name}")

    before = materialise(reconcile_stage("before"))
    map_concurrently(spark, reload_dataset, DATASETS)
    return before.unionByName(reconcile_stage("after"))
