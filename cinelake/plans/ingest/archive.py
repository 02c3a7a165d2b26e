"""Archiving a delivery as tables of raw lines, and replaying ingestion from that archive.

The archive stores every line with its file and line number, which the quality checks and edition
merges need. To replay it, the files are restored to scratch space and run through the same pipeline
as a new delivery, into a separate warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from cinelake.concurrency import map_concurrently
from cinelake.plans.ingest.load import (
    land_delivery,
    land_dump,
    load_delivery,
    load_dump,
    load_delivery_and_report,
)
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.dump_files import read_archive_lines, read_dump, write_dump
from cinelake.sources.dump_rows import parse_rows
from cinelake.sources.schemas import CREDITS, DATASETS, PEOPLE, RATINGS, TITLES, Dataset
from cinelake.sources.scratch import create_scratch_folder
from cinelake.sources.warehouse import Warehouse


def archive_delivery(delivery: str, data: DataFolder) -> None:
    """Archive a delivery's four dumps in a data folder that has no archived dumps yet."""

    def archive_dataset(dataset: Dataset) -> None:
        lines = read_archive_lines(data.spark, f"{delivery}/{dataset.name}")
        lines.write.parquet(data.table_path(dataset.archive_name))

    map_concurrently(data.spark, archive_dataset, DATASETS)


def restore_delivery(data: DataFolder, datasets: tuple[Dataset, ...] = DATASETS) -> str:
    """Restore archived dumps as a delivery of gzip files and return its path."""
    delivery = create_scratch_folder(data.spark, "delivery").path

    def restore_dataset(dataset: Dataset) -> None:
        write_dump(data.dump_lines(dataset), f"{delivery}/{dataset.name}", gzipped=True)

    map_concurrently(data.spark, restore_dataset, datasets)
    return delivery


def restore_text(data: DataFolder, dataset: Dataset) -> str:
    """Restore an archived dump as plain text files and return the folder path."""
    folder = create_scratch_folder(data.spark, dataset.name).path
    write_dump(data.dump_lines(dataset), folder, gzipped=False)
    return folder


def _scan_archived_dump(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    folder = restore_text(DataFolder(spark, data_dir), dataset)
    return parse_rows(read_dump(spark, folder), dataset)


def _load_archived_dump(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    folder = restore_text(DataFolder(spark, data_dir), dataset)
    return load_dump(Warehouse.scratch(spark), dataset, folder)


@query
def scan_tsv_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the titles dump from TSV files into typed rows."""
    return _scan_archived_dump(spark, data_dir, TITLES)


@query
def scan_tsv_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ratings dump from TSV files into typed rows."""
    return _scan_archived_dump(spark, data_dir, RATINGS)


@query
def scan_tsv_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the credits dump from TSV files into typed rows."""
    return _scan_archived_dump(spark, data_dir, CREDITS)


@query
def scan_tsv_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the people dump from TSV files into typed rows."""
    return _scan_archived_dump(spark, data_dir, PEOPLE)


@query
def load_title_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the titles dump into its Parquet table and return the table."""
    return _load_archived_dump(spark, data_dir, TITLES)


@query
def load_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings dump into its Parquet table and return the table."""
    return _load_archived_dump(spark, data_dir, RATINGS)


@query
def load_title_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the credits dump into its Parquet table and return the table."""
    return _load_archived_dump(spark, data_dir, CREDITS)


@query
def load_name_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people dump into its Parquet table and return the table."""
    return _load_archived_dump(spark, data_dir, PEOPLE)


@query
def ingest_gzip_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress the gzipped titles dump and parse the landed files into typed rows."""
    delivery = restore_delivery(DataFolder(spark, data_dir), (TITLES,))
    folder = land_dump(
        spark, TITLES, delivery, create_scratch_folder(spark, "landing").path
    )
    return parse_rows(read_dump(spark, folder), TITLES)


@query
def archive_credit_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the gzipped credits dump with its file and line number, for archiving."""
    delivery = restore_delivery(DataFolder(spark, data_dir), (CREDITS,))
    return read_archive_lines(spark, f"{delivery}/{CREDITS.name}")


@query
def land_gzip_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress the four gzipped dumps into separate landing folders and return the raw lines."""
    delivery = restore_delivery(DataFolder(spark, data_dir))
    return land_delivery(spark, delivery, create_scratch_folder(spark, "landing").path)


@query
def load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four gzipped dumps into tables and return the stored row and null counts."""
    delivery = restore_delivery(DataFolder(spark, data_dir))
    return load_delivery(
        Warehouse.scratch(spark), delivery, create_scratch_folder(spark, "landing").path
    )


@query
def dumps_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from gzipped dumps to ranking and profile report lines."""
    delivery = restore_delivery(DataFolder(spark, data_dir))
    run_dir = create_scratch_folder(spark, "run").path
    return load_delivery_and_report(
        Warehouse.scratch(spark), delivery, f"{run_dir}/text", f"{run_dir}/profiles"
    )
