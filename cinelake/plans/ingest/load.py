"""Landing and loading the dumps.

A *delivery* is a folder with one subfolder of gzip files per dataset, named after the dataset.
Every step overwrites its entire output, so an interrupted job can safely be rerun.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinelake.concurrency import map_concurrently
from cinelake.plans.ingest.tables import preview
from cinelake.plans.quality.audit import audit_columns
from cinelake.plans.reports.lines import build_ranking_lines, write_profile_report
from cinelake.plans.reports.profiles import DEFAULT_RULES, ReportRules
from cinelake.sources.dump_files import read_dump, decompress_dump
from cinelake.sources.dump_rows import get_current_rows, parse_rows
from cinelake.sources.schemas import DATASETS, Dataset
from cinelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadRules:
    """Deduplication and bucketing options for loading a dump.

    ``only_current`` keeps one row per title, rating and person ID, as the analyses expect;
    otherwise malformed and duplicate rows are stored as is. When it is set, ``n_buckets`` also
    buckets those three tables by ID.
    """

    only_current: bool
    n_buckets: int | None = None


KEEP_ALL_ROWS = LoadRules(only_current=False)
KEEP_CURRENT_ROWS = LoadRules(only_current=True)


def land_dump(
    spark: SparkSession, dataset: Dataset, delivery: str, landing: str
) -> str:
    """Decompress one dump of a delivery into its own folder under ``landing``; return the path."""
    folder = f"{landing}/{dataset.name}"
    decompress_dump(spark, f"{delivery}/{dataset.name}", folder)
    return folder


def land_delivery(spark: SparkSession, delivery: str, landing: str) -> DataFrame:
    """Decompress all four dumps and return ``dataset`` and ``raw_line`` for each landed line."""

    def land_dataset(dataset: Dataset) -> DataFrame:
        lines = read_dump(spark, land_dump(spark, dataset, delivery, landing))
        return lines.select(F.lit(dataset.name).alias("dataset"), "raw_line")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, land_dataset, DATASETS)
    )


def load_dump(
    warehouse: Warehouse,
    dataset: Dataset,
    folder: str,
    rules: LoadRules = KEEP_ALL_ROWS,
) -> DataFrame:
    """Overwrite a dataset's Parquet table from text files and return the table, read by name.

    The text files are also registered as a typed SQL view. Input rows are counted during the load.
    """
    parsed = parse_rows(
        read_dump(warehouse.spark, folder), dataset, keep=["file_name", "place"]
    )
    text_table = warehouse.expose(dataset.name, parsed.select(dataset.columns))
    observation = Observation()
    observed = parsed.observe(observation, F.count(F.lit(1)).alias("n_rows"))
    output = (
        get_current_rows(observed, dataset)
        if rules.only_current
        else observed.select(dataset.columns)
    )
    table_name = dataset.table_name
    if rules.only_current and rules.n_buckets and dataset.one_row_per_id:
        stored = warehouse.replace_bucketed(
            table_name, output, dataset.id_column, rules.n_buckets
        )
    else:
        stored = warehouse.replace(table_name, output)
    log.info(
        "text table %s: %s, %s",
        dataset.name,
        text_table.schema.simpleString(),
        observation.get,
    )
    return stored


def load_delivery(
    warehouse: Warehouse, delivery: str, landing: str, rules: LoadRules = KEEP_ALL_ROWS
) -> DataFrame:
    """Land and load all four dumps; return row and null counts for every stored column."""
    spark = warehouse.spark

    def load_dataset(dataset: Dataset) -> DataFrame:
        folder = land_dump(spark, dataset, delivery, landing)
        stored = load_dump(warehouse, dataset, folder, rules)
        log.info("%s starts with %s", dataset.table_name, preview(stored).collect())
        return audit_columns(dataset.table_name, stored, count_distinct=False)

    audit = reduce(
        DataFrame.unionByName, map_concurrently(spark, load_dataset, DATASETS)
    )
    return audit.select("table_name", "ordinal", "column_name", "n_rows", "n_nulls")


def load_delivery_and_report(
    warehouse: Warehouse,
    delivery: str,
    landing: str,
    profile_folder: str,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Load a delivery and produce both reports; return ``report``, ``subject`` and ``line``."""
    load_delivery(warehouse, delivery, landing, KEEP_CURRENT_ROWS)
    catalogue = warehouse.catalogue()
    profiles = write_profile_report(catalogue, profile_folder, rules).select(
        F.lit("actor_profile").alias("report"), F.col("nconst").alias("subject"), "line"
    )
    return (
        build_ranking_lines(catalogue, rules)
        .select(profiles.columns)
        .unionByName(profiles)
    )
