"""Pre-load validation of dumps: valid lines are parsed into rows, invalid lines are quarantined."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.concurrency import map_concurrently
from cinelake.functions.fields import can_be_malformed, is_malformed, split_fields
from cinelake.operators.joins import lookup_summary
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.dump_rows import get_archived_body, structural_error, parse_rows
from cinelake.sources.schemas import DATASETS, Dataset
from cinelake.sources.scratch import MaterialisedResult, read_union, save
from cinelake.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_lines"


class LineCountMismatchError(RuntimeError):
    """Raised when the accepted and quarantined line counts do not sum to the input line count."""


def accepted_table_name(dataset: Dataset) -> str:
    return f"{dataset.name}_accepted"


def validate_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Label each line after a file's header with its first rejection ``reason``, or null if valid.

    The reasons, in order: ``blank``, ``header``, ``field_count``, ``missing_id``, ``bad_value``
    (with the first ``bad_column``) and ``repeat`` (a duplicate of an earlier line in the dump).
    """
    data_lines = get_archived_body(lines)
    malformed_columns = [
        F.when(is_malformed(F.get("fields", index), column.dataType), column.name)
        for index, column in enumerate(dataset.schema)
        if can_be_malformed(column.dataType)
    ]
    reason = F.coalesce(
        structural_error(F.col("fields"), dataset),
        F.when(F.col("bad_column").isNotNull(), "bad_value"),
        F.when(F.struct("file_name", "place") > F.col("first_seen"), "repeat"),
    )
    return (
        lookup_summary(
            data_lines, _find_duplicate_candidates(data_lines), "raw_line", "left"
        )
        .withColumn("fields", split_fields(F.col("raw_line")))
        .withColumn("bad_column", F.coalesce(*malformed_columns))
        .withColumn("reason", reason)
        .select(
            F.lit(dataset.name).alias("dataset"),
            "file_name",
            F.col("place").alias("line_no"),
            "reason",
            F.when(F.col("reason") == "bad_value", F.col("bad_column")).alias(
                "bad_column"
            ),
            "raw_line",
        )
    )


def _find_duplicate_candidates(data_lines: DataFrame) -> DataFrame:
    """Return the first occurrence (``first_seen``) of each potentially duplicated line.

    Hashes are counted first, so that only the text of candidate duplicates is shuffled.
    """
    hashed_lines = data_lines.withColumn("hash", F.xxhash64("raw_line"))
    duplicate_hashes = hashed_lines.groupBy("hash").count().where(F.col("count") > 1)
    return (
        lookup_summary(hashed_lines, duplicate_hashes, "hash", "left_semi")
        .groupBy("raw_line")
        .agg(F.min(F.struct("file_name", "place")).alias("first_seen"))
    )


def quarantine(warehouse: Warehouse, dumps: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Write each archived dump's valid lines as typed rows and the rest to one quarantine table.

    Returns the quarantine table after reconciling line counts to detect lost or duplicated lines.
    """

    def validate_and_load(dataset: Dataset) -> tuple[MaterialisedResult, int]:
        """Write the valid rows, and return the validation result and the rejected line count."""
        lines = dumps[dataset]
        result = save(validate_lines(lines, dataset))
        valid_rows = parse_rows(result.rows.where(F.col("reason").isNull()), dataset)
        n_accepted = warehouse.replace(accepted_table_name(dataset), valid_rows).count()
        n_checked = lines.agg(F.count("*") - F.count_distinct("file_name")).first()[0]
        return result, n_checked - n_accepted

    results, rejected_counts = zip(
        *map_concurrently(warehouse.spark, validate_and_load, list(dumps))
    )
    invalid_lines = read_union(list(results)).where(F.col("reason").isNotNull())
    quarantined = warehouse.replace(QUARANTINE_TABLE, invalid_lines)
    for result in results:
        result.release()
    if (n_quarantined := quarantined.count()) != sum(rejected_counts):
        raise LineCountMismatchError(
            f"{sum(rejected_counts)} rejected, but {n_quarantined} quarantined"
        )
    return quarantined


@query
def quarantine_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four dumps and return each invalid line with its rejection reason."""
    data = DataFolder(spark, data_dir)
    dumps = {dataset: data.dump_lines(dataset) for dataset in DATASETS}
    return quarantine(Warehouse.scratch(spark), dumps)
