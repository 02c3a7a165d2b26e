"""Parse raw dump lines into typed rows.

The *body* of a dump is every line except each file's first, with columns ``file_name``, ``place``
and ``raw_line``. It is read from files (``read_dump``) or an archive (``get_archived_body``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.fields import (
    is_blank,
    split_fields,
    parse_text_field,
    parse_field,
)
from cinelake.operators.joins import lookup_summary
from cinelake.operators.ranking import first_per_group
from cinelake.sources.schemas import Dataset


def get_archived_body(lines: DataFrame) -> DataFrame:
    """Return the body of an archived dump. ``place`` is the line number; ``is_header`` flags lines
    that duplicate their file's header."""
    headers = lines.groupBy("file_name").agg(
        F.min(F.struct("line_no", "raw_line")).alias("header")
    )
    return (
        lookup_summary(lines, headers, "file_name")
        .where(F.col("line_no") > F.col("header.line_no"))
        .select(
            "file_name",
            F.col("line_no").alias("place"),
            "raw_line",
            (F.col("raw_line") == F.col("header.raw_line")).alias("is_header"),
        )
    )


def parse_rows(
    body: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank line, even if malformed, into a row and append the ``keep`` columns.

    Missing and malformed fields become null, and extra fields are ignored.
    """
    line = F.col("raw_line")
    split_lines = body.where(~is_blank(line)).select(
        split_fields(line).alias("fields"), *keep
    )
    typed_columns = [
        parse_field(F.get("fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(dataset.schema)
    ]
    return split_lines.select(*typed_columns, *keep)


def structural_error(fields: Column, dataset: Dataset) -> Column:
    """Return the structural error code for an archived body line, or null if it is well-formed."""
    return (
        F.when(is_blank(F.col("raw_line")), "blank")
        .when(F.col("is_header"), "header")
        .when(F.size(fields) != len(dataset.columns), "field_count")
        .when(parse_text_field(F.get(fields, 0)).isNull(), "missing_id")
    )


def get_current_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Drop rows with a null id and, if the dataset has one row per id, deduplicate by id.

    Deduplication keeps the last row by ``file_name`` and ``place``, which ``df`` must include.
    """
    df = df.where(F.col(dataset.id_column).isNotNull())
    if dataset.one_row_per_id:
        df = first_per_group(
            df, dataset.id_column, [F.desc("file_name"), F.desc("place")]
        )
    return df.select(dataset.columns)


def parse_revised_rows(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse an archived dump of a later edition into rows to upsert.

    Lines with structural errors are rejected: a truncated line would null out valid stored values.
    """
    error_code = structural_error(split_fields(F.col("raw_line")), dataset)
    valid_lines = get_archived_body(lines).where(error_code.isNull())
    return get_current_rows(
        parse_rows(valid_lines, dataset, keep=["file_name", "place"]), dataset
    )
