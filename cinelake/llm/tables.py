"""Text table reader and shared helpers for the operators that filter or enrich those tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` as stored."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. Used by all operators."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def assign_fold(id_column: str, n_folds: int) -> Column:
    """Assign each id a deterministic fold: the CRC-32 of the id as a string, modulo ``n_folds``."""
    return F.crc32(F.col(id_column).cast("string")) % n_folds
