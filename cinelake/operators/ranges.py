"""Exploding numeric ranges into rows without building the full range as a single array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_CHUNK_SIZE = 32_768


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, as ``output_col``.

    Requires ``start <= end``. The range is chunked, so arrays stay small even for a billion values.
    """
    chunk_starts = F.sequence(
        start.cast("bigint"), end.cast("bigint"), F.lit(RANGE_CHUNK_SIZE)
    )
    chunk = F.sequence(
        "_run_start", F.least(F.col("_run_start") + RANGE_CHUNK_SIZE - 1, end)
    )
    chunked = df.withColumn("_run_start", F.explode(chunk_starts))
    return chunked.withColumn(output_col, F.explode(chunk)).drop("_run_start")
