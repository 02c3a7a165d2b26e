"""Read and write dumps as text files.

A dump is a directory of files that each start with a header line. A file is stored either under
its original name, as delivered by the publisher, or in Spark's partitioned layout as one or more
chunks, ``file=<name>/piece=<number>/part-*``, each starting with the header.

Lines are read with the text source because the CSV source drops some lines before they can be
inspected and treats the first non-blank line as the header.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators.joins import lookup_summary
from cinelake.session import clone_session
from cinelake.sources.scratch import materialise

# A gzip file is written and read by a single task, so large files are restored in chunks: roughly
# one per core, with the line count per chunk clamped to these bounds.
MIN_LINES_PER_CHUNK = 50_000
MAX_LINES_PER_CHUNK = 2_000_000


def write_dump(
    lines: DataFrame,
    output_dir: str,
    *,
    gzipped: bool,
    max_lines: int = MAX_LINES_PER_CHUNK,
) -> None:
    """Restore an archived dump (``file_name``, ``line_no``, ``raw_line``) to text files."""
    lines_per_core = lines.count() // lines.sparkSession.sparkContext.defaultParallelism
    lines_per_chunk = min(max(lines_per_core, MIN_LINES_PER_CHUNK), max_lines)
    chunks = lines.select(
        F.col("file_name").alias("file"),
        F.floor(F.col("line_no") / lines_per_chunk).alias("piece"),
        "line_no",
        "raw_line",
    )
    first_line = F.min(F.struct("line_no", "raw_line"))
    chunk_starts = chunks.groupBy("file", "piece").agg(first_line.alias("own"))
    repeated_headers = (
        chunk_starts.withColumn("header", F.min("own").over(Window.partitionBy("file")))
        .where(F.col("own.line_no") > F.col("header.line_no"))
        .select("file", "piece", "header.*")
    )
    partitioned_lines = chunks.unionByName(repeated_headers).repartition(
        "file", "piece"
    )
    sorted_lines = partitioned_lines.sortWithinPartitions(
        "file", "piece", "line_no"
    ).drop("line_no")
    _write_chunks(sorted_lines, output_dir, "gzip" if gzipped else "none")


def decompress_dump(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Decompress each ``*.gz`` file to plain text line for line, overwriting existing output.

    Concurrent output writers let each task keep one writer open per file, so no shuffle or sort is
    needed. Plain text is splittable, so downstream steps can read a single file in parallel.
    """
    spark = clone_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": 2**31 - 1}
    )
    raw_lines = spark.read.text(
        input_dir, recursiveFileLookup=True, pathGlobFilter="*.gz"
    )
    chunks = raw_lines.select(
        _file_name().alias("file"), _chunk_number().alias("piece"), "value"
    )
    _write_chunks(chunks, output_dir, "none")


def read_dump(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a dump as ``file_name``, ``place`` and ``raw_line``, skipping each file's first line.

    ``place`` is a sort key that restores the original line order within a file.
    """
    return _drop_headers(spark.read.text(input_dir, recursiveFileLookup=True))


def read_dump_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream dump files as they arrive in ``input_dir``, with the same output as ``read_dump``."""
    return _drop_headers(spark.readStream.text(input_dir, recursiveFileLookup=True))


def read_archive_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a dump into archive format: all lines, including headers, numbered from 1 per file.

    This is the inverse of ``write_dump``. Lines are numbered within each input split, then offset
    by the line counts of the file's preceding splits.
    """
    indexed_lines = materialise(
        _with_split_position(spark.read.text(input_dir, recursiveFileLookup=True))
    )
    split_keys = ["file_name", "piece", "offset"]
    file_window = Window.partitionBy("file_name").orderBy("piece", "offset")
    has_repeated_header = (F.col("offset") == 0) & (
        F.row_number().over(file_window) > 1
    )
    cumulative_count = F.sum(F.col("count") - F.col("n_skipped")).over(file_window)
    line_offsets = (
        indexed_lines.groupBy(split_keys)
        .count()
        .withColumn("n_skipped", has_repeated_header.cast("int"))
        .withColumn("shift", cumulative_count - F.col("count") + 1)
    )
    return (
        lookup_summary(indexed_lines, line_offsets, split_keys)
        .where(F.col("index") >= F.col("n_skipped"))
        .select(
            "file_name", (F.col("index") + F.col("shift")).alias("line_no"), "raw_line"
        )
    )


def _write_chunks(chunks: DataFrame, output_dir: str, compression: str) -> None:
    chunks.write.mode("overwrite").partitionBy("file", "piece").text(
        output_dir, compression
    )


def _drop_headers(raw_lines: DataFrame) -> DataFrame:
    body = _with_split_position(raw_lines).where(
        (F.col("offset") > 0) | (F.col("index") > 0)
    )
    return body.select(
        "file_name", F.struct("piece", "offset", "index").alias("place"), "raw_line"
    )


def _with_split_position(raw_lines: DataFrame) -> DataFrame:
    """Tag each line with its input split's byte ``offset`` and its ``index`` within that split."""
    offset = F.col("_metadata.file_block_start")
    return raw_lines.select(
        _file_name().alias("file_name"),
        _chunk_number().alias("piece"),
        offset.alias("offset"),
        _row_index_in_group(F.xxhash64("_metadata.file_path", offset)).alias("index"),
        F.col("value").alias("raw_line"),
    )


def _row_index_in_group(group_key: Column) -> Column:
    """Return a zero-based row index within each task that resets whenever ``group_key`` changes.

    Spark does not expose line numbers for text files, and a window function would shuffle the whole
    dump. The UDF transfers only one integer per row to and from Python.
    """

    def assign_row_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_key, next_index = None, 0
        for batch in batches:
            keys = batch.to_numpy()
            positions = np.arange(len(keys))
            is_group_start = np.concatenate(
                ([keys[0] != previous_key], keys[1:] != keys[:-1])
            )
            indices = positions - np.maximum.accumulate(
                np.where(is_group_start, positions, -next_index)
            )
            previous_key = keys[-1]
            next_index = indices[-1] + 1
            yield pa.array(indices)

    return F.arrow_udf(assign_row_indices, "bigint").asNondeterministic()(group_key)


def _file_name() -> Column:
    base_name = F.regexp_replace("_metadata.file_name", r"\.gz$", "")
    return F.coalesce(_partition_value("file"), base_name)


def _chunk_number() -> Column:
    return F.coalesce(_partition_value("piece").try_cast("bigint"), F.lit(0))


def _partition_value(name: str) -> Column:
    """Extract the value from the last ``/<name>=<value>/`` in the file path, or null if absent."""
    path = F.col("_metadata.file_path")
    marker = f"/{name}="
    value = F.substring_index(F.substring_index(path, marker, -1), "/", 1)
    return F.when(path.contains(marker), value)
