"""Helpers for block-wise processing, which shuffles wide values once per block, not per row."""

import sys
from collections.abc import Callable
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def choose_block_count(spark: SparkSession, n_rows: int, rows_per_block: int) -> int:
    """Return a block count that keeps the cores busy and caps blocks near ``rows_per_block``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return max(parallelism, ceil(n_rows / rows_per_block))


def runs_in_tasks[Code: Callable](code: Code) -> Code:
    """Register ``code``'s module for pickling by value, so executors do not need the library."""
    cloudpickle.register_pickle_by_value(sys.modules[code.__module__])
    return code
