"""Helpers for specifying key columns, grouping by key and building key predicates for scans."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

Keys = str | Sequence[str]

MAX_KEY_RANGES = 32


def as_key_list(keys: Keys) -> list[str]:
    """Normalise one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def repartition_and_group(df: DataFrame, keys: Keys) -> GroupedData:
    """Repartition and group by ``keys``, for collecting rows from many partitions into lists.

    This avoids map-side aggregation: partial lists are no smaller than their rows and are slow to
    serialise. Reduce the input first, because every row of a group goes to the same task.
    """
    return df.repartition(*as_key_list(keys)).groupBy(as_key_list(keys))


def key_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a predicate that covers every ``key`` value in ``df`` and allows Parquet data skipping.

    Up to ``MAX_KEY_RANGES`` values are matched individually. Larger sets are covered by ranges
    that each hold about the same number of values.
    """
    values = df.select(key).distinct()
    column = F.col(key)
    ranges = [(value, value) for (value,) in values.take(MAX_KEY_RANGES + 1)]
    if len(ranges) > MAX_KEY_RANGES:
        partitioned = values.repartitionByRange(MAX_KEY_RANGES, key)
        by_partition = partitioned.withColumn("_part", F.spark_partition_id()).groupBy(
            "_part"
        )
        ranges = [
            (None, None),
            *by_partition.agg(F.min(key), F.max(key)).drop("_part").collect(),
        ]
    predicates = (
        column.isNull() if low is None else column.between(low, high)
        for low, high in ranges
    )
    return reduce(or_, predicates, F.lit(False))
