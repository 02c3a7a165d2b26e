"""Ranking without sorting an entire group or table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.keys import Keys, as_key_list
from cinelake.sources.scratch import materialise

SortOrder = Sequence[str | Column]

# monotonically_increasing_id() uses this many low bits for the row number, below the partition ID.
_ROW_BITS = 33


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with their row number in ``pos``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("pos", row_number.cast("bigint"))


def top_k_per_group(
    df: DataFrame, keys: Keys, order_by: SortOrder, k: int
) -> DataFrame:
    """Return each group's first ``k`` rows, numbered in ``pos``. Ties beyond ``k`` are dropped.

    Each input partition is limited to ``k`` rows per group before the groups are combined. Spark
    does this automatically up to ``windowGroupLimitThreshold``; above that, it is done explicitly.
    """
    keys = as_key_list(keys)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        by_partition = df.withColumn("_partition", F.spark_partition_id())
        df = _rank_and_limit(by_partition, [*keys, "_partition"], order_by, k).drop(
            "_partition"
        )
    return _rank_and_limit(df, keys, order_by, k).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def first_per_group(df: DataFrame, keys: Keys, order_by: SortOrder) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_k_per_group(df, keys, order_by, 1).drop("pos")


def _rank_and_limit(
    df: DataFrame, keys: list[str], order_by: SortOrder, k: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("pos", row_number).where(F.col("pos") <= k)


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "pos"
) -> DataFrame:
    """Add a 1-based global row number by ``order_by``, in parallel. The output is not sorted.

    Rows are range-partitioned, sorted and numbered per partition, then offset by the sizes of the
    preceding partitions. The sort is materialised because range bounds are resampled on every run.
    """
    numbered = materialise(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    ).withColumn("_partition", F.shiftright("_id", _ROW_BITS))
    # One row per shuffle partition, which bounds both this window and the broadcast below.
    sizes = numbered.groupBy("_partition").agg(
        F.count("*").alias("n"), F.max("_id").alias("last")
    )
    running_count = F.sum("n").over(Window.orderBy("_partition"))
    offsets = sizes.select(
        "_partition", (running_count - F.col("last")).alias("_shift")
    )
    with_offsets = numbered.join(F.broadcast(offsets), "_partition")
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )
