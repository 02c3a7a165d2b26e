"""Exact quantiles for low-cardinality columns, such as age."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.keys import Keys, as_key_list


def build_histogram(df: DataFrame, keys: Keys, value_col: str) -> DataFrame:
    """Return one row per group and value, with its frequency (``n``), the number of rows with a
    smaller value (``n_below``) and the group size (``n_total``).

    Rows are pre-aggregated before the shuffle, so a group's cost scales with its distinct values.
    """
    group_window = Window.partitionBy(*as_key_list(keys))
    counts = df.groupBy(*as_key_list(keys), value_col).agg(F.count("*").alias("n"))
    return counts.withColumns(
        {
            "n_below": F.sum("n").over(group_window.orderBy(value_col)) - F.col("n"),
            "n_total": F.sum("n").over(group_window),
        }
    )


def describe_groups(
    df: DataFrame, keys: Keys, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``count``, ``mean`` and named quantiles, using linear interpolation."""

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("n_below") <= index, F.col(value_col)))

    def quantile(probability: float) -> Column:
        index = (F.col("n_total") - 1) * probability
        low = value_at(F.floor(index))
        high = value_at(F.ceil(index))
        return low + (high - low) * F.max(index - F.floor(index))

    total = F.sum(F.col(value_col).cast("decimal(19,0)") * F.col("n"))
    return (
        build_histogram(df, keys, value_col)
        .groupBy(*as_key_list(keys))
        .agg(
            F.sum("n").alias("count"),
            (total.cast("double") / F.sum("n")).alias("mean"),
            *[
                quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ],
        )
    )
