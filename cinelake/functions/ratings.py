"""Mean rating aggregates that do not depend on row order.

Ratings have one decimal place, so they are summed as integer tenths. These sums are exact, cheap
and mergeable; only the final division is inexact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_tenths(rating_col: str = "averagerating") -> Column:
    """Convert a rating to integer tenths: 7.3 becomes 73."""
    return (F.col(rating_col) * 10).cast("bigint")


def rating_totals(rating_col: str = "averagerating") -> list[Column]:
    """Return the aggregates ``n_rated`` and ``total_tenths`` over a group's non-null ratings."""
    return [
        F.count(rating_col).alias("n_rated"),
        F.sum(to_tenths(rating_col)).alias("total_tenths"),
    ]


def merged_rating_totals() -> list[Column]:
    """Return the aggregates that merge the ``rating_totals`` of several groups."""
    return [
        F.sum("n_rated").alias("n_rated"),
        F.sum("total_tenths").alias("total_tenths"),
    ]


def mean_rating_from_tenths(total_tenths: Column, n_rated: Column) -> Column:
    """Compute the mean rating from a sum in tenths and a count; null if the count is zero."""
    return F.try_divide(total_tenths, n_rated * 10)


def mean_rating_from_totals() -> Column:
    """Compute ``mean_rating`` from a row's ``rating_totals`` columns."""
    return mean_rating_from_tenths(F.col("total_tenths"), F.col("n_rated")).alias(
        "mean_rating"
    )


def mean_rating(rating_col: str = "averagerating") -> Column:
    """Aggregate a group's non-null ratings into an unweighted ``mean_rating``."""
    return mean_rating_from_tenths(
        F.sum(to_tenths(rating_col)), F.count(rating_col)
    ).alias("mean_rating")
