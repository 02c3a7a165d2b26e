"""Shared model helpers: the holdout split and linear regression on a few dense features."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Temporal split: models train only on titles released before this year.
CUTOFF_YEAR = 2015
# Just enough to keep constant and collinear features from making the normal equations singular.
_RIDGE_PENALTY = 1e-3


def is_held_out(id_column: str) -> Column:
    """Flag a deterministic 10% of ids, held out from training to evaluate model accuracy."""
    return F.col(id_column).endswith("0")


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols``, which must be numeric and non-null, into a ``features`` vector."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit ``label_col`` by least squares and return the prediction (null without training rows)."""
    if train_df.isEmpty():
        return F.lit(None).cast("double")
    estimator = LinearRegression(
        labelCol=label_col, regParam=_RIDGE_PENALTY, solver="normal"
    )
    model = estimator.fit(with_feature_vector(train_df, feature_cols))
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
