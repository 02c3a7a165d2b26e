"""Column-level profiling of stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.registry import query
from cinelake.sources.catalogue import Catalogue, DataFolder
from cinelake.sources.schemas import DATASETS


def audit_columns(
    table_name: str, df: DataFrame, *, count_distinct: bool = True
) -> DataFrame:
    """Return each column's data type and its row, null and exact distinct counts in one scan."""
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_nulls"),
            *([F.count_distinct(name).alias("n_distinct")] if count_distinct else []),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def audit_catalogue(catalogue: Catalogue) -> DataFrame:
    """Run ``audit_columns`` on all four tables and union the results."""
    audits = [
        audit_columns(dataset.name, catalogue.table(dataset)) for dataset in DATASETS
    ]
    return reduce(DataFrame.unionByName, audits)


@query
def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and the row, null and distinct counts of every catalogue column."""
    return audit_catalogue(DataFolder(spark, data_dir))
