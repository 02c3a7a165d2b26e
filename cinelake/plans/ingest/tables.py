"""Write and preview catalog tables: unpartitioned, bucketed or partitioned by decade."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.years import decade
from cinelake.plans.basics.titles import get_rated_titles
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.schemas import PEOPLE, RATINGS, TITLES
from cinelake.sources.warehouse import Warehouse

PARTITIONED_TITLES = "title_basics_parquet_partitioned"


def preview(df: DataFrame, n_rows: int = 10, order_by: str | None = None) -> DataFrame:
    """Return the first ``n_rows`` rows by ``order_by``, or arbitrary rows if it is not set."""
    return (df.orderBy(order_by) if order_by else df).limit(n_rows)


def write_titles_by_decade(warehouse: Warehouse, titles: DataFrame) -> DataFrame:
    """Write titles partitioned by decade, with a separate partition for null years."""
    return warehouse.replace_partitioned(
        PARTITIONED_TITLES, titles.select("*", decade()), "decade"
    )


def overwrite_decade_partition(
    warehouse: Warehouse, titles: DataFrame, decade_start: int
) -> None:
    """Overwrite one decade's partition without touching the files of other partitions."""
    # A range predicate lets Parquet skip row groups; a filter on the derived decade does not.
    prefiltered = titles.where(
        F.col("startyear").between(decade_start - 9, decade_start + 9)
    )
    with_decade = prefiltered.select("*", decade())
    warehouse.reload_partition(PARTITIONED_TITLES, with_decade, "decade", decade_start)


@query
def convert_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write titles to a named Parquet table, overwriting its rows, and return the table."""
    return Warehouse.scratch(spark).replace(
        TITLES.table_name, DataFolder(spark, data_dir).titles
    )


@query
def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the people table by name from the session catalog."""
    return Warehouse.over(DataFolder(spark, data_dir), (PEOPLE,)).table(
        PEOPLE.table_name
    )


@query
def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten titles by id."""
    return preview(DataFolder(spark, data_dir).titles, order_by="tconst")


@query
def join_bucketed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write titles and ratings bucketed by the join key, then join them without a shuffle."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    n_buckets = spark.sparkContext.defaultParallelism
    titles, ratings = (
        warehouse.replace_bucketed(
            dataset.table_name, data.table(dataset), "tconst", n_buckets
        )
        for dataset in (TITLES, RATINGS)
    )
    return get_rated_titles(titles, ratings)


@query
def partition_titles_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write titles partitioned by decade, overwrite the latest partition, and return the table."""
    titles = DataFolder(spark, data_dir).titles
    warehouse = Warehouse.scratch(spark)
    latest_decade = (
        write_titles_by_decade(warehouse, titles).agg(F.max("decade")).first()[0]
    )
    if latest_decade is not None:
        overwrite_decade_partition(warehouse, titles, latest_decade)
    return warehouse.table(PARTITIONED_TITLES)
