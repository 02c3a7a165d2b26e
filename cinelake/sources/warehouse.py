"""Parquet tables registered in one database of the session catalog."""

import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.concurrency import map_concurrently
from cinelake.operators.joins import upsert_by_key
from cinelake.sources.catalogue import Catalogue, DataFolder
from cinelake.sources.folders import Folder
from cinelake.sources.keyed_table import KeyedTable
from cinelake.sources.schemas import DATASETS, Dataset
from cinelake.sources.scratch import register_cleanup, create_scratch_folder


class Warehouse:
    """A database whose tables are stored at ``<location>/<table>``.

    A persistent metastore is optional: without one, a new session re-registers the catalogue's
    tables from their folders.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = _validate_identifier(database)
        self.location = Folder(spark, location).absolute()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{path}}",
            path=self.location,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse for a run that must not modify shared tables.

        Its database is dropped together with the rest of the run's scratch space.
        """
        sc = spark.sparkContext
        database = f"cinelake_{uuid.uuid4().hex}"
        warehouse = cls(spark, database, create_scratch_folder(spark, "warehouse").path)

        def drop_warehouse() -> None:
            if sc._jsc is not None:
                spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
                for dataset in DATASETS:
                    spark.catalog.dropTempView(warehouse.view_name(dataset.name))

        register_cleanup(drop_warehouse)
        return warehouse

    @classmethod
    def copy_of(cls, folder: DataFolder) -> "Warehouse":
        """Create a scratch warehouse with writable copies of a data folder's four tables."""
        warehouse = cls.scratch(folder.spark)

        def copy_table(dataset: Dataset) -> None:
            warehouse.replace(dataset.table_name, folder.table(dataset))

        map_concurrently(folder.spark, copy_table, DATASETS)
        return warehouse

    @classmethod
    def over(
        cls, folder: DataFolder, datasets: tuple[Dataset, ...] = DATASETS
    ) -> "Warehouse":
        """Create a scratch warehouse of external tables over a data folder, without copying it."""
        warehouse = cls.scratch(folder.spark)
        for dataset in datasets:
            warehouse.attach(
                dataset.table_name, dataset.schema, folder.table_path(dataset.name)
            )
        return warehouse

    def full_name(self, name: str) -> str:
        return f"{self.database}.{_validate_identifier(name)}"

    def view_name(self, name: str) -> str:
        return f"{self.database}_{_validate_identifier(name)}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def catalogue(self) -> Catalogue:
        """Return the four typed tables, read by name, including upserts since their last load."""

        def read_table(dataset: Dataset) -> DataFrame:
            base = self._loaded(dataset)
            revisions = self._revisions(dataset)
            if revisions.latest_version is None:
                return base
            return upsert_by_key(base, revisions.read(), dataset.id_column)

        return Catalogue(read_table)

    def revise(self, dataset: Dataset, df: DataFrame) -> None:
        """Upsert ``df``, replacing all rows for its IDs in ``catalogue`` until the next load."""
        self._loaded(dataset)
        revisions = self._revisions(dataset)
        revisions.merge(df, (revisions.latest_version or 0) + 1)

    def _loaded(self, dataset: Dataset) -> DataFrame:
        name = dataset.table_name
        if not self.spark.catalog.tableExists(self.full_name(name)):
            self.attach(name, dataset.schema, f"{self.location}/{name}")
        return self.table(name)

    def _revisions(self, dataset: Dataset) -> KeyedTable:
        """Return the revisions, stored in a subfolder that table scans skip and reloads delete."""
        path = f"{self.location}/{dataset.table_name}/_revisions"
        return KeyedTable(self.spark, path, dataset.schema, dataset.id_column)

    def attach(self, name: str, schema: StructType, path: str) -> None:
        """Register existing Parquet files as an external table."""
        folder = Folder(self.spark, path)
        if not folder.exists() or folder.glob("_temporary"):
            raise FileNotFoundError(f"table {name} is missing or unfinished at {path}")
        self.spark.catalog.createTable(
            self.full_name(name), folder.absolute(), "parquet", schema
        )

    def expose(self, name: str, df: DataFrame) -> DataFrame:
        """Register ``df`` as the temporary view ``<database>_<name>``."""
        view = self.view_name(name)
        df.createOrReplaceTempView(view)
        return self.spark.table(view)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the table, then read it back from the session catalog."""
        return self._overwrite(name, df.write)

    def replace_bucketed(
        self, name: str, df: DataFrame, key: str, n_buckets: int
    ) -> DataFrame:
        """Overwrite the table, bucketed so that identically bucketed tables join without a shuffle.

        Use only with unique keys, because a skewed key's bucket cannot be split.
        """
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        return self._overwrite(name, writer)

    def replace_partitioned(self, name: str, df: DataFrame, column: str) -> DataFrame:
        """Overwrite the table, partitioned by ``column``. Large partitions use multiple tasks."""
        return self._overwrite(
            name, df.hint("rebalance", column).write.partitionBy(column)
        )

    def reload_partition(
        self, name: str, df: DataFrame, column: str, value: int
    ) -> None:
        """Overwrite one partition with the matching rows of ``df``, leaving the rest unchanged."""
        self.spark.sql(
            f"INSERT OVERWRITE {self.full_name(name)} "
            f"PARTITION ({_validate_identifier(column)} = {int(value)}) SELECT * FROM {{rows}}",
            rows=df.where(F.col(column) == value).drop(column),
        )

    def _overwrite(self, name: str, writer: DataFrameWriter) -> DataFrame:
        writer.saveAsTable(
            self.full_name(name),
            format="parquet",
            mode="overwrite",
            path=f"{self.location}/{name}",
            partitionOverwriteMode="static",
        )
        return self.table(name)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name
