"""Storage-independent access to the four typed catalogue tables."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelake.sources.schemas import (
    CREDITS,
    DUMP_LINES,
    PEOPLE,
    RATINGS,
    READINGS,
    TITLES,
    Dataset,
)


class Catalogue:
    """The titles, ratings, credits and people tables, each loaded lazily on first access.

    Titles, ratings and people are unique by id. Credits have no key and may contain duplicates.
    """

    def __init__(self, load_table: Callable[[Dataset], DataFrame]):
        self.table = cache(load_table)

    @staticmethod
    def of(tables: Mapping[Dataset, DataFrame]) -> "Catalogue":
        """Create a catalogue from the given DataFrames."""
        return Catalogue(tables.__getitem__)

    def replacing(self, dataset: Dataset, df: DataFrame) -> "Catalogue":
        """Return a new catalogue with the table for ``dataset`` replaced by ``df``."""
        return Catalogue(
            lambda requested: df if requested is dataset else self.table(requested)
        )

    @property
    def titles(self) -> DataFrame:
        return self.table(TITLES)

    @property
    def ratings(self) -> DataFrame:
        return self.table(RATINGS)

    @property
    def credits(self) -> DataFrame:
        return self.table(CREDITS)

    @property
    def people(self) -> DataFrame:
        return self.table(PEOPLE)


class DataFolder(Catalogue):
    """A directory of ``<table>.parquet`` tables: the catalogue, archived dumps and ratings feed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(lambda dataset: self._read(dataset.name, dataset.schema))
        self.spark = spark
        self.path = path

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def dump_lines(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's archived dump, one row per line."""
        return self._read(dataset.archive_name, DUMP_LINES)

    @property
    def readings(self) -> DataFrame:
        """The feed of rating updates."""
        return self._read("rating_updates", READINGS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.table_path(name))
