"""Explicit schemas for the catalogue. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_STRING_ARRAY = ArrayType(StringType())
_RATING = DecimalType(10, 1)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Dataset:
    """One of the four upstream source tables. Column order matches its dump files."""

    name: str
    schema: StructType
    one_row_per_id: bool = True

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def table_name(self) -> str:
        """The name of the typed table in the warehouse."""
        return f"{self.name}_parquet"

    @property
    def archive_name(self) -> str:
        """The name of the table that stores the raw dump lines."""
        return f"{self.name}_tsv"


TITLES = Dataset(
    "title_basics",
    _schema(
        tconst=_STRING,
        titletype=_STRING,
        primarytitle=_STRING,
        originaltitle=_STRING,
        isadult=BooleanType(),
        startyear=_INT,
        endyear=_INT,
        runtimeminutes=_INT,
        genres=_STRING_ARRAY,
    ),
)
RATINGS = Dataset(
    "title_ratings", _schema(tconst=_STRING, averagerating=_RATING, numvotes=_INT)
)
CREDITS = Dataset(
    "title_principals",
    _schema(
        tconst=_STRING,
        ordering=_INT,
        nconst=_STRING,
        category=_STRING,
        job=_STRING,
        characters=_STRING,
    ),
    one_row_per_id=False,
)
PEOPLE = Dataset(
    "name_basics",
    _schema(
        nconst=_STRING,
        primaryname=_STRING,
        birthyear=_INT,
        deathyear=_INT,
        primaryprofession=_STRING_ARRAY,
        knownfortitles=_STRING_ARRAY,
    ),
)
DATASETS = (TITLES, RATINGS, CREDITS, PEOPLE)

# A raw dump stored as a table, with one row per line of each file.
DUMP_LINES = _schema(file_name=_STRING, line_no=LongType(), raw_line=_STRING)

# The ratings feed, with one row per received event reporting a title's rating and vote count.
READINGS = _schema(
    update_id=LongType(),
    tconst=_STRING,
    averagerating=_RATING,
    numvotes=_INT,
    observed_at=TimestampType(),
    received_at=TimestampType(),
)
