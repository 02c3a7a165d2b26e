"""Titles with their decades, genres, years and ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.years import AS_OF_YEAR, decade, coalesce_year
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder


def where_present(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        df = df.where(F.col(column).isNotNull())
    return df


def get_non_null_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``tconst`` and ``averagerating`` for titles with a non-null rating."""
    return where_present(ratings, "averagerating").select("tconst", "averagerating")


def filter_titles_with_year(titles: DataFrame) -> DataFrame:
    """Return titles with a non-null release year."""
    return where_present(titles, "startyear")


def filter_titles_with_name_and_year(titles: DataFrame) -> DataFrame:
    """Return titles with a non-null name and year, for yearly rankings. Empty names are kept."""
    valid_titles = where_present(titles, "startyear", "primarytitle")
    return valid_titles.select("tconst", "startyear", "primarytitle")


def get_rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join titles that have a name and release year to their non-null ratings."""
    return filter_titles_with_name_and_year(titles).join(
        get_non_null_ratings(ratings), "tconst"
    )


def genre_mentions(titles: DataFrame) -> DataFrame:
    """Explode the genres of titles with a release year, keeping duplicate and null elements."""
    return filter_titles_with_year(titles).select(
        "tconst", decade(), F.explode("genres").alias("genre")
    )


def get_running_years(titles: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Return each title's ``start_year`` and ``end_year``, defaulting nulls to ``as_of_year``."""
    return titles.select(
        "tconst",
        coalesce_year("startyear", as_of_year).alias("start_year"),
        coalesce_year("endyear", as_of_year).alias("end_year"),
    )


def title_facts(
    titles: DataFrame, ratings: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Full outer join each title's start and end years with its rating."""
    return get_running_years(titles, as_of_year).join(
        get_non_null_ratings(ratings), "tconst", "full"
    )


@query
def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with non-null genres and release year."""
    return where_present(DataFolder(spark, data_dir).titles, "genres", "startyear")


@query
def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings table without vote counts, which no ranking or profile uses."""
    return DataFolder(spark, data_dir).ratings.select("tconst", "averagerating")


@query
def title_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decade of every title with a release year."""
    return filter_titles_with_year(DataFolder(spark, data_dir).titles).select(
        "tconst", decade()
    )


@query
def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per genre of each title with a release year, including its decade."""
    return genre_mentions(DataFolder(spark, data_dir).titles)


@query
def title_year_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's start and end years, with defaults for missing values."""
    return get_running_years(DataFolder(spark, data_dir).titles)


@query
def join_titles_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated titles that have a name and release year, with their ratings."""
    data = DataFolder(spark, data_dir)
    return get_rated_titles(data.titles, data.ratings)
