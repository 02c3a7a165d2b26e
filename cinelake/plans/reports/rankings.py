"""Catalogue rankings: most frequent genres, highest-rated titles and most-credited actors.

Ties are broken by genre or id in ascending string order, so results never depend on partitioning.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.ranking import first_per_group, with_global_row_number, top_k
from cinelake.plans.basics.credits import get_acting_credits, count_credits
from cinelake.plans.basics.titles import genre_mentions, get_rated_titles
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder

DEFAULT_TOP_K = 10


def best_rated_first() -> list[Column]:
    return [F.desc("averagerating"), F.asc("tconst")]


def most_credited_first() -> list[Column]:
    return [F.desc("n_credits"), F.asc("nconst")]


def count_genres(titles: DataFrame) -> DataFrame:
    """Return ``n_titles`` per decade and genre. A title counts once per entry in its genre list."""
    return (
        genre_mentions(titles)
        .groupBy("decade", "genre")
        .agg(F.count("*").alias("n_titles"))
    )


def leading_genres(genre_counts: DataFrame) -> DataFrame:
    """Return the row with the highest title count in each decade."""
    return first_per_group(
        genre_counts, "decade", [F.desc("n_titles"), F.asc_nulls_last("genre")]
    )


def best_titles(rated_titles: DataFrame) -> DataFrame:
    """Return the highest-rated title per year, regardless of title type or vote count."""
    top_titles = first_per_group(rated_titles, "startyear", best_rated_first())
    return top_titles.select("startyear", "tconst", "primarytitle", "averagerating")


def top_actors_by_credits(
    credit_counts: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` people with the most credits, in rank order."""
    return top_k(credit_counts, most_credited_first(), k).select(
        "pos", "nconst", "n_credits"
    )


@query
def genre_counts_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by decade and genre."""
    return count_genres(DataFolder(spark, data_dir).titles)


@query
def top_genre_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent genre per decade, sorted by decade descending."""
    genre_counts = count_genres(DataFolder(spark, data_dir).titles)
    return leading_genres(genre_counts).orderBy(F.desc("decade"))


@query
def best_title_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated title per release year, sorted by year descending."""
    data = DataFolder(spark, data_dir)
    return best_titles(get_rated_titles(data.titles, data.ratings)).orderBy(
        F.desc("startyear")
    )


@query
def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten people with the most acting credits."""
    return top_actors_by_credits(
        count_credits(get_acting_credits(DataFolder(spark, data_dir).credits))
    )


@query
def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actors with their credit counts, sorted by count descending."""
    credit_counts = count_credits(
        get_acting_credits(DataFolder(spark, data_dir).credits)
    )
    return credit_counts.orderBy(most_credited_first())


@query
def actor_credit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all actors by credit count, assigning each a unique row number."""
    credit_counts = count_credits(
        get_acting_credits(DataFolder(spark, data_dir).credits)
    )
    return with_global_row_number(credit_counts, most_credited_first()).orderBy("pos")
