"""Acting credits, enriched with title attributes.

The library distinguishes two concepts. An *acting credit* is a row, so a person credited twice on a
title counts twice. A *cast* is deduplicated, so that person counts once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.years import AS_OF_YEAR
from cinelake.operators.joins import lookup
from cinelake.plans.basics.titles import (
    filter_titles_with_year,
    get_non_null_ratings,
    get_running_years,
    title_facts,
)
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder

# The credit categories that count as acting. They are matched exactly.
ACTING_CATEGORIES = ("actor", "actress", "self")
DIRECTING_CATEGORIES = ("director",)
# The only credit columns that ``get_acting_credits`` reads.
ROLE_COLUMNS = ("tconst", "nconst", "category")


def is_credited_as(categories: Sequence[str]) -> Column:
    """Return a predicate for credits with a non-null ``nconst`` in one of ``categories``."""
    return F.col("nconst").isNotNull() & F.col("category").isin(*categories)


def get_acting_credits(
    credits: DataFrame, categories: Sequence[str] = ACTING_CATEGORIES
) -> DataFrame:
    """Return ``tconst`` and ``nconst`` for every acting credit, including duplicates."""
    return credits.where(is_credited_as(categories)).select("tconst", "nconst")


def get_cast_members(
    credits: DataFrame, categories: Sequence[str] = ACTING_CATEGORIES
) -> DataFrame:
    """Return one row per title and cast member."""
    return get_acting_credits(credits, categories).distinct()


def count_credits(acting_credits: DataFrame) -> DataFrame:
    """Count the credits per person as ``n_credits``."""
    return acting_credits.groupBy("nconst").agg(F.count("*").alias("n_credits"))


def with_running_years(
    acting_credits: DataFrame, titles: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Add the title's ``start_year`` and ``end_year``, dropping credits with no matching title."""
    return lookup(
        acting_credits.select("nconst", "tconst"),
        get_running_years(titles, as_of_year),
        "tconst",
    )


def with_release_year(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Add the title's ``startyear``, dropping credits with no release year."""
    return lookup(
        credits, filter_titles_with_year(titles).select("tconst", "startyear"), "tconst"
    )


def with_rating(acting_credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the title's ``averagerating``, dropping credits on unrated titles."""
    return lookup(
        acting_credits.select("nconst", "tconst"),
        get_non_null_ratings(ratings),
        "tconst",
    )


def with_title_facts(acting_credits: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join credits to their ``title_facts``."""
    return lookup(acting_credits.select("nconst", "tconst"), facts, "tconst", "left")


@query
def filter_acting_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits of actors, actresses and people appearing as themselves."""
    return get_acting_credits(DataFolder(spark, data_dir).credits)


@query
def actor_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the acting credits per actor."""
    return count_credits(get_acting_credits(DataFolder(spark, data_dir).credits))


@query
def join_credits_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acting credits on known titles, with each title's start and end years."""
    data = DataFolder(spark, data_dir)
    return with_running_years(get_acting_credits(data.credits), data.titles)


@query
def join_credits_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acting credits on rated titles, with each title's rating."""
    data = DataFolder(spark, data_dir)
    return with_rating(get_acting_credits(data.credits), data.ratings)


@query
def acting_credit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all acting credits with title years and ratings, as the base for career analyses."""
    data = DataFolder(spark, data_dir)
    return with_title_facts(
        get_acting_credits(data.credits), title_facts(data.titles, data.ratings)
    )
