"""Casting analytics: cast sheets, age at release and recurring roles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.lists import parse_json_string_array, empty_if_null
from cinelake.functions.years import decade, years_between
from cinelake.operators.joins import lookup
from cinelake.operators.keys import repartition_and_group
from cinelake.operators.quantiles import describe_groups
from cinelake.plans.basics.credits import (
    ACTING_CATEGORIES,
    DIRECTING_CATEGORIES,
    is_credited_as,
    with_release_year,
)
from cinelake.plans.basics.titles import (
    filter_titles_with_year,
    get_non_null_ratings,
    where_present,
)
from cinelake.registry import query
from cinelake.sources.catalogue import Catalogue, DataFolder

# The categories in which people play someone other than themselves.
ROLE_CATEGORIES = ("actor", "actress")
_CATEGORIES_BY_LIST_COLUMN = {
    "cast_names": ACTING_CATEGORIES,
    "director_names": DIRECTING_CATEGORIES,
}
# Greater than any 32-bit billing position, so null positions sort last.
_NULL_ORDERING_SENTINEL = 2**31


def build_cast_sheets(catalogue: Catalogue) -> DataFrame:
    """Return every title with its rating, cast and directors in billing order, and credit count.

    Credits are aggregated to one row per title and person before being collected into arrays.
    Missing names fall back to the person's id.
    """
    billing_order = F.coalesce("ordering", F.lit(_NULL_ORDERING_SENTINEL))
    cast_and_directors = catalogue.credits.where(
        is_credited_as(ACTING_CATEGORIES + DIRECTING_CATEGORIES)
    )
    positions = cast_and_directors.groupBy("tconst", "nconst").agg(
        *[
            F.min(F.when(is_credited_as(categories), billing_order)).alias(name)
            for name, categories in _CATEGORIES_BY_LIST_COLUMN.items()
        ]
    )

    def collect_sorted_names(position_col: str) -> Column:
        entry = F.struct(
            position_col, "nconst", F.coalesce("primaryname", "nconst").alias("name")
        )
        entries = F.collect_list(F.when(F.col(position_col).isNotNull(), entry))
        return F.sort_array(entries)["name"].alias(position_col)

    with_names = lookup(
        positions, catalogue.people.select("nconst", "primaryname"), "nconst", "left"
    )
    name_lists = repartition_and_group(with_names, "tconst").agg(
        *map(collect_sorted_names, _CATEGORIES_BY_LIST_COLUMN)
    )
    credit_counts = catalogue.credits.groupBy("tconst").agg(
        F.count("*").alias("n_credits")
    )
    return (
        catalogue.titles.join(get_non_null_ratings(catalogue.ratings), "tconst", "left")
        .join(credit_counts, "tconst", "left")
        .join(name_lists, "tconst", "left")
        .select(
            "tconst",
            "primarytitle",
            "startyear",
            "averagerating",
            *[empty_if_null(name).alias(name) for name in _CATEGORIES_BY_LIST_COLUMN],
            F.zeroifnull("n_credits").alias("n_credits"),
        )
    )


def summarise_ages_on_release(catalogue: Catalogue) -> DataFrame:
    """Return mean age and exact quartiles by decade and acting category, excluding negative ages."""
    acting_credits = catalogue.credits.where(is_credited_as(ACTING_CATEGORIES))
    birth_years = where_present(catalogue.people, "birthyear").select(
        "nconst", "birthyear"
    )
    ages = (
        lookup(
            with_release_year(acting_credits, catalogue.titles), birth_years, "nconst"
        )
        .select(
            decade(), "category", years_between("birthyear", "startyear").alias("age")
        )
        .where(F.col("age") >= 0)
    )
    quartiles = {"p25_age": 0.25, "median_age": 0.5, "p75_age": 0.75}
    age_stats = describe_groups(ages, ["decade", "category"], "age", quartiles)
    return age_stats.withColumnsRenamed({"count": "n_credits", "mean": "mean_age"})


def find_recurring_roles(
    credits: DataFrame, titles: DataFrame, min_titles: int = 2
) -> DataFrame:
    """Find characters a person plays in at least ``min_titles`` titles, with first and last year.

    Names are trimmed and lowercased before comparison. Malformed ``characters`` JSON is skipped.
    """
    roles = (
        credits.where(is_credited_as(ROLE_CATEGORIES))
        .select(
            "tconst",
            "nconst",
            F.explode(parse_json_string_array("characters")).alias("role"),
        )
        .select("tconst", "nconst", F.lower(F.trim("role")).alias("character_name"))
        .where(F.col("character_name") != "")
        .distinct()
    )
    return (
        lookup(
            roles,
            filter_titles_with_year(titles).select("tconst", "startyear"),
            "tconst",
            "left",
        )
        .groupBy("nconst", "character_name")
        .agg(
            F.count("*").alias("n_titles"),
            F.min("startyear").alias("first_year"),
            F.max("startyear").alias("last_year"),
        )
        .where(F.col("n_titles") >= min_titles)
    )


@query
def title_cast_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's rating and its cast and director names in billing order."""
    return build_cast_sheets(DataFolder(spark, data_dir))


@query
def cast_age_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise age at release by decade for actors, actresses and people playing themselves."""
    return summarise_ages_on_release(DataFolder(spark, data_dir))


@query
def recurring_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the characters that an actor has played in multiple titles."""
    data = DataFolder(spark, data_dir)
    return find_recurring_roles(data.credits, data.titles)
