"""Actor profiles and the aggregations they are built from.

Counts, years and means use partial aggregation, and ranked lists are limited to the top k before
they are collected, so even a heavily skewed actor key produces only a few rows per task.
"""

from dataclasses import dataclass
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.concurrency import map_concurrently
from cinelake.functions.lists import collect_in_order
from cinelake.functions.ratings import mean_rating_from_totals, rating_totals
from cinelake.functions.years import AS_OF_YEAR, UNKNOWN_COHORT
from cinelake.operators.joins import broadcast_if_small, lookup, lookup_summary
from cinelake.operators.ranking import top_k_per_group
from cinelake.plans.basics.credits import (
    ACTING_CATEGORIES,
    get_acting_credits,
    count_credits,
    with_rating,
    with_running_years,
    with_title_facts,
)
from cinelake.plans.basics.people import describe_people
from cinelake.plans.basics.titles import title_facts
from cinelake.plans.reports.costars import count_pairings, list_costars
from cinelake.plans.reports.rankings import (
    DEFAULT_TOP_K,
    best_rated_first,
    most_credited_first,
)
from cinelake.registry import query
from cinelake.sources.catalogue import Catalogue, DataFolder
from cinelake.sources.scratch import MaterialisedResult, materialise, save

SUMMARY_COLUMNS = (
    "primaryname",
    "age",
    "n_credits",
    "first_year",
    "last_year",
    "mean_rating",
)
PROFILE_COLUMNS = (*SUMMARY_COLUMNS, "hits", "generation", "costars")
# Also store the cohort and exact rating totals, which are needed to format and refresh profiles.
STORED_COLUMNS = ("nconst", *PROFILE_COLUMNS, "cohort", "n_rated", "total_tenths")


@dataclass(frozen=True)
class ReportRules:
    """Configuration for the ranking and profile reports."""

    as_of_year: int = AS_OF_YEAR
    list_length: int = DEFAULT_TOP_K
    acting_categories: tuple[str, ...] = ACTING_CATEGORIES
    unknown_cohort: int = UNKNOWN_COHORT


DEFAULT_RULES = ReportRules()


def active_year_aggregates() -> list[Column]:
    """Return ``first_year`` and ``last_year`` aggregates for credits with start and end years."""
    return [
        F.min("start_year").alias("first_year"),
        F.max("end_year").alias("last_year"),
    ]


def aggregate_career_totals(credit_facts: DataFrame) -> DataFrame:
    """Aggregate credit count, active years and rating totals per actor (batch or streaming)."""
    return credit_facts.groupBy("nconst").agg(
        F.count("*").alias("n_credits"), *active_year_aggregates(), *rating_totals()
    )


def aggregate_rating_totals(acting_credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute ``rating_totals`` over each actor's rated credits."""
    return with_rating(acting_credits, ratings).groupBy("nconst").agg(*rating_totals())


def rank_hits(
    acting_credits: DataFrame, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each actor's ``k`` highest-rated credits, without deduplicating by title."""
    top_titles = top_k_per_group(
        with_rating(acting_credits, ratings), "nconst", best_rated_first(), k
    )
    return top_titles.select("nconst", "pos", "tconst", "averagerating")


def collect_hits(
    acting_credits: DataFrame, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Collect the ``rank_hits`` rows into an ordered ``hits`` array per actor."""
    top_titles = collect_in_order(["pos"], F.struct("tconst", "averagerating")).alias(
        "hits"
    )
    return rank_hits(acting_credits, ratings, k).groupBy("nconst").agg(top_titles)


def get_cohort_members(
    people: DataFrame, acting_credits: DataFrame, unknown_cohort: int = UNKNOWN_COHORT
) -> DataFrame:
    """Return the name, cohort and credit count of each actor in ``people``."""
    person_details = describe_people(people, unknown_cohort=unknown_cohort).drop("age")
    return person_details.join(count_credits(acting_credits), "nconst")


def rank_cohort_leaders(members: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` most-credited actors per cohort from ``get_cohort_members`` output."""
    leaders = top_k_per_group(members, "cohort", most_credited_first(), k)
    return leaders.select("cohort", "pos", "nconst", "primaryname", "n_credits")


def collect_cohort_leaders(members: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Collect the ``rank_cohort_leaders`` rows into an ordered ``generation`` array per cohort."""
    leaders = collect_in_order(["pos"], F.struct("primaryname", "n_credits")).alias(
        "generation"
    )
    return rank_cohort_leaders(members, k).groupBy("cohort").agg(leaders)


def with_cohort_leaders(
    df: DataFrame, members: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Add a ``generation`` array with the top actors of each row's ``cohort``.

    Rows whose cohort has no actors are dropped. The key is skewed (one cohort can hold half of all
    people), so ``df`` is never grouped by it.
    """
    return lookup_summary(df, collect_cohort_leaders(members, k), "cohort")


def summarise_actors(
    catalogue: Catalogue, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``SUMMARY_COLUMNS``, cohort and rating totals for each actor in the people table."""
    acting_credits = get_acting_credits(catalogue.credits, rules.acting_categories)
    facts = title_facts(catalogue.titles, catalogue.ratings, rules.as_of_year)
    career_totals = aggregate_career_totals(with_title_facts(acting_credits, facts))
    people = describe_people(catalogue.people, rules.as_of_year, rules.unknown_cohort)
    return people.join(career_totals, "nconst").select("*", mean_rating_from_totals())


def has_complete_summary() -> Column:
    """Return a predicate matching actor summaries with at least one known and one rated title."""
    return F.col("first_year").isNotNull() & (F.col("n_rated") > 0)


def summarise_careers(
    catalogue: Catalogue, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the profile fields independent of other actors: ``summarise_actors`` plus ``hits``."""
    acting_credits = get_acting_credits(catalogue.credits, rules.acting_categories)
    top_titles = collect_hits(acting_credits, catalogue.ratings, rules.list_length)
    return summarise_actors(catalogue, rules).join(top_titles, "nconst", "left")


def build_profiles(
    catalogue: Catalogue, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``STORED_COLUMNS`` for each actor with a complete summary and at least one co-star.

    Career summaries and co-star pair counts are independent, so they are materialised concurrently.
    Cohort leaders are ranked from the materialised credit counts.
    """
    acting_credits = get_acting_credits(catalogue.credits, rules.acting_categories)

    def materialise_careers_and_leaders() -> tuple[DataFrame, MaterialisedResult]:
        careers = materialise(summarise_careers(catalogue, rules))
        return careers, save(collect_cohort_leaders(careers, rules.list_length))

    def materialise_pair_counts() -> DataFrame:
        return materialise(count_pairings(acting_credits).drop("n_titles"))

    jobs = materialise_careers_and_leaders, materialise_pair_counts
    (careers, cohort_leaders), pair_counts = map_concurrently(
        acting_credits.sparkSession, call, jobs
    )
    profiles = careers.where(has_complete_summary()).join(
        list_costars(pair_counts), "nconst"
    )
    return lookup(profiles, broadcast_if_small(cohort_leaders), "cohort").select(
        *STORED_COLUMNS
    )


@query
def actor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's summary, top ten titles, cohort leaders and co-stars."""
    return build_profiles(DataFolder(spark, data_dir)).select(
        "nconst", *PROFILE_COLUMNS
    )


@query
def actor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's name, age, credit count, active years and mean rating."""
    summaries = summarise_actors(DataFolder(spark, data_dir))
    return summaries.where(has_complete_summary()).select("nconst", *SUMMARY_COLUMNS)


@query
def actor_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's first and last active year. Titles with no end year count as ongoing."""
    data = DataFolder(spark, data_dir)
    credits = with_running_years(get_acting_credits(data.credits), data.titles)
    return credits.groupBy("nconst").agg(*active_year_aggregates())


@query
def actor_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each actor's credits, not weighted by votes."""
    data = DataFolder(spark, data_dir)
    totals = aggregate_rating_totals(get_acting_credits(data.credits), data.ratings)
    return totals.select("nconst", "n_rated", mean_rating_from_totals())


@query
def actor_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's ten highest-rated credits."""
    data = DataFolder(spark, data_dir)
    return rank_hits(get_acting_credits(data.credits), data.ratings)


@query
def join_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor in the people table with their birth cohort and credit count."""
    data = DataFolder(spark, data_dir)
    return get_cohort_members(data.people, get_acting_credits(data.credits))


@query
def cohort_top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-credited actors per birth decade."""
    data = DataFolder(spark, data_dir)
    return rank_cohort_leaders(
        get_cohort_members(data.people, get_acting_credits(data.credits))
    )
