"""Recurring collaborations: top co-stars, director-actor partnerships and actor trios.

These results are far smaller than the set of all pairs, so the largest casts are excluded from the
self-join. Their co-occurrences are looked up afterwards (see ``Crowds.add_reunions``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.ratings import (
    mean_rating_from_tenths,
    mean_rating_from_totals,
    mean_rating,
    rating_totals,
)
from cinelake.operators.crowds import HOT_KEY_THRESHOLD, Crowds
from cinelake.operators.joins import lookup
from cinelake.operators.pairs import mirror_pairs, pairs_within_groups, tiled_join
from cinelake.operators.ranking import top_k_per_group
from cinelake.plans.basics.credits import (
    DIRECTING_CATEGORIES,
    get_acting_credits,
    get_cast_members,
)
from cinelake.plans.basics.titles import get_non_null_ratings
from cinelake.plans.reports.profiles import aggregate_rating_totals
from cinelake.plans.reports.rankings import DEFAULT_TOP_K
from cinelake.registry import query
from cinelake.sources.catalogue import Catalogue, DataFolder
from cinelake.sources.scratch import materialise

MIN_JOINT_TITLES = 3


def find_top_costars(
    catalogue: Catalogue, k: int = DEFAULT_TOP_K, large_cast: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return each actor's top ``k`` co-stars by shared titles, with those titles' mean rating."""
    acting_credits = get_acting_credits(catalogue.credits)
    hot_keys = Crowds.find(acting_credits, "tconst", large_cast)
    hottest_key = hot_keys.largest(1, acting_credits)
    pairs = pairs_within_groups(hottest_key.outside(acting_credits), "nconst", hot_keys)
    cooccurrences = hottest_key.add_reunions(
        pairs, {"a": acting_credits, "b": acting_credits}
    )
    if hottest_key:
        cooccurrences = cooccurrences.unionByName(
            _pair_with_smallest_ids(hottest_key.inside(acting_credits), k + 1)
        ).distinct()
    pair_stats = (
        lookup(cooccurrences, get_non_null_ratings(catalogue.ratings), "tconst", "left")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_titles"), mean_rating())
    )
    costars = mirror_pairs(pair_stats, "nconst", "costar")
    top_costars = top_k_per_group(costars, "nconst", [F.desc("n_titles"), "costar"], k)
    names = catalogue.people.select("nconst", "primaryname").toDF(
        "costar", "costar_name"
    )
    return lookup(top_costars, names, "costar", "left").select(
        "nconst", "pos", "costar", "costar_name", "n_titles", "mean_rating"
    )


def _pair_with_smallest_ids(acting_credits: DataFrame, n: int) -> DataFrame:
    """Return the pairs in each cast that include one of its ``n`` smallest ids.

    Ties between co-stars who share only this title are broken by id, so larger ids cannot qualify.
    """
    cast = acting_credits.distinct()
    smallest_ids = top_k_per_group(cast, "tconst", ["nconst"], n).withColumnRenamed(
        "nconst", "first"
    )
    pairs = lookup(cast, smallest_ids, "tconst").where(
        F.col("nconst") != F.col("first")
    )
    return pairs.select(
        "tconst",
        F.least("nconst", "first").alias("a"),
        F.greatest("nconst", "first").alias("b"),
    )


def find_recurring_partnerships(
    credits: DataFrame,
    ratings: DataFrame,
    min_titles: int = MIN_JOINT_TITLES,
    large_cast: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Find director-actor pairs that share at least ``min_titles`` titles.

    Includes the actor's mean rating with and without the director. The latter is derived by
    subtracting the pair's rating totals from the actor's exact career totals.
    """
    actors = materialise(get_cast_members(credits))
    directors = materialise(get_cast_members(credits, DIRECTING_CATEGORIES))
    hottest_keys = Crowds.find(directors, "tconst", large_cast).largest(
        min_titles - 1, directors
    )
    pairs = tiled_join(
        hottest_keys.outside(directors).withColumnRenamed("nconst", "director"),
        hottest_keys.outside(actors).withColumnRenamed("nconst", "actor"),
        "tconst",
        large_cast,
    ).where(F.col("director") != F.col("actor"))
    cooccurrences = hottest_keys.add_reunions(
        pairs, {"director": directors, "actor": actors}
    )
    pair_totals = (
        lookup(cooccurrences, get_non_null_ratings(ratings), "tconst", "left")
        .groupBy("director", "actor")
        .agg(F.count("*").alias("n_titles"), *rating_totals())
        .where(F.col("n_titles") >= min_titles)
    )
    career_totals = aggregate_rating_totals(actors, ratings).toDF(
        "actor", "all_rated", "all_tenths"
    )
    mean_without_director = mean_rating_from_tenths(
        F.col("all_tenths") - F.zeroifnull("total_tenths"),
        F.col("all_rated") - F.col("n_rated"),
    )
    return lookup(pair_totals, career_totals, "actor", "left").select(
        "director",
        "actor",
        "n_titles",
        mean_rating_from_totals().alias("mean_together"),
        mean_without_director.alias("mean_apart"),
    )


def find_frequent_trios(
    acting_credits: DataFrame,
    min_titles: int = MIN_JOINT_TITLES,
    large_cast: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Find all groups of three actors who share at least ``min_titles`` titles.

    Uses the Apriori algorithm: candidate trios are generated within each title by combining two
    frequent pairs that have the same first member.
    """
    hot_keys = Crowds.find(acting_credits, "tconst", large_cast)
    hottest_keys = hot_keys.largest(min_titles - 1, acting_credits)
    pairs = pairs_within_groups(
        hottest_keys.outside(acting_credits), "nconst", hot_keys
    )
    frequent_pairs = (
        hottest_keys.add_reunions(pairs, {"a": acting_credits, "b": acting_credits})
        .groupBy("a", "b")
        .count()
        .where(F.col("count") >= min_titles)
    )
    partners = lookup(pairs, frequent_pairs, ["a", "b"], "left_semi").toDF(
        "tconst", "first", "partner"
    )
    trios = pairs_within_groups(partners, "partner", hot_keys)
    return (
        hottest_keys.add_reunions(
            trios, {"first": acting_credits, "a": acting_credits, "b": acting_credits}
        )
        .groupBy("first", "a", "b")
        .count()
        .where(F.col("count") >= min_titles)
        .toDF("nconst_a", "nconst_b", "nconst_c", "n_titles")
    )


@query
def actor_closest_costars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each actor's ten most frequent co-stars by name, with the shared titles' mean rating."""
    return find_top_costars(DataFolder(spark, data_dir))


@query
def director_actor_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ratings of recurring director-actor pairs with the actor's other titles."""
    data = DataFolder(spark, data_dir)
    return find_recurring_partnerships(data.credits, data.ratings)


@query
def recurring_trios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of three actors who appear together in at least three titles."""
    return find_frequent_trios(get_acting_credits(DataFolder(spark, data_dir).credits))
