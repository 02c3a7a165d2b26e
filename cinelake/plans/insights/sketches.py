"""Approximate aggregations using fixed-size sketches, where exact results need per-actor state."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.lists import distinct_values
from cinelake.functions.years import decade
from cinelake.operators.joins import lookup
from cinelake.plans.basics.credits import get_acting_credits, with_release_year
from cinelake.plans.basics.titles import filter_titles_with_year, where_present
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.warehouse import Warehouse

SKETCH_TABLE = "actor_sketches"
# 2^14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14
# The rank error of an approximate quantile is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 2_500
VOTE_QUANTILES = {"p50_votes": 0.5, "p90_votes": 0.9, "p99_votes": 0.99}


def build_actor_sketches(acting_credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of actor ids (``actors``) per decade and genre."""
    genres = distinct_values("genres").alias("genres")
    title_dimensions = filter_titles_with_year(titles).select(
        "tconst", decade(), genres
    )
    return (
        lookup(acting_credits, title_dimensions, "tconst")
        .select(
            "decade",
            F.explode("genres").alias("genre"),
            F.xxhash64("nconst").alias("person"),
        )
        .groupBy("decade", "genre")
        .agg(F.hll_sketch_agg("person", REGISTER_BITS).alias("actors"))
    )


def estimate_distinct_actors(sketches: DataFrame) -> DataFrame:
    """Estimate ``n_actors`` per decade and genre, per decade, per genre and overall."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("actors"))
    return sketches.cube("decade", "genre").agg(estimate.alias("n_actors"))


def estimate_vote_quantiles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate the median and upper vote quantiles per type and decade, without interpolation."""
    quantiles = F.percentile_approx(
        "numvotes", list(VOTE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        titles.join(where_present(ratings, "numvotes"), "tconst")
        .groupBy("titletype", decade())
        .agg(
            F.count("*").alias("n_titles"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(VOTE_QUANTILES)
            ],
        )
    )


def estimate_frequent_actors(
    acting_credits: DataFrame,
    titles: DataFrame,
    support: float = 0.002,
    min_support: float = 0.001,
) -> DataFrame:
    """Find actors with a large share of their decade's credits using a frequent-items sketch.

    Actors with a share of at least ``support`` are always reported, and those below ``min_support``
    never are. The sketch is sized so that its error is less than half the gap between the two
    thresholds, and estimates are filtered at the midpoint.
    """
    tolerance = (support - min_support) / 2
    max_items = math.ceil(1 / min_support)
    # The sketch's error is at most 3.5 * credits / its number of counters.
    n_counters = max(max_items, math.ceil(3.5 / tolerance))
    heavy_hitters = F.call_function(
        "approx_top_k", "nconst", F.lit(max_items), F.lit(n_counters)
    )
    return (
        with_release_year(acting_credits, titles)
        .groupBy(decade())
        .agg(heavy_hitters.alias("heavy"), F.count("*").alias("decade_credits"))
        .select(
            "decade", F.inline("heavy").alias("nconst", "est_credits"), "decade_credits"
        )
        .where(
            F.col("est_credits") >= (min_support + tolerance) * F.col("decade_credits")
        )
    )


@query
def approx_actors_per_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct actors per genre and decade, with totals."""
    data = DataFolder(spark, data_dir)
    sketches = build_actor_sketches(get_acting_credits(data.credits), data.titles)
    return estimate_distinct_actors(
        Warehouse.scratch(spark).replace(SKETCH_TABLE, sketches)
    )


@query
def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote count quantiles by title type and decade, for choosing vote thresholds."""
    data = DataFolder(spark, data_dir)
    return estimate_vote_quantiles(data.titles, data.ratings)


@query
def approx_frequent_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently credited actors per decade without exact per-actor counts."""
    data = DataFolder(spark, data_dir)
    return estimate_frequent_actors(get_acting_credits(data.credits), data.titles)
