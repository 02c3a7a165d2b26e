"""Rankings, totals and trends by genre.

A title's genres are the distinct non-null elements of its ``genres`` array. Titles are
pre-aggregated by that array, so downstream steps process genre combinations rather than titles.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.lists import distinct_values
from cinelake.functions.ratings import (
    mean_rating_from_totals,
    merged_rating_totals,
    rating_totals,
    to_tenths,
)
from cinelake.functions.years import decade
from cinelake.operators.ranking import top_k_per_group
from cinelake.plans.basics.titles import filter_titles_with_year, where_present
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise

CHART_LENGTH = 100
# Weight of the prior (the catalogue's mean rating) in the Bayesian average, in votes.
PRIOR_VOTES = 100
TREND_YEARS = 5


def _distinct_genres() -> Column:
    return distinct_values("genres").alias("genres")


def build_genre_charts(
    titles: DataFrame,
    ratings: DataFrame,
    k: int = CHART_LENGTH,
    prior_votes: int = PRIOR_VOTES,
) -> DataFrame:
    """Return the top ``k`` titles per genre by Bayesian average rating.

    Ratings with few votes are shrunk towards the global mean.
    """
    valid_ratings = where_present(ratings, "averagerating").where(F.col("numvotes") > 0)
    eligible = titles.select("tconst", "primarytitle", "genres").join(
        valid_ratings, "tconst"
    )
    global_totals = eligible.agg(F.struct(*rating_totals())).scalar()
    # Use a single division of whole numbers so that floating-point error cannot break ties.
    votes = F.col("numvotes").cast("double")
    n_rated = F.col("overall.n_rated")
    numerator = votes * to_tenths() * n_rated + F.col("overall.total_tenths") * float(
        prior_votes
    )
    score = numerator / ((votes + prior_votes) * n_rated * 10)
    scored = (
        eligible.withColumn("overall", global_totals)
        .withColumn("score", score)
        .withColumn("genre", F.explode(distinct_values("genres")))
    )
    ranked = top_k_per_group(scored, "genre", [F.desc("score"), "tconst"], k)
    return ranked.select(
        "genre", "pos", "tconst", "primarytitle", "averagerating", "numvotes", "score"
    )


def build_rating_cube(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate titles, ratings and votes by type, decade and genre, with all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for type, 2 for decade and 1 for genre.
    Summing across genres would double-count multi-genre titles, so each title contributes to the
    all-genres total through one extra exploded row.
    """
    combinations = (
        titles.join(ratings, "tconst", "left")
        .groupBy("titletype", decade(), "genres")
        .agg(
            F.count("*").alias("n_titles"),
            *rating_totals(),
            F.sum("numvotes").alias("n_votes"),
        )
    )
    null_genre = F.array(F.lit(None).cast("string"))
    title_genres = F.when(F.size("genres") > 0, F.col("genres")).otherwise(null_genre)
    exploded = (
        combinations.withColumn("genres", _distinct_genres())
        .select(
            "*",
            F.posexplode(F.concat(null_genre, title_genres)).alias("entry", "genre"),
        )
        .withColumn("all_genres", (F.col("entry") == 0).cast("int"))
    )
    genre_keys = ["all_genres", "genre"]
    grouping_sets = [["titletype", "decade"], ["titletype"], ["decade"], []]
    level = F.grouping("titletype") * 4 + F.grouping("decade") * 2 + F.col("all_genres")
    cube = exploded.groupingSets(
        [keys + genre_keys for keys in grouping_sets], *grouping_sets[0], *genre_keys
    ).agg(
        level.alias("level"),
        F.sum("n_titles").alias("n_titles"),
        *merged_rating_totals(),
        F.zeroifnull(F.sum("n_votes")).alias("n_votes"),
    )
    return cube.select(
        "level",
        "titletype",
        "decade",
        "genre",
        "n_titles",
        "n_rated",
        mean_rating_from_totals(),
        "n_votes",
    )


def compute_genre_trends(titles: DataFrame) -> DataFrame:
    """Return each genre's yearly count, share, rolling five-year share and year-over-year change."""
    combinations = materialise(
        filter_titles_with_year(titles)
        .groupBy("startyear", "genres")
        .agg(F.count("*").alias("n_titles"))
        .withColumns(
            {"genres": _distinct_genres(), "year": F.col("startyear").cast("bigint")}
        )
        .where(F.size("genres") > 0)
    )
    totals = (
        combinations.withColumn(
            "years_later", F.explode(F.lit(list(range(TREND_YEARS))))
        )
        .groupBy((F.col("year") + F.col("years_later")).alias("year"))
        .agg(
            F.sum(F.when(F.col("years_later") == 0, F.col("n_titles"))).alias(
                "year_total"
            ),
            F.sum("n_titles").alias("recent_total"),
        )
    )
    window = Window.partitionBy("genre").orderBy("year")
    rolling_count = F.sum("n_titles").over(window.rangeBetween(1 - TREND_YEARS, 0))
    prev_year_count = F.zeroifnull(F.sum("n_titles").over(window.rangeBetween(-1, -1)))
    return (
        combinations.withColumn("genre", F.explode("genres"))
        .groupBy("startyear", "year", "genre")
        .agg(F.sum("n_titles").alias("n_titles"))
        .join(totals, "year")
        .select(
            "startyear",
            "genre",
            "n_titles",
            (F.col("n_titles") / F.col("year_total")).alias("share"),
            (rolling_count / F.col("recent_total")).alias("share_5y"),
            (F.col("n_titles") - prev_year_count).alias("yearly_change"),
        )
    )


def compute_genre_affinities(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the title count, lift and mean rating for each pair of co-occurring genres."""
    combinations = materialise(
        titles.join(ratings, "tconst", "left")
        .groupBy("genres")
        .agg(F.count("*").alias("n_titles"), *rating_totals())
        .withColumn("genres", _distinct_genres())
        .where(F.size("genres") > 0)
    )
    n_total = combinations.agg(F.sum("n_titles")).scalar()
    exploded = combinations.select(
        "*", F.posexplode("genres").alias("index", "genre_a")
    )
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("n_titles").cast("double"))
    remaining_genres = F.slice("genres", F.col("index") + 2, F.size("genres"))
    lift = F.col("n_titles").cast("double") * n_total / (F.col("n_a") * F.col("n_b"))
    return (
        exploded.withColumn("genre_b", F.explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("n_titles").alias("n_titles"), *merged_rating_totals())
        .join(genre_counts.toDF("genre_a", "n_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "n_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "n_titles",
            lift.alias("lift"),
            mean_rating_from_totals(),
        )
    )


@query
def weighted_title_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 titles per genre by Bayesian average, which discounts low vote counts."""
    data = DataFolder(spark, data_dir)
    return build_genre_charts(data.titles, data.ratings)


@query
def catalogue_rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate titles, ratings and votes by type, decade and genre, with subtotals."""
    data = DataFolder(spark, data_dir)
    return build_rating_cube(data.titles, data.ratings)


@query
def genre_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's yearly and rolling five-year share of releases, and its yearly change."""
    return compute_genre_trends(DataFolder(spark, data_dir).titles)


@query
def genre_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence lift and mean rating of each genre pair."""
    data = DataFolder(spark, data_dir)
    return compute_genre_affinities(data.titles, data.ratings)
