"""Actor career analytics.

Credits are always aggregated to one row per person and year, or per person and genre, before window
functions run. This bounds each person's window partition by the number of years or genres.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.lists import distinct_values, empty_if_null
from cinelake.functions.ratings import (
    mean_rating_from_tenths,
    mean_rating_from_totals,
    rating_totals,
)
from cinelake.functions.years import years_between
from cinelake.operators.joins import lookup, lookup_summary
from cinelake.operators.quantiles import build_histogram
from cinelake.plans.basics.credits import (
    get_acting_credits,
    get_cast_members,
    with_release_year,
)
from cinelake.plans.basics.titles import filter_titles_with_year, get_non_null_ratings
from cinelake.plans.reports.profiles import get_cohort_members, collect_hits
from cinelake.registry import query
from cinelake.sources.catalogue import Catalogue, DataFolder
from cinelake.sources.scratch import materialise


def count_active_actors(acting_credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Count ongoing careers, working actors, debuts and exits per release year.

    Ongoing careers are cumulative debuts minus exits in earlier years, which avoids exploding each
    career into one row per calendar year.
    """
    by_actor = with_release_year(acting_credits, titles).groupBy("nconst")
    actor_years = by_actor.agg(F.collect_set("startyear").alias("years")).select(
        F.explode("years").alias("startyear"),
        F.array_min("years").alias("debut"),
        F.array_max("years").alias("exit"),
    )
    counts = actor_years.groupBy("startyear").agg(
        F.count("*").alias("n_working"),
        F.count_if(F.col("startyear") == F.col("debut")).alias("n_debuts"),
        F.count_if(F.col("startyear") == F.col("exit")).alias("n_exits"),
    )
    years = filter_titles_with_year(titles).select("startyear").distinct()
    # The unpartitioned window is safe because it has only one row per calendar year.
    n_continuing = F.sum(F.col("n_debuts") - F.col("n_exits")).over(
        Window.orderBy("startyear")
    )
    n_in_career = (n_continuing + F.col("n_exits")).alias("n_in_career")
    return (
        years.join(counts, "startyear", "left")
        .fillna(0)
        .select("startyear", n_in_career, "n_working", "n_debuts", "n_exits")
    )


def build_career_timelines(
    acting_credits: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return yearly and cumulative credit counts and mean ratings per actor and working year."""
    releases = filter_titles_with_year(titles).select("tconst", "startyear")
    yearly = (
        lookup(
            acting_credits,
            releases.join(get_non_null_ratings(ratings), "tconst", "left"),
            "tconst",
        )
        .groupBy("nconst", "startyear")
        .agg(F.count("*").alias("n_credits"), *rating_totals())
    )
    window = Window.partitionBy("nconst").orderBy("startyear")
    running_mean = mean_rating_from_tenths(
        F.sum("total_tenths").over(window), F.sum("n_rated").over(window)
    )
    return yearly.select(
        "nconst",
        "startyear",
        "n_credits",
        mean_rating_from_totals(),
        F.sum("n_credits").over(window).alias("credits_so_far"),
        running_mean.alias("mean_so_far"),
        years_between(F.lag("startyear").over(window), "startyear").alias(
            "years_since_last"
        ),
    )


def find_career_spells(casts: DataFrame, titles: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent year ranges of each actor's titles (gaps and islands)."""
    title_intervals = filter_titles_with_year(titles).select(
        "tconst", "startyear", F.greatest("startyear", "endyear").alias("endyear")
    )
    yearly = (
        lookup(casts, title_intervals, "tconst")
        .groupBy("nconst", "startyear")
        .agg(F.max("endyear").alias("endyear"), F.count("*").alias("n_titles"))
    )
    window = Window.partitionBy("nconst").orderBy("startyear")
    prev_max_end = F.max("endyear").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.col("idle_years")
    return (
        yearly.withColumn("idle_years", years_between(prev_max_end, "startyear") - 1)
        .withColumn("spell", F.count_if(gap.isNull() | (gap > 0)).over(window))
        .groupBy("nconst", "spell")
        .agg(
            F.min("startyear").alias("from_year"),
            F.max("endyear").alias("to_year"),
            F.sum("n_titles").alias("n_titles"),
            F.max(F.when(gap > 0, gap)).alias("idle_years"),
        )
    )


def compute_genre_mix(casts: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each actor's genre count, main genre and its share, and genre entropy in bits."""
    counts = (
        lookup(
            casts,
            titles.select("tconst", distinct_values("genres").alias("genres")),
            "tconst",
        )
        .select("nconst", F.explode("genres").alias("genre"))
        .groupBy("nconst", "genre")
        .agg(F.count("*").alias("n_titles"))
    )
    share = F.col("n_titles") / F.sum("n_titles").over(Window.partitionBy("nconst"))
    return (
        counts.withColumn("share", share)
        .groupBy("nconst")
        .agg(
            F.count("*").alias("n_genres"),
            F.min(F.struct(-F.col("n_titles"), "genre"))["genre"].alias("main_genre"),
            F.max("share").alias("main_share"),
            F.sum(-F.col("share") * F.log2("share")).alias("entropy"),
        )
    )


def rank_within_cohorts(members: DataFrame) -> DataFrame:
    """Rank ``get_cohort_members`` rows by credit count within each cohort; ties share a rank.

    Ranks are computed from a histogram of credit counts to avoid sorting whole cohorts.
    """
    members = materialise(members.select("nconst", "cohort", "n_credits"))
    max_credits = F.max("n_credits").over(Window.partitionBy("cohort"))
    ranks = build_histogram(members, "cohort", "n_credits").select(
        "cohort",
        "n_credits",
        F.col("n_total").alias("cohort_size"),
        (F.col("n_total") - F.col("n_below") - F.col("n") + 1).alias("cohort_rank"),
        (F.col("n_below") / F.col("n_total")).alias("share_below"),
        (max_credits - F.col("n_credits")).alias("behind_leader"),
    )
    return lookup_summary(members, ranks, ["cohort", "n_credits"])


def compare_known_for_titles(catalogue: Catalogue) -> DataFrame:
    """Count each actor's known-for titles, those they acted in, and those in their top ten hits.

    ``overlooked`` is their top-ranked hit that is not a known-for title.
    """
    acting_credits = get_acting_credits(catalogue.credits)
    people = catalogue.people.select(
        "nconst", distinct_values("knownfortitles").alias("known")
    )
    known_for_tconst = F.when(
        F.array_contains("known", F.col("tconst")), F.col("tconst")
    )
    # The collected set is bounded by the person's short known-for list, regardless of credit count.
    known_for_credits = (
        lookup(acting_credits, people, "nconst")
        .groupBy("nconst")
        .agg(
            F.first("known").alias("known"),
            F.collect_set(known_for_tconst).alias("acted"),
        )
    )
    hits = empty_if_null("hits.tconst")
    return known_for_credits.join(
        collect_hits(acting_credits, catalogue.ratings), "nconst", "left"
    ).select(
        "nconst",
        F.size("known").cast("bigint").alias("n_known"),
        F.size("acted").cast("bigint").alias("n_acted"),
        F.size(F.array_intersect("known", hits)).cast("bigint").alias("n_hits"),
        F.get(F.array_except(hits, "known"), 0).alias("overlooked"),
    )


@query
def active_actors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ongoing careers, working actors, debuts and exits per year."""
    data = DataFolder(spark, data_dir)
    return count_active_actors(get_acting_credits(data.credits), data.titles)


@query
def actor_career_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's yearly timeline, with running credit count and running mean rating."""
    data = DataFolder(spark, data_dir)
    return build_career_timelines(
        get_acting_credits(data.credits), data.titles, data.ratings
    )


@query
def actor_career_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's continuous periods of work and the gaps between them."""
    data = DataFolder(spark, data_dir)
    return find_career_spells(get_cast_members(data.credits), data.titles)


@query
def actor_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's main genre and genre diversity."""
    data = DataFolder(spark, data_dir)
    return compute_genre_mix(get_cast_members(data.credits), data.titles)


@query
def actor_cohort_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank actors by credit count within their birth-decade cohort."""
    data = DataFolder(spark, data_dir)
    return rank_within_cohorts(
        get_cohort_members(data.people, get_acting_credits(data.credits))
    )


@query
def known_for_versus_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each actor's known-for titles with their acting credits and top ten titles."""
    return compare_known_for_titles(DataFolder(spark, data_dir))
