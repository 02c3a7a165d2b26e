"""Rating history and point-in-time queries over the ratings feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.times import utc_week_start
from cinelake.operators.ranking import first_per_group
from cinelake.operators.sequences import MAX_EVENTS_PER_TASK, Timelines
from cinelake.plans.basics.titles import (
    get_non_null_ratings,
    filter_titles_with_name_and_year,
    where_present,
)
from cinelake.plans.reports.rankings import best_rated_first
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.warehouse import Warehouse

HISTORY_TABLE = "rating_history"


def deduplicate_by_event_time(readings: DataFrame) -> DataFrame:
    """Keep the non-null rating with the highest ``update_id`` per title and ``observed_at``."""
    return (
        where_present(readings, "averagerating")
        .groupBy("tconst", "observed_at")
        .agg(
            F.max("update_id").alias("update_id"),
            F.max_by("averagerating", "update_id").alias("averagerating"),
        )
    )


def get_latest_readings(readings: DataFrame, *keys: str) -> DataFrame:
    """Return the latest rated reading per group, ordered by ``observed_at``, then ``update_id``.

    Supports both batch and streaming DataFrames.
    """
    latest = F.max(F.struct("observed_at", "update_id", "averagerating", "numvotes"))
    rated = where_present(readings, "averagerating")
    return rated.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def build_rating_history(
    readings: DataFrame, max_events: int = MAX_EVENTS_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 history: one row per title and rating change, valid until the next."""
    timelines = Timelines.measure(readings, "tconst", "observed_at", max_events)
    changes = (
        timelines.link(deduplicate_by_event_time(readings), ["averagerating"])
        .where(~F.equal_null("averagerating", "previous.averagerating"))
        .select(
            "tconst",
            "observed_at",
            "averagerating",
            (F.col("n_after") + 1).alias("n_left"),
        )
    )
    return timelines.link(changes, ["observed_at", "n_left"]).select(
        "tconst",
        (F.col("n_before") + 1).alias("version"),
        "averagerating",
        F.col("observed_at").alias("valid_from"),
        F.col("next.observed_at").alias("valid_to"),
        (F.col("n_left") - F.zeroifnull("next.n_left")).alias("n_readings"),
    )


def find_weekly_best_titles(
    titles: DataFrame, ratings: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return the top-rated title per release year as of the end of each week in the feed.

    Each rating is valid for an interval of weeks, and only the top title per year and interval can
    rank first in any of them. Exploding only those candidates avoids a row per title and week.
    """
    with_week = readings.withColumn("since", utc_week_start("observed_at"))
    weekly = get_latest_readings(with_week, "tconst", "since").select(
        "tconst", "since", "averagerating"
    )
    # A null start means the rating predates the feed; a null end means it is still current.
    changes = weekly.unionByName(
        get_non_null_ratings(ratings), allowMissingColumns=True
    )
    window = Window.partitionBy("tconst").orderBy(F.asc_nulls_first("since"))
    intervals = changes.withColumn("until", F.lead("since").over(window))
    candidates = first_per_group(
        intervals.join(filter_titles_with_name_and_year(titles), "tconst"),
        ["startyear", "since", "until"],
        best_rated_first(),
    )
    # This array stays small: about 52 dates per year of the feed.
    weeks = with_week.agg(F.collect_set("since")).scalar()
    since, until = F.col("since"), F.col("until")
    valid_weeks = F.filter(
        "weeks",
        lambda week: (since.isNull() | (week >= since))
        & (until.isNull() | (week < until)),
    )
    weekly_candidates = candidates.withColumn("weeks", weeks).select(
        F.explode(valid_weeks).alias("week_start"),
        "startyear",
        "tconst",
        "primarytitle",
        "averagerating",
    )
    return first_per_group(
        weekly_candidates, ["week_start", "startyear"], best_rated_first()
    )


@query
def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as an SCD Type 2 table, with one validity interval per rating version."""
    history = build_rating_history(DataFolder(spark, data_dir).readings)
    return Warehouse.scratch(spark).replace(HISTORY_TABLE, history)


@query
def best_title_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated title per release year as of the end of each week in the feed."""
    data = DataFolder(spark, data_dir)
    return find_weekly_best_titles(data.titles, data.ratings, data.readings)
