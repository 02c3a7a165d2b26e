"""Incrementally updated rankings of actors, genres and titles.

Spark's state store holds the running aggregate for every key and emits the keys updated by each
micro-batch. Only those updates are then compared with the stored top-ranked rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.joins import broadcast_if_small
from cinelake.plans.basics.credits import (
    ROLE_COLUMNS,
    get_acting_credits,
    count_credits,
)
from cinelake.plans.basics.titles import (
    filter_titles_with_name_and_year,
    get_rated_titles,
)
from cinelake.plans.insights.feed import get_latest_readings
from cinelake.plans.reports.rankings import (
    DEFAULT_TOP_K,
    best_titles,
    top_actors_by_credits,
    count_genres,
    leading_genres,
)
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise, save, create_scratch_folder
from cinelake.streaming.job import INITIAL_VERSION, MergingJob
from cinelake.streaming.replay import replay


class TopActors(MergingJob):
    """Maintain the top ``k`` actors by credit count from a stream of credits.

    Counts only increase, so the only candidates are the previous top ``k`` and updated actors.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, home: str, people: DataFrame, k: int = DEFAULT_TOP_K
    ):
        super().__init__(spark, home)
        self.names = self.fixed_table(
            "names", people.select("nconst", "primaryname"), "nconst"
        )
        self.k = k
        self.leaders = self.table(
            "leaders",
            "pos bigint, nconst string, primaryname string, n_credits bigint",
            "nconst",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_credits(get_acting_credits(stream))

    def apply(self, batch: DataFrame, version: int) -> None:
        previous_top = self.leaders.read(version - 1)
        candidates = previous_top.select(batch.columns).unionByName(batch)
        counts = candidates.groupBy("nconst").agg(F.max("n_credits").alias("n_credits"))
        top_actors = materialise(top_actors_by_credits(counts, self.k))
        # Both broadcasts are bounded by 2 * k rows.
        new_ids = F.broadcast(
            top_actors.select("nconst").join(previous_top, "nconst", "left_anti")
        )
        names = self.names.read(only=new_ids).union(
            previous_top.select("nconst", "primaryname")
        )
        self.leaders.replace(
            top_actors.join(F.broadcast(names), "nconst", "left"), version
        )

    def result(self) -> DataFrame:
        return self.leaders.read().orderBy("pos")


class TopGenres(MergingJob):
    """Maintain the most frequent genre per decade from a stream of titles. Counts only increase."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.leaders = self.table(
            "leaders", "decade int, genre string, n_titles bigint", "decade"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_genres(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        candidates = self.leaders.read(version - 1).unionByName(batch)
        self.leaders.replace(leading_genres(candidates), version)

    def result(self) -> DataFrame:
        return self.leaders.read()


class BestTitles(MergingJob):
    """Maintain the highest-rated title per year from a stream of rating updates.

    Ratings can decrease, so every candidate's current rating is stored. A year is fully re-ranked
    from the stored candidates only when its top title's rating drops.
    """

    output_mode = "update"
    _SCHEMA = (
        "startyear int, tconst string, primarytitle string, averagerating decimal(10,1)"
    )

    def __init__(
        self, spark: SparkSession, home: str, titles: DataFrame, ratings: DataFrame
    ):
        super().__init__(spark, home)
        self.titles = self.fixed_table(
            "titles", filter_titles_with_name_and_year(titles), "tconst"
        )
        self.candidates = self.table(
            "candidates", self._SCHEMA, ["startyear", "tconst"]
        )
        self.leaders = self.table("leaders", self._SCHEMA, "startyear")
        self.candidates.replace(get_rated_titles(titles, ratings), INITIAL_VERSION)
        self.leaders.replace(best_titles(self.candidates.read()), INITIAL_VERSION)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_readings(stream, "tconst").select("tconst", "averagerating")

    def apply(self, batch: DataFrame, version: int) -> None:
        updates = materialise(
            get_rated_titles(self.titles.read(only=batch.select("tconst")), batch)
        )
        self.candidates.merge(updates, version)
        previous_top = self.leaders.read(version - 1)
        titles_to_rank = previous_top.join(updates, "tconst", "left_anti").unionByName(
            updates
        )
        years_to_rerank = save(
            previous_top.join(batch.toDF("tconst", "new_rating"), "tconst")
            .where(F.col("new_rating") < F.col("averagerating"))
            .select("startyear")
        )
        if years_to_rerank.count:
            year_candidates = self.candidates.read(
                version, only=broadcast_if_small(years_to_rerank)
            )
            titles_to_rank = titles_to_rank.unionByName(year_candidates)
        self.leaders.replace(best_titles(titles_to_rank), version)

    def result(self) -> DataFrame:
        return self.leaders.read()


@query
def stream_top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top ten actors by credit count as credits arrive."""
    data = DataFolder(spark, data_dir)
    job = TopActors(spark, create_scratch_folder(spark, "job").path, data.people)
    return replay(data.credits.select(*ROLE_COLUMNS), job)


@query
def stream_top_genre_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the most frequent genre per decade as titles arrive."""
    job = TopGenres(spark, create_scratch_folder(spark, "job").path)
    return replay(
        DataFolder(spark, data_dir).titles.select("tconst", "startyear", "genres"), job
    )


@query
def stream_best_title_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the highest-rated title per year as ratings increase or decrease."""
    data = DataFolder(spark, data_dir)
    job = BestTitles(
        spark, create_scratch_folder(spark, "job").path, data.titles, data.ratings
    )
    return replay(data.readings, job, in_order_of="received_at")
