"""Actor tables updated incrementally from a stream of credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.ratings import mean_rating_from_totals, merged_rating_totals
from cinelake.operators.joins import MAX_BROADCAST_ROWS
from cinelake.operators.pairs import tiled_join
from cinelake.plans.basics.credits import (
    ROLE_COLUMNS,
    get_acting_credits,
    with_title_facts,
)
from cinelake.plans.basics.titles import title_facts
from cinelake.plans.reports.profiles import aggregate_career_totals
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import (
    MaterialisedResult,
    materialise,
    save,
    create_scratch_folder,
)
from cinelake.streaming.job import MergingJob
from cinelake.streaming.replay import replay


class ActorTotals(MergingJob):
    """Track each actor's credit count, active years and mean rating over static titles and ratings.

    Each micro-batch is aggregated and merged into its actors' stored totals. Titles are joined per
    micro-batch because a stream-static join cannot handle skew from titles with many credits.
    """

    def __init__(
        self, spark: SparkSession, home: str, titles: DataFrame, ratings: DataFrame
    ):
        super().__init__(spark, home)
        self.facts = self.fixed_table(
            "title_facts", title_facts(titles, ratings), "tconst"
        )
        self.totals = self.table(
            "totals",
            "nconst string, n_credits bigint, first_year int, last_year int, "
            "n_rated bigint, total_tenths bigint",
            "nconst",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_acting_credits(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        facts = self.facts.read(only=batch.select("tconst").distinct())
        batch_totals = aggregate_career_totals(with_title_facts(batch, facts))
        previous_totals = self.totals.read(
            version - 1, only=batch.select("nconst").distinct()
        )
        by_actor = previous_totals.unionByName(batch_totals).groupBy("nconst")
        totals = by_actor.agg(
            F.sum("n_credits").alias("n_credits"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            *merged_rating_totals(),
        )
        self.totals.merge(totals, version)

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .select("*", mean_rating_from_totals())
            .drop("n_rated", "total_tenths")
        )


class CostarLinks(MergingJob):
    """Maintain the co-star graph when credits for the same title may arrive years apart.

    No watermark can bound that lateness, so casts are stored in a table rather than in stream-stream
    join state. Each micro-batch joins only its new cast members to the casts of their titles.
    """

    _PAIR = ["nconst_a", "nconst_b"]

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.casts = self.table(
            "casts", "tconst string, nconst string", ["tconst", "nconst"]
        )
        self.links = self.table(
            "links",
            "nconst_a string, nconst_b string, n_titles bigint",
            self._PAIR,
            one_row_per_key=True,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_acting_credits(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        previous_casts = self.casts.read(
            version - 1, only=batch.select("tconst").distinct()
        )
        casts = materialise(
            previous_casts.withColumn("is_new", F.lit(False))
            .unionByName(batch.withColumn("is_new", F.lit(True)))
            .groupBy("tconst", "nconst")
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        new_cast_members = casts.where("is_new").drop("is_new")
        increments = save(
            tiled_join(
                new_cast_members, casts.withColumnRenamed("nconst", "costar"), "tconst"
            )
            .where(~F.col("is_new") | (F.col("nconst") < F.col("costar")))
            .groupBy(
                F.least("nconst", "costar").alias("nconst_a"),
                F.greatest("nconst", "costar").alias("nconst_b"),
            )
            .agg(F.count("*").alias("n_gained")),
            low=F.min("nconst_a"),
            high=F.max("nconst_a"),
        )
        links = increments.rows.join(
            self._links_around(increments, version - 1), self._PAIR, "left"
        )
        n_titles = F.zeroifnull("n_titles") + F.col("n_gained")
        self.links.merge(links.withColumn("n_titles", n_titles), version)
        self.casts.append(new_cast_members, version)

    def result(self) -> DataFrame:
        return self.links.read()

    def _links_around(self, increments: MaterialisedResult, version: int) -> DataFrame:
        """Read the stored links for the pairs in ``increments``, or a superset of them.

        If the pairs fit in a broadcast, a semi join filters the scan. Otherwise that would need a
        shuffle join on top of the one that updates the counts, so only a range filter is applied.
        """
        if increments.count <= MAX_BROADCAST_ROWS:
            return self.links.read(version, only=increments.rows.select(self._PAIR))
        range_filter = F.col("nconst_a").between(
            increments.metrics["low"], increments.metrics["high"]
        )
        return self.links.read(version).where(range_filter)


@query
def stream_actor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each actor's credit count, active years and mean rating as credits arrive."""
    data = DataFolder(spark, data_dir)
    job = ActorTotals(
        spark, create_scratch_folder(spark, "job").path, data.titles, data.ratings
    )
    return replay(data.credits.select(*ROLE_COLUMNS), job)


@query
def stream_costar_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the co-star graph as a title's credits arrive across micro-batches."""
    job = CostarLinks(spark, create_scratch_folder(spark, "job").path)
    return replay(DataFolder(spark, data_dir).credits.select(*ROLE_COLUMNS), job)
