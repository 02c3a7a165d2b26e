"""Incremental refresh of the actors' stored mean ratings from a later edition."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.ratings import mean_rating_from_totals, to_tenths
from cinelake.operators.joins import lookup
from cinelake.plans.basics.credits import get_acting_credits
from cinelake.plans.editions.merge import LATER_EDITION, stored_copy
from cinelake.plans.reports.profiles import aggregate_rating_totals
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.dump_rows import parse_revised_rows
from cinelake.sources.keyed_table import KeyedTable
from cinelake.sources.schemas import RATINGS
from cinelake.sources.scratch import materialise


def merge_revised_ratings(
    actor_totals: KeyedTable,
    ratings: KeyedTable,
    acting_credits: DataFrame,
    updates: DataFrame,
    edition: int,
) -> DataFrame:
    """Upsert revised ratings into ``ratings`` and apply the resulting deltas to ``actor_totals``.

    The totals from ``aggregate_rating_totals`` are exact, so each changed title only adds its
    delta and an actor's other credits need no lookup. Returns every actor's ``old_mean``,
    ``new_mean`` and ``n_rated``, with a ``touched`` flag for those affected.
    """
    old_ratings = ratings.read(edition - 1).select(
        "tconst", F.col("averagerating").alias("old_rating")
    )
    changed_ratings = materialise(
        updates.join(old_ratings, "tconst", "left").where(
            ~F.equal_null("averagerating", "old_rating")
        )
    )
    ratings.merge(changed_ratings, edition)

    def sum_tenths(rating_col: str) -> Column:
        return F.zeroifnull(F.sum(to_tenths(rating_col)))

    old_totals = actor_totals.read(edition - 1)
    updated_totals = materialise(
        lookup(acting_credits, changed_ratings, "tconst")
        .groupBy("nconst")
        .agg(
            (F.count("averagerating") - F.count("old_rating")).alias("more_rated"),
            (sum_tenths("averagerating") - sum_tenths("old_rating")).alias(
                "more_tenths"
            ),
        )
        .join(old_totals, "nconst", "left")
        .select(
            "nconst",
            (F.zeroifnull("n_rated") + F.col("more_rated")).alias("n_rated"),
            (F.zeroifnull("total_tenths") + F.col("more_tenths")).alias("total_tenths"),
        )
    )
    is_rated = F.col("n_rated") > 0
    actor_totals.merge(
        updated_totals.where(is_rated), edition, deleted=updated_totals.where(~is_rated)
    )

    new_mean = mean_rating_from_totals().alias("new_mean")
    refreshed_means = actor_totals.read(edition).select("nconst", new_mean, "n_rated")
    return (
        old_totals.select("nconst", mean_rating_from_totals().alias("old_mean"))
        .join(refreshed_means, "nconst", "full")
        .join(
            updated_totals.select("nconst", F.lit(True).alias("touched")),
            "nconst",
            "left",
        )
        .fillna({"n_rated": 0, "touched": False})
    )


@query
def refresh_actor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored mean ratings from a ratings dump, updating only the affected actors."""
    data = DataFolder(spark, data_dir)
    acting_credits = get_acting_credits(data.credits)
    actor_totals = stored_copy(
        aggregate_rating_totals(acting_credits, data.ratings), "nconst"
    )
    ratings = stored_copy(data.ratings.select("tconst", "averagerating"), "tconst")
    updates = parse_revised_rows(data.dump_lines(RATINGS), RATINGS)
    return merge_revised_ratings(
        actor_totals, ratings, acting_credits, updates, LATER_EDITION
    )
