"""Degrees of separation, computed by breadth-first search over the bipartite actor-title graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.joins import lookup
from cinelake.plans.basics.credits import get_acting_credits, count_credits
from cinelake.plans.reports.rankings import top_actors_by_credits
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import read_union, save


def measure_separation(credits: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each actor's distance (``hops``) to the nearest ``nconst`` in ``sources``.

    ``via`` is the smallest id among co-stars one hop closer. Both are null for unreachable actors.
    """
    null_via = F.lit(None).cast("string").alias("via")
    levels = [save(sources.select("nconst", F.lit(0).alias("hops"), null_via))]
    casts = save(credits, n_actors=F.approx_count_distinct("nconst"))
    n_visited = 0
    while levels[-1].count:
        frontier = levels[-1]
        titles = lookup(casts.rows, frontier.rows, "nconst", "left_semi").groupBy(
            "tconst"
        )
        reached = (
            lookup(casts.rows, titles.agg(F.min("nconst").alias("via")), "tconst")
            .groupBy("nconst")
            .agg(F.lit(len(levels)).alias("hops"), F.min("via").alias("via"))
        )
        # A co-star of the frontier is at most one level back, so older levels need no check.
        levels.append(
            save(reached.join(read_union(levels[-2:]), "nconst", "left_anti"))
        )
        n_visited += frontier.count
        # Once over half of the remaining actors have been visited, prune their credits.
        if levels[-1].count and 2 * n_visited > casts.metrics["n_actors"]:
            remaining = lookup(
                casts.rows, read_union(levels[:-1]), "nconst", "left_anti"
            )
            old_casts = casts
            casts = save(remaining, n_actors=F.approx_count_distinct("nconst"))
            old_casts.release()
            n_visited = 0
    casts.release()
    return (
        credits.select("nconst").distinct().join(read_union(levels), "nconst", "left")
    )


@query
def costar_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's degrees of separation from the most-credited actor, and the next hop."""
    credits = get_acting_credits(DataFolder(spark, data_dir).credits)
    return measure_separation(
        credits, top_actors_by_credits(count_credits(credits), k=1)
    )
