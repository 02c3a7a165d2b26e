"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node picks a leader from among itself and its neighbours, and the resulting groups are
contracted into the nodes of a smaller graph. Nodes of much higher degree take priority, so a star
contracts in one iteration. A hash breaks ties between nodes of similar degree, so a path shrinks
by a constant factor regardless of node numbering.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.graph.network import (
    CostarNetwork,
    to_directed_edges,
    compose_groupings,
    relabel_edges,
    with_degrees,
)
from cinelake.operators.joins import lookup
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise, save


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its connected component as ``group``."""
    is_not_self_loop = F.col("a") != F.col("b")
    remaining = save(edges.where(is_not_self_loop).distinct())
    levels = []
    for iteration in count():
        levels.append(materialise(_group_by_leader(remaining.rows, seed=iteration)))
        contracted = save(
            relabel_edges(remaining.rows, levels[-1]).where(is_not_self_loop).distinct()
        )
        remaining.release()
        remaining = contracted
        if not remaining.count:
            return compose_groupings(levels)


def _group_by_leader(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` its leader's leader as ``group`` (one step of pointer jumping)."""

    def priority(endpoint: str) -> Column:
        tiebreaker = (F.xxhash64(endpoint, F.lit(seed)) / 2.0**64) + 0.5
        return F.floor(F.log(4.0, f"n_{endpoint}")) + tiebreaker

    candidates = with_degrees(
        edges, to_directed_edges(edges).groupBy("node").count()
    ).select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(priority("a") > priority("b"), F.col("a"))
        .otherwise(F.col("b"))
        .alias("leader"),
        F.greatest(priority("a"), priority("b")).alias("standing"),
    )
    leaders = materialise(
        candidates.groupBy("node").agg(F.max_by("leader", "standing").alias("leader"))
    )
    return lookup(leaders, leaders.toDF("leader", "group"), "leader").drop("leader")


def label_linked_actors(network: CostarNetwork) -> DataFrame:
    """Run ``label_components`` on the actors who have at least one co-star.

    Connecting each cast to one of its members preserves connectivity without generating all pairs.
    """
    star_centres = network.casts.groupBy("tconst").agg(F.min("node").alias("anchor"))
    star_edges = (
        lookup(network.casts, star_centres, "tconst")
        .select("anchor", "node")
        .toDF("a", "b")
    )
    return label_components(star_edges)


def find_components(network: CostarNetwork) -> DataFrame:
    """Return every actor with their ``component`` and ``component_size``."""
    return network.name_groups(label_linked_actors(network), "component")


@query
def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every actor to a connected component of the co-star graph."""
    return find_components(CostarNetwork(DataFolder(spark, data_dir).credits))
