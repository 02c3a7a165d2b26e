"""Cohesion metrics for the co-star graph: k-core, triangle counts and clustering coefficients."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.graph.network import (
    CostarNetwork,
    induced_subgraph,
    to_directed_edges,
    orient_by_degree,
)
from cinelake.operators.joins import lookup
from cinelake.operators.keys import repartition_and_group
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise, save

CORE_MIN_DEGREE = 10


def find_k_core(network: CostarNetwork, min_links: int = CORE_MIN_DEGREE) -> DataFrame:
    """Find the k-core: the largest subgraph in which every degree is at least ``min_links``.

    Nodes below the threshold are pruned until none remain. Each iteration follows the edges of
    the newly removed nodes and decrements their neighbours' degrees.
    """
    is_below_min = F.col("n_core_links") < min_links
    core = save(
        network.degrees.withColumn("n_core_links", F.col("n_links")),
        n_weak=F.count_if(is_below_min),
    )
    edges = network.edges
    n_subgraph_nodes = core.count
    while core.metrics["n_weak"]:
        if 2 * core.count < n_subgraph_nodes:
            edges = materialise(induced_subgraph(edges, core.rows))
            n_subgraph_nodes = core.count
        removed = core.rows.where(is_below_min).select("node", F.lit(1).alias("n_lost"))
        decrements = lookup(to_directed_edges(edges), removed, "node").selectExpr(
            "neighbour AS node", "n_lost"
        )
        if network.giant:
            decrements = decrements.unionByName(network.across_giant(removed))
        total_decrements = decrements.groupBy("node").agg(
            F.sum("n_lost").alias("n_lost")
        )
        remaining = core.rows.where(~is_below_min).join(
            total_decrements, "node", "left"
        )
        new_degree = (F.col("n_core_links") - F.zeroifnull("n_lost")).alias(
            "n_core_links"
        )
        previous_core = core
        core = save(
            remaining.select("node", "n_links", new_degree),
            n_weak=F.count_if(is_below_min),
        )
        previous_core.release()
    return core.rows.join(network.actors, "node").select(
        "nconst", "n_core_links", "n_links"
    )


def count_triangles(network: CostarNetwork) -> DataFrame:
    """Compute each actor's ``n_links``, exact ``n_triangles`` and local ``clustering`` coefficient.

    Each edge is oriented towards its higher-degree endpoint. Hubs then have few outgoing edges, and
    no out-degree exceeds the square root of twice the edge count, which bounds the adjacency lists.
    Each triangle is found once, by intersecting the adjacency lists of an edge's endpoints.
    """
    oriented_edges = orient_by_degree(network.edges, network.degrees)
    adjacency = materialise(
        repartition_and_group(oriented_edges, "low").agg(
            F.collect_list("high").alias("above_low")
        )
    )
    candidates = adjacency.where(F.size("above_low") > 1).withColumn(
        "middle", F.explode("above_low")
    )
    triangles = lookup(
        candidates, adjacency.toDF("middle", "above_middle"), "middle"
    ).select(
        "low",
        "middle",
        F.explode(F.array_intersect("above_low", "above_middle")).alias("high"),
    )
    partial_counts = triangles.selectExpr(
        "explode(array(low, middle, high)) AS node", "1 AS n"
    )
    if network.giant:
        partial_counts = partial_counts.unionByName(
            _count_giant_cast_triangles(network)
        )
    degree = F.col("n_links").cast("double")
    clustering = F.try_divide(2 * F.col("n_triangles"), degree * (degree - 1))
    return (
        network.actors.join(network.degrees, "node", "left")
        .join(
            partial_counts.groupBy("node").agg(F.sum("n").alias("n_triangles")),
            "node",
            "left",
        )
        .fillna(0)
        .select(
            "nconst",
            "n_links",
            "n_triangles",
            F.zeroifnull(clustering).alias("clustering"),
        )
    )


def _count_giant_cast_triangles(network: CostarNetwork) -> DataFrame:
    """Return partial counts ``n``, by ``node``, of triangles with an edge inside the giant cast.

    Any three members form a triangle, as does a non-member with any two adjacent members.
    """
    members = network.giant.rows
    n_other_members = network.giant.count - 1
    boundary_edges = lookup(
        to_directed_edges(network.edges), members, "node", "left_semi"
    )
    external_neighbours = boundary_edges.groupBy("neighbour").agg(
        F.count("*").alias("n_known")
    )
    return (
        members.withColumn("n", F.lit(math.comb(n_other_members, 2)))
        .union(
            external_neighbours.selectExpr("neighbour", "n_known * (n_known - 1) DIV 2")
        )
        .union(
            lookup(boundary_edges, external_neighbours, "neighbour").selectExpr(
                "node", "n_known - 1"
            )
        )
    )


@query
def costar_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's 10-core: actors who each have at least ten co-stars within the core."""
    return find_k_core(CostarNetwork(DataFolder(spark, data_dir).credits))


@query
def costar_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's triangle count and local clustering coefficient in the co-star graph."""
    return count_triangles(CostarNetwork(DataFolder(spark, data_dir).credits))
