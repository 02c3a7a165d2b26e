"""Community detection using the Louvain method (Blondel et al., 2008) with parallel moves.

Actors are initially grouped by their strongest co-star, then move to the neighbouring group with
the highest modularity gain. The groups are contracted into the nodes of a smaller graph and the
process repeats. All sums are over integers and all randomness is hash-based, so the result does
not depend on partitioning.

Edges within the giant cast are implicit. A node's ``mass`` is the number of giant cast members it
contains, and the number of implicit edges between two nodes is the product of their masses. This
yields the same node-to-group weights as explicit edges would, and therefore the same communities.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.graph.network import (
    NEIGHBOURS_PER_LIST,
    CostarNetwork,
    induced_subgraph,
    to_directed_edges,
    compose_groupings,
    orient_by_degree,
    relabel_edges,
)
from cinelake.operators.blocks import choose_block_count
from cinelake.operators.crowds import Crowds
from cinelake.operators.joins import broadcast_if_small, lookup
from cinelake.operators.ranking import top_k_per_group
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise, save
from cinelake.sources.warehouse import Warehouse

# Number of local-move sweeps at each level. Further sweeps add little modularity.
SWEEPS_PER_LEVEL = (4, 3)
# Only a sample of nodes moves per sweep; otherwise neighbours would swap groups indefinitely.
_MOVE_PERCENT = 80
_EDGES_PER_BUCKET = 750_000
# An adjacency list's key stores the node in this many low bits and the salt in the high bits.
_NODE_BITS = 40


def find_communities(
    network: CostarNetwork, sweeps_per_level: tuple[int, ...] = SWEEPS_PER_LEVEL
) -> DataFrame:
    """Return every actor with their ``community`` and ``community_size``."""
    edges = network.edges.select("a", "b", F.lit(1).alias("weight"))
    total_degree = network.degrees.agg(F.sum("n_links")).first()[0] or 1
    initial_groups = _assign_initial_groups(network, total_degree)
    levels = []
    for n_sweeps in sweeps_per_level:
        if levels:
            cut_edges = relabel_edges(edges, levels[-1]).where(F.col("a") != F.col("b"))
            edges = materialise(
                cut_edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
            )
            initial_groups = _group_totals(levels[-1]).withColumn(
                "node", F.col("group")
            )
        groups = save(initial_groups)
        adjacency = _AdjacencyLists(edges)
        for sweep in range(n_sweeps):
            seed = len(levels), sweep
            updated_groups = _apply_best_moves(
                groups.rows, adjacency, total_degree, seed, bool(network.giant)
            )
            previous_groups = groups
            groups = save(updated_groups)
            previous_groups.release()
        levels.append(groups.rows)
    return network.name_groups(compose_groupings(levels), "community")


def _group_totals(groups: DataFrame) -> DataFrame:
    return groups.groupBy("group").agg(
        *(F.sum(name).alias(name) for name in ("degree", "mass"))
    )


def _assign_initial_groups(network: CostarNetwork, total_degree: int) -> DataFrame:
    """Group each actor by their highest-affinity co-star of equal or higher degree.

    Affinity is the number of shared titles minus the edge weight expected by chance.
    """
    nodes = network.degrees.withColumn("mass", F.lit(0))
    pairs = network.edges
    if network.giant:
        giant_members = network.giant.rows
        nodes = network.degrees.join(
            giant_members.withColumn("mass", F.lit(1)), "node", "left"
        ).fillna(0)
        repeat_pairs = induced_subgraph(network.pairs, giant_members).withColumn(
            "n_titles", F.col("n_titles") + 1
        )
        best_giant_pairs = _best_giant_cast_partners(
            network.degrees.join(giant_members, "node")
        )
        pairs = pairs.unionByName(repeat_pairs).unionByName(best_giant_pairs)
    affinity = (
        F.col("n_titles") - F.col("n_a").cast("double") * F.col("n_b") / total_degree
    )
    partners = (
        orient_by_degree(pairs, network.degrees)
        .groupBy(F.col("low").alias("node"))
        .agg(F.max(F.struct(affinity, F.col("high").alias("node"))).alias("partner"))
    )
    group = F.coalesce("partner.node", "node").alias("group")
    return nodes.join(partners, "node", "left").select(
        "node", F.col("n_links").alias("degree"), "mass", group
    )


def _best_giant_cast_partners(giant_members: DataFrame) -> DataFrame:
    """Pair each giant cast member with their highest-affinity partner based on that title alone.

    The partner is the highest-numbered node of the same degree or, for that node itself, the
    highest-numbered node of the next higher degree.
    """
    # One row per distinct degree, so the unpartitioned window has under 2 * sqrt(edge count) rows.
    degree_classes = giant_members.groupBy("n_links").agg(F.max("node").alias("last"))
    degree_classes = degree_classes.withColumn(
        "next", F.lead("last").over(Window.orderBy("n_links"))
    )
    partner = F.when(F.col("node") < F.col("last"), F.col("last")).otherwise(
        F.col("next")
    )
    endpoints = F.least("node", partner).alias("a"), F.greatest("node", partner).alias(
        "b"
    )
    paired = lookup(giant_members, degree_classes, "n_links").where(partner.isNotNull())
    return paired.select(*endpoints, F.lit(1).alias("n_titles"))


class _AdjacencyLists:
    """Adjacency lists for one level: one ``list`` key per node, or several salted keys for a hub.

    The lists are stored in a bucketed table to avoid shuffling them on each sweep.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        directed_edges = to_directed_edges(edges)
        self._n_buckets = choose_block_count(spark, edges.count(), _EDGES_PER_BUCKET)
        self._hubs = broadcast_if_small(
            Crowds.find(directed_edges, "node", NEIGHBOURS_PER_LIST).sizes
        )
        neighbours = F.collect_list(
            F.struct(F.col("neighbour").alias("node"), "weight")
        ).alias("ends")
        adjacency = (
            self.deal(directed_edges, "neighbour").groupBy("list").agg(neighbours)
        )
        warehouse = Warehouse.scratch(spark)
        self.lists = warehouse.replace_bucketed(
            "links", adjacency, "list", self._n_buckets
        )

    def deal(self, rows: DataFrame, salt_by: str) -> DataFrame:
        """Replace ``node`` with a ``list`` key salted by hashing ``salt_by``; repartition on it."""
        salted = self._with_list(rows, F.pmod(F.xxhash64(salt_by), "n_lists"))
        return salted.drop("node").repartition(self._n_buckets, "list")

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every ``list`` key of its ``node``."""
        return self._with_list(
            rows, F.explode(F.sequence(F.lit(0), F.col("n_lists") - 1))
        )

    def _with_list(self, rows: DataFrame, part: Column) -> DataFrame:
        n_lists = F.ceil(F.coalesce("n_links", F.lit(1)) / NEIGHBOURS_PER_LIST)
        with_hub_degrees = lookup(
            rows, self._hubs.toDF("node", "n_links"), "node", "left"
        )
        salted = with_hub_degrees.withColumn("n_lists", n_lists).withColumn(
            "part", part
        )
        list_key = F.shiftleft("part", _NODE_BITS) + F.col("node")
        return salted.select(*rows.columns, list_key.alias("list"))


def _apply_best_moves(
    groups: DataFrame,
    adjacency: _AdjacencyLists,
    total_degree: int,
    seed: tuple[int, int],
    has_giant: bool,
) -> DataFrame:
    """Run one sweep, assigning each sampled node the ``group`` with the highest modularity gain."""
    can_move = F.pmod(F.xxhash64("node", *map(F.lit, seed)), F.lit(100)) < _MOVE_PERCENT
    totals = _group_totals(groups).toDF("option", "volume", "group_mass")
    candidate_cols = "option", "volume", "group_mass"
    current_groups = materialise(
        lookup(groups.withColumn("option", F.col("group")), totals, "option")
    )
    replicated_nodes = adjacency.repeat(current_groups)
    labelled_lists = adjacency.lists.join(
        replicated_nodes.select("list", *candidate_cols).hint("shuffle_hash"), "list"
    )
    neighbour_candidates = labelled_lists.select(
        F.inline("ends"), *candidate_cols
    ).where(can_move)
    default_candidates = current_groups.select("node", *candidate_cols)
    if has_giant:
        giant_nodes = groups.where(can_move & (F.col("mass") > 0))
        giant_candidates = _giant_cast_candidate_groups(
            giant_nodes, totals, total_degree
        )
        default_candidates = default_candidates.unionByName(
            lookup(giant_candidates, totals, "option")
        )
    candidates = adjacency.deal(
        neighbour_candidates.unionByName(
            default_candidates.withColumn("weight", F.lit(0))
        ),
        "option",
    )
    candidate_weights = candidates.groupBy("list", *candidate_cols).agg(
        F.sum("weight").alias("pull")
    )

    is_current_group = F.col("option") == F.col("group")

    def total_excluding_node(total_col: str, node_value_col: str) -> Column:
        return F.col(total_col) - F.when(
            is_current_group, F.col(node_value_col)
        ).otherwise(0)

    weight_to_group = F.col("pull") + F.col("mass") * total_excluding_node(
        "group_mass", "mass"
    )
    gain = _modularity_gain(
        weight_to_group, total_excluding_node("volume", "degree"), total_degree
    )
    best_group = F.max(F.struct(gain, is_current_group, "option"))["option"]
    return (
        candidate_weights.join(
            replicated_nodes.drop(*candidate_cols).hint("shuffle_hash"), "list"
        )
        .groupBy("node", "degree", "mass")
        .agg(best_group.alias("group"))
    )


def _modularity_gain(
    weight_to_group: Column, volume: Column, total_degree: int
) -> Column:
    return weight_to_group - F.col("degree").cast("double") * volume / total_degree


def _giant_cast_candidate_groups(
    giant_nodes: DataFrame, totals: DataFrame, total_degree: int
) -> DataFrame:
    """Return the top two groups per ``node`` by modularity gain from giant cast edges alone.

    One may be the node's current group. Among groups of equal mass, the lowest volume ranks first.
    Masses sum to the cast size, so there are fewer than 3 * sqrt(cast size) candidates and they
    fit in a single array.
    """
    groups_with_mass = totals.where(F.col("group_mass") > 0)
    candidates = top_k_per_group(
        groups_with_mass, "group_mass", ["volume", F.desc("option")], 2
    )
    candidate_array = candidates.agg(
        F.collect_list(F.struct("option", "volume", "group_mass"))
    ).scalar()

    def score_candidate(group: Column) -> Column:
        gain = _modularity_gain(
            F.col("mass") * group["group_mass"], group["volume"], total_degree
        )
        return F.struct(gain, group["option"].alias("option"))

    node_classes = (
        giant_nodes.select("degree", "mass")
        .distinct()
        .withColumn("options", candidate_array)
    )
    top_two = F.slice(
        F.sort_array(F.transform("options", score_candidate), asc=False)["option"], 1, 2
    )
    node_candidates = lookup(
        giant_nodes, node_classes.withColumn("options", top_two), ["degree", "mass"]
    )
    return node_candidates.select("node", F.explode("options").alias("option"))


@query
def costar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of actors who mostly work with each other."""
    return find_communities(CostarNetwork(DataFolder(spark, data_dir).credits))
