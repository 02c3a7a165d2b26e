"""The co-star graph with integer node ids, built once and shared by the graph algorithms."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.crowds import HOT_KEY_THRESHOLD, Crowds
from cinelake.operators.joins import lookup, lookup_summary
from cinelake.operators.keys import repartition_and_group
from cinelake.operators.pairs import mirror_pairs, pairs_within_groups
from cinelake.operators.ranking import with_global_row_number
from cinelake.plans.basics.credits import get_acting_credits
from cinelake.sources.scratch import MaterialisedResult, materialise, save

# A hub's adjacency list is split into chunks of about this size.
NEIGHBOURS_PER_LIST = 1024


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge (``a``, ``b``) in both directions, as ``node`` and ``neighbour``."""
    return mirror_pairs(edges, "node", "neighbour")


class CostarNetwork:
    """Co-star graph with integer ``node`` ids assigned in lexicographic order of ``nconst``.

    Integers are cheaper to join and compare than strings, and the smallest node id maps to the
    smallest ``nconst``. Properties are computed lazily, so an algorithm that only needs ``casts``
    avoids the cost of generating pairs.

    If the title with the largest cast is a hot key, its edges are never materialised. Its members
    are stored in ``giant`` instead, and each algorithm treats them as an implicit clique.
    """

    def __init__(self, credits: DataFrame, large_cast: int = HOT_KEY_THRESHOLD):
        self._acting = get_acting_credits(credits)
        self._large_cast = large_cast

    @cached_property
    def actors(self) -> DataFrame:
        """``nconst`` and ``node`` of every actor, including isolated ones."""
        actor_ids = self._acting.select("nconst").distinct()
        return materialise(with_global_row_number(actor_ids, ["nconst"], "node"))

    @cached_property
    def casts(self) -> DataFrame:
        """``tconst`` and ``node`` of every acting credit, including duplicates."""
        return lookup(self._acting, self.actors, "nconst").drop("nconst")

    @cached_property
    def giant(self) -> MaterialisedResult | None:
        """The ``node`` of each giant cast member, or ``None`` if no title is a hot key."""
        if not self._crowds:
            return None
        return save(self._giant_title.inside(self.casts).select("node").distinct())

    @cached_property
    def pairs(self) -> DataFrame:
        """Pairs ``a`` < ``b`` with their shared ``n_titles``, excluding the giant cast's title."""
        pairs = pairs_within_groups(
            self._giant_title.outside(self.casts), "node", self._crowds
        )
        return materialise(pairs.groupBy("a", "b").agg(F.count("*").alias("n_titles")))

    @cached_property
    def edges(self) -> DataFrame:
        """The ``pairs`` outside the giant cast's clique, so that no edge is counted twice."""
        if not self.giant:
            return self.pairs
        clique_pairs = induced_subgraph(self.pairs, self.giant.rows)
        return materialise(self.pairs.join(clique_pairs, ["a", "b"], "left_anti"))

    @cached_property
    def degrees(self) -> DataFrame:
        """``node`` and degree (``n_links``) of every actor with at least one co-star."""
        return materialise(self.total_per_node(self.edges, F.lit(1), "n_links"))

    @cached_property
    def _crowds(self) -> Crowds:
        return Crowds.find(self._acting, "tconst", self._large_cast)

    @cached_property
    def _giant_title(self) -> Crowds:
        return self._crowds.largest(1, self._acting)

    def total_per_node(self, edges: DataFrame, weight: Column, name: str) -> DataFrame:
        """Sum ``weight`` over each node's ``edges``, adding 1 per implicit giant cast edge."""
        weights = to_directed_edges(edges).select("node", weight.alias(name))
        if self.giant:
            clique_weights = self.giant.rows.withColumn(
                name, F.lit(self.giant.count - 1)
            )
            weights = weights.unionByName(clique_weights.where(F.col(name) > 0))
        return weights.groupBy("node").agg(F.sum(name).alias(name))

    def across_giant(self, node_values: DataFrame) -> DataFrame:
        """For each giant cast member, sum the ``node_values`` of all other members."""
        value_cols = node_values.drop("node").columns
        member_values = self.giant.rows.join(node_values, "node", "left").fillna(0)
        totals = member_values.agg(
            F.struct(*[F.sum(name).alias(name) for name in value_cols])
        ).scalar()
        totals_excluding_node = [
            f"totals.{name} - {name} AS {name}" for name in value_cols
        ]
        return member_values.withColumn("totals", totals).selectExpr(
            "node", *totals_excluding_node
        )

    def pack(self, edges: DataFrame) -> DataFrame:
        """Build one adjacency list (``neighbours``) per ``node``, or several for a hub.

        Joining the lists before exploding them sorts one row per node instead of one per edge.
        """
        hubs = self.degrees.where(F.col("n_links") > NEIGHBOURS_PER_LIST)
        salt = F.pmod(
            F.xxhash64("neighbour"), F.ceil(F.col("n_links") / NEIGHBOURS_PER_LIST)
        )
        salted = lookup_summary(
            to_directed_edges(edges), hubs, "node", "left"
        ).withColumn("part", salt)
        neighbours = F.collect_list(F.struct("neighbour", "n_titles")).alias(
            "neighbours"
        )
        return materialise(
            repartition_and_group(salted, ["node", "part"]).agg(neighbours).drop("part")
        )

    def name_groups(self, groups: DataFrame, name: str) -> DataFrame:
        """Label every actor with their group's smallest ``nconst`` and its size.

        The output columns are ``nconst``, ``<name>`` and ``<name>_size``. ``groups`` maps ``node``
        to ``group``, where a group is identified by any one node of its component. Actors missing
        from ``groups`` form singleton groups.
        """
        labelled = materialise(
            self.actors.join(groups, "node", "left").select(
                "nconst", F.coalesce("group", "node").alias("group")
            )
        )
        group_summary = labelled.groupBy("group").agg(
            F.min("nconst").alias(name), F.count("*").alias(f"{name}_size")
        )
        return lookup(labelled, group_summary, "group").drop("group")


def induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``nodes``."""
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, nodes.select(F.col("node").alias(endpoint)), endpoint, "left_semi"
        )
    return edges


def with_degrees(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add the degree of each endpoint as ``n_a`` and ``n_b``."""
    for endpoint in ("a", "b"):
        edges = lookup(edges, degrees.toDF(endpoint, f"n_{endpoint}"), endpoint)
    return edges


def orient_by_degree(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Apply ``with_degrees`` and add the endpoints, ordered by degree, as ``low`` and ``high``."""
    is_ascending = F.col("n_a") <= F.col("n_b")
    return with_degrees(edges, degrees).withColumns(
        {
            "low": F.when(is_ascending, F.col("a")).otherwise(F.col("b")),
            "high": F.when(is_ascending, F.col("b")).otherwise(F.col("a")),
        }
    )


def relabel_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace both endpoints with their ``group``, ordered so that ``a`` <= ``b``."""
    for endpoint in ("a", "b"):
        edges = lookup(
            edges,
            groups.select("node", "group").toDF(endpoint, f"group_{endpoint}"),
            endpoint,
        )
    endpoints = {
        "a": F.least("group_a", "group_b"),
        "b": F.greatest("group_a", "group_b"),
    }
    return edges.withColumns(endpoints).drop("group_a", "group_b")


def compose_groupings(levels: list[DataFrame]) -> DataFrame:
    """Flatten a hierarchy of groups, mapping each first-level ``node`` to its last-level ``group``.

    The levels are joined in reverse order, starting with the last and smallest.
    """
    groups = levels[-1].select("node", "group")
    for level in reversed(levels[:-1]):
        joined = lookup(level, groups.toDF("group", "later_group"), "group", "left")
        groups = joined.select(
            "node", F.coalesce("later_group", "group").alias("group")
        )
    return groups
