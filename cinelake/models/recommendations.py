"""Co-star recommendations, ranked by the best two-hop path in the weighted co-star graph.

An edge's weight sums two actors' shared titles with time decay. A path from source ``a`` through
``b`` to candidate ``c`` scores the weight from ``a`` to ``b`` times the share of ``b``'s total edge
weight that goes to ``c``. Candidates are ranked by their best path; remaining slots are backfilled
with the highest-degree actors.

The ranking is exact without enumerating all two-hop paths. Each ``b`` has one adjacency list,
sorted by descending weight, and two bounds limit how deep it is scanned for ``a``. First, only
``a`` and its neighbours are excluded, so ``k + 1 + n_links(a)`` entries are enough. Second, entry
``p`` has a share of at most ``1 / p``, so once ``a`` has ``k`` candidates, entries too deep to beat
the last of them can be pruned. Lists are paginated, and only paths that can still reach the top
``k`` are shuffled.

The largest cast above the hot key threshold (the giant cast) is not expanded into pairs. Its
members form a clique with a uniform edge weight, so paths that use a clique edge come from two
rankings shared by all sources. The result is the same as expanding it.
"""

from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.lists import collect_in_order
from cinelake.models.fitting import CUTOFF_YEAR
from cinelake.operators.blocks import choose_block_count
from cinelake.operators.crowds import HOT_KEY_THRESHOLD, Crowds
from cinelake.operators.joins import broadcast_if_small, lookup
from cinelake.operators.keys import repartition_and_group
from cinelake.operators.pairs import mirror_pairs, pairs_within_groups
from cinelake.operators.ranges import explode_range
from cinelake.operators.ranking import with_global_row_number, top_k_per_group
from cinelake.plans.basics.credits import get_acting_credits, with_release_year
from cinelake.plans.reports.rankings import DEFAULT_TOP_K
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise, save

# A shared title loses half of its weight in this many years.
HALF_LIFE_YEARS = 3
# Entries scanned per adjacency list in the first pass. All three settings affect only performance.
_FIRST_PASS_SIZE = 4
_PAGE_LENGTH = 256
_EDGES_PER_TASK = 250_000


@dataclass(frozen=True)
class GiantCast:
    """A cast stored as a clique: its ``members`` (``a``), ``size`` and title ``weight``."""

    members: DataFrame
    size: int
    weight: int


@dataclass(frozen=True)
class WeightedCostarGraph:
    """A co-star graph whose edges, ``ties`` (``a``, ``b``, ``weight``), run in both directions.

    Edges that come only from the ``giant`` cast are omitted.
    """

    ties: DataFrame
    giant: GiantCast | None


@dataclass(frozen=True)
class _Circle:
    """A set of nodes with their statistics (``members``) and their outgoing edges (``ties``)."""

    members: DataFrame
    ties: DataFrame

    def narrowed(self, nodes: DataFrame, how: str) -> "_Circle":
        return _Circle(
            self.members.join(nodes, "a", how), lookup(self.ties, nodes, "a", how)
        )

    def needs(self, k: int) -> DataFrame:
        """Return the scan depth that guarantees ``k`` unconnected candidates for each node."""
        return self.members.select("a", (F.col("n_listed") + k + 1).alias("n_needed"))


def build_weighted_graph(
    acting_credits: DataFrame,
    titles: DataFrame,
    cutoff_year: int = CUTOFF_YEAR,
    large_cast: int = HOT_KEY_THRESHOLD,
) -> WeightedCostarGraph:
    """Build the co-star graph from titles before ``cutoff_year``, with time-decayed weights."""
    past_credits = materialise(
        with_release_year(
            acting_credits, titles.where(F.col("startyear") < cutoff_year)
        )
    )
    hot_keys = Crowds.find(past_credits, "tconst", large_cast)
    largest_cast = hot_keys.largest(1, past_credits)
    age = F.lit(float(cutoff_year)) - F.col("startyear")
    # Use positive integers so that sums are exact and even the oldest title contributes.
    weight = F.floor(F.pow(0.5, age / HALF_LIFE_YEARS) * 2**30) + 1
    pairs = pairs_within_groups(largest_cast.outside(past_credits), "nconst", hot_keys)
    edges = materialise(pairs.groupBy("a", "b").agg(F.sum(weight).alias("weight")))
    if largest_cast:
        members = largest_cast.inside(past_credits).select(
            F.col("nconst").alias("a"), weight.alias("weight")
        )
        cast = save(members.distinct(), weight=F.max("weight"))
        if cast.count > 1:
            clique = GiantCast(
                cast.rows.select("a"), cast.count, cast.metrics["weight"]
            )
            return WeightedCostarGraph(
                mirror_pairs(_add_giant_cast_weight(edges, clique), "a", "b"), clique
            )
    return WeightedCostarGraph(mirror_pairs(edges, "a", "b"), None)


def _add_giant_cast_weight(edges: DataFrame, clique: GiantCast) -> DataFrame:
    """Add the giant cast's weight to edges between its members and flag them ``within_giant``."""
    for endpoint in ("a", "b"):
        flags = clique.members.select(
            F.col("a").alias(endpoint), F.lit(1).alias(f"has_{endpoint}")
        )
        edges = lookup(edges, flags, endpoint, "left")
    in_clique = F.zeroifnull(F.col("has_a") * F.col("has_b"))
    weight = F.col("weight") + in_clique * clique.weight
    return materialise(
        edges.select("a", "b", weight.alias("weight"), in_clique.alias("within_giant"))
    )


def suggest_costars(graph: WeightedCostarGraph, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` new co-stars per actor, considering only actors who have a co-star."""
    all_nodes = _Circle(
        materialise(_compute_node_stats(graph)), graph.ties.drop("within_giant")
    )
    if graph.giant is None:
        return _recommend_candidates(all_nodes, all_nodes, all_nodes, k)
    clique_members = graph.giant.members
    weight = F.lit(graph.giant.weight)
    internal, external = (
        all_nodes.narrowed(clique_members, how) for how in ("left_semi", "left_anti")
    )
    strengths = internal.members.select(F.col("a").alias("b"), "strength")
    boundary_edges = lookup(external.ties, strengths, "b").groupBy("a")

    # A clique member connects each external neighbour to the whole clique, in both directions.
    inbound_scores = boundary_edges.agg(
        F.max(F.col("weight") / F.col("strength") * weight).alias("score")
    )
    by_id = with_global_row_number(clique_members, ["a"], "rank")
    inbound_paths = _candidates_from_ranking(
        external.needs(k).join(inbound_scores, "a"), by_id
    )
    outbound_scores = boundary_edges.agg(
        F.max(weight / F.col("strength") * F.col("weight")).alias("score")
    )
    by_score = with_global_row_number(outbound_scores, [F.desc("score"), "a"], "rank")
    outbound_paths = _candidates_from_ranking(internal.needs(k), by_score)
    external_recs = _recommend_candidates(
        external, all_nodes, all_nodes, k, inbound_paths
    )
    return external_recs.union(
        _recommend_candidates(internal, all_nodes, external, k, outbound_paths)
    )


def _compute_node_stats(graph: WeightedCostarGraph) -> DataFrame:
    """Compute degree (``n_links``), total weight (``strength``) and stored edges (``n_listed``)."""
    one = F.lit(1)
    contributions = graph.ties.select("a", one, "weight", one)
    if clique := graph.giant:
        in_clique = F.col("within_giant")
        clique_degree = clique.size - 1
        edge_stats = graph.ties.select(
            "a", 1 - in_clique, F.col("weight") - in_clique * clique.weight, one
        )
        clique_stats = clique.members.select(
            "a", *map(F.lit, (clique_degree, clique_degree * clique.weight, 0))
        )
        contributions = edge_stats.union(clique_stats)
    stat_cols = "n_links", "strength", "n_listed"
    return (
        contributions.toDF("a", *stat_cols)
        .groupBy("a")
        .agg(*(F.sum(name).alias(name) for name in stat_cols))
    )


def _recommend_candidates(
    sources: _Circle,
    intermediates: _Circle,
    candidates: _Circle,
    k: int,
    extra_paths: DataFrame | None = None,
) -> DataFrame:
    """Return each source's top ``k`` candidates by path score, backfilled by highest degree."""
    scan_depths = sources.needs(k)
    adjacency = _RankedAdjacencyLists(candidates.ties, intermediates.members)
    paths = _prune_candidates(sources.ties, scan_depths, adjacency, k)
    if extra_paths is not None:
        paths = paths.union(extra_paths.select("a", "b", "score", F.lit(1)))
    top_k = adjacency.shortlist(paths, sources.ties, k)
    is_salted = F.isnotnull("part")
    top_k = materialise(top_k.withColumn("score", F.when(is_salted, F.col("score"))))
    merged = top_k_per_group(
        top_k.where(is_salted).drop("pos"), "a", [F.desc("score"), "b"], k
    )
    two_hop_recs = top_k.where(~is_salted).unionByName(merged).select("a", "b", "pos")

    rec_counts = two_hop_recs.groupBy("a").agg(F.max("pos").alias("n_found"))
    underfilled = save(
        scan_depths.join(rec_counts, "a", "left").fillna(0).where(F.col("n_found") < k)
    )
    underfilled_df = broadcast_if_small(underfilled)
    by_degree = with_global_row_number(
        candidates.members.drop("strength"), [F.desc("n_links"), "a"], "rank"
    )
    fallbacks = _candidates_from_ranking(
        underfilled.rows, by_degree.withColumn("score", -F.col("rank"))
    )
    excluded = sources.ties.select("a", "b").union(two_hop_recs.select("a", "b"))
    fallbacks = _top_k_unconnected(
        fallbacks, lookup(excluded, underfilled_df, "a", "left_semi"), k
    )
    fallbacks = lookup(fallbacks, underfilled_df, "a").selectExpr(
        "a", "b", "pos + n_found AS pos"
    )
    recs = two_hop_recs.unionByName(fallbacks.where(F.col("pos") <= k))
    return recs.select("a", "pos", "b").toDF("nconst", "pos", "suggested")


def _candidates_from_ranking(sources: DataFrame, ranked: DataFrame) -> DataFrame:
    """Pair each source with the top ``n_needed`` of ``ranked``. Either input supplies ``score``."""
    source_ranks = explode_range(sources, F.lit(1), F.col("n_needed"), "rank")
    return lookup(source_ranks, ranked.withColumnRenamed("a", "b"), "rank").select(
        "a", "b", "score"
    )


class _RankedAdjacencyLists:
    """Each intermediate node's edges to candidates, by descending weight. Hubs span several pages.

    A path from source ``a`` to candidate ``b`` scores ``trust`` times ``weight``. The factors are
    shuffled as separate columns, because they repeat across rows and their product does not.
    """

    def __init__(self, edges: DataFrame, intermediates: DataFrame):
        intermediates = intermediates.where(F.col("n_listed") > 0).withColumnRenamed(
            "a", "b"
        )
        hubs = save(
            intermediates.where(F.col("n_listed") > _PAGE_LENGTH).select(
                "b", "n_listed"
            )
        )
        self._hubs = broadcast_if_small(hubs)
        n_edges = intermediates.agg(F.sum("n_listed")).first()[0] or 0
        self._n_tasks = choose_block_count(edges.sparkSession, n_edges, _EDGES_PER_TASK)
        non_hub_edges = lookup(edges, self._hubs, "b", "left_anti")
        paged = non_hub_edges.withColumn("page", F.lit(0).cast("bigint"))
        if hubs.count:
            # One global row number paginates all hub lists without collecting any into one task.
            hub_edges = lookup(edges, self._hubs, "b", "left_semi")
            hub_edges = with_global_row_number(
                hub_edges, ["b", F.desc("weight"), "a"], "slot"
            )
            offsets = hub_edges.groupBy("b").agg(F.min("slot").alias("start"))
            page = F.floor((F.col("slot") - F.col("start")) / _PAGE_LENGTH).alias(
                "page"
            )
            paged = paged.unionByName(
                lookup(hub_edges, offsets, "b").select(*edges.columns, page)
            )
        entries = collect_in_order([-F.col("weight")], F.struct("a", "weight")).alias(
            "entries"
        )
        pages = repartition_and_group(paged, ["b", "page"]).agg(entries)
        strengths = self._by_page(intermediates, F.col("n_listed")).select(
            "b", "page", "strength"
        )
        self._pages = materialise(pages.join(strengths, ["b", "page"]))

    def read_heads(self, edges: DataFrame, depth: int) -> DataFrame:
        """Return paths from ``a`` to the first ``depth`` entries of each neighbour ``b``'s list."""
        heads = self._pages.where("page = 0").withColumn(
            "entries", F.slice("entries", 1, depth)
        )
        return self._offers(lookup(edges, heads, "b"))

    def read(self, edges: DataFrame) -> DataFrame:
        """Return paths within each edge's scan ``depth`` that meet its score threshold, ``bar``."""
        length = F.coalesce("n_listed", F.lit(_PAGE_LENGTH))
        page_requests = self._by_page(
            lookup(edges, self._hubs, "b", "left"), F.least("depth", length)
        )
        n_remaining = F.least(
            F.col("depth") - F.col("page") * _PAGE_LENGTH, F.lit(_PAGE_LENGTH)
        )
        pages = lookup(page_requests.drop("n_listed"), self._pages, ["b", "page"])
        pages = pages.withColumn(
            "entries", F.slice("entries", 1, n_remaining.cast("int"))
        )
        return self._offers(pages, "bar").where("trust * weight >= bar").drop("bar")

    def shortlist(self, paths: DataFrame, edges: DataFrame, k: int) -> DataFrame:
        """Compute ``_top_k_unconnected`` in one shuffle, keeping ``k`` per salt bucket for hubs."""
        combined = paths.union(edges.select("a", "b", F.lit(inf), F.lit(1))).where(
            "a <> b"
        )
        salt = F.pmod(F.xxhash64("b"), F.ceil(F.col("n_listed") / _PAGE_LENGTH)).alias(
            "part"
        )
        unconnected = (
            lookup(combined, self._hubs.withColumnRenamed("b", "a"), "a", "left")
            .select(salt, *combined.columns)
            .repartition(self._n_tasks, "a", "part")
            .groupBy("a", "part", "b")
            .agg(F.max(F.col("trust") * F.col("weight")).alias("score"))
            .where(F.col("score") < inf)
        )
        return top_k_per_group(unconnected, ["a", "part"], [F.desc("score"), "b"], k)

    @staticmethod
    def _by_page(rows: DataFrame, n_entries: Column) -> DataFrame:
        return explode_range(
            rows, F.lit(0), F.floor((n_entries - 1) / _PAGE_LENGTH), "page"
        )

    @staticmethod
    def _offers(pages: DataFrame, *extra_cols: str) -> DataFrame:
        exploded = pages.selectExpr(
            "a", "weight / strength AS trust", *extra_cols, "explode(entries) AS e"
        )
        return exploded.selectExpr("a", "e.a AS b", "trust", "e.weight", *extra_cols)


def _prune_candidates(
    edges: DataFrame, scan_depths: DataFrame, adjacency: _RankedAdjacencyLists, k: int
) -> DataFrame:
    """Return the paths that can reach a source's top ``k``, using a first-pass score threshold."""
    first_pass = adjacency.shortlist(
        adjacency.read_heads(edges, _FIRST_PASS_SIZE), edges, k
    )
    kth_scores = (
        first_pass.where(F.col("pos") == k)
        .groupBy("a")
        .agg(F.max("score").alias("bar"))
    )
    thresholds = materialise(scan_depths.join(kth_scores, "a", "left"))
    depth = (
        F.least("n_needed", F.col("weight") / F.col("bar") + 1)
        .cast("bigint")
        .alias("depth")
    )
    first_hops = (
        lookup(edges, thresholds, "a")
        .select(*edges.columns, depth, "bar")
        .fillna({"bar": 0.0})
    )
    # A path's score cannot exceed the weight of its first edge, apart from rounding error.
    return adjacency.read(first_hops.where(F.col("weight") + 1 >= F.col("bar")))


def _top_k_unconnected(candidates: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates by score per ``a``, excluding itself and its neighbours."""
    max_scores = candidates.groupBy("a", "b").agg(F.max("score").alias("score"))
    unconnected = max_scores.where(F.col("a") != F.col("b")).join(
        edges, ["a", "b"], "left_anti"
    )
    return top_k_per_group(unconnected, "a", [F.desc("score"), "b"], k)


@query
def recommend_costars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new co-stars for each actor, based on the casts of earlier titles."""
    catalogue = DataFolder(spark, data_dir)
    return suggest_costars(
        build_weighted_graph(get_acting_credits(catalogue.credits), catalogue.titles)
    )
