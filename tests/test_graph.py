"""Tests for graph topologies missing from the sample data and for approximate graph algorithms."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.graph import network, sql
from cinelake.graph.cohesion import count_triangles, find_k_core
from cinelake.graph.communities import costar_communities, find_communities
from cinelake.graph.components import find_components
from cinelake.graph.network import CostarNetwork
from cinelake.graph.pagerank import costar_pagerank, compute_pagerank
from cinelake.graph.reach import approx_costar_reach
from cinelake.graph.separation import measure_separation
from cinelake.plans.basics.credits import get_acting_credits
from cinelake.plans.basics.sql import CAST_MEMBERS
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.schemas import CREDITS
from tests.catalogues import make_credits, make_df, with_duplicate_credits
from tests.compare import assert_matches_sql, fetch, collect_rows, sorted_rows


def create_credits_df(spark, casts):
    return make_df(
        spark,
        make_credits({f"t{n}": cast for n, cast in enumerate(casts)}),
        CREDITS.schema,
    )


def build_adjacency(casts) -> dict[str, set[str]]:
    neighbours = defaultdict(set)
    for cast in casts:
        for person in cast:
            neighbours[person] |= set(cast) - {person}
    return neighbours


def load_adjacency(data_dir: str) -> dict[str, set[str]]:
    casts = fetch(
        data_dir, f"SELECT list(nconst) FROM ({CAST_MEMBERS}) GROUP BY tconst"
    )
    return build_adjacency(cast for (cast,) in casts)


def count_shortest_paths(neighbours, source) -> dict[str, tuple[int, int]]:
    """Return the distance and number of shortest paths from the source to each reachable node."""
    visited, frontier, distance = {}, Counter([source]), 0
    while frontier:
        visited |= {person: (distance, n_paths) for person, n_paths in frontier.items()}
        next_frontier = Counter()
        for person, n_paths in frontier.items():
            next_frontier.update(
                dict.fromkeys(neighbours[person] - visited.keys(), n_paths)
            )
        frontier, distance = next_frontier, distance + 1
    return visited


def test_long_path_in_id_order_is_one_component(spark):
    path = [f"p{n:04}" for n in range(3000)]
    components_df = find_components(
        CostarNetwork(create_credits_df(spark, [*pairwise(path), ["alone"]]))
    )
    sizes_df = components_df.groupBy("component", "component_size").count()
    assert sorted_rows(sizes_df) == [("alone", 1, 1), ("p0000", 3000, 3000)]


def test_separation_traverses_full_path_and_breaks_ties_by_smallest_id(spark):
    path = [f"p{n:02}" for n in range(14)]
    casts = [*pairwise(path), ["p00", "a"], ["a", "p02"], ["z"]]
    credits_df = get_acting_credits(create_credits_df(spark, casts))
    separation_df = measure_separation(
        credits_df, make_df(spark, [("p00",)], "nconst string")
    )
    separation = {
        person: (hops, predecessor)
        for person, hops, predecessor in collect_rows(separation_df)
    }
    assert [separation[person][0] for person in path] == list(range(14))
    assert (separation["p00"], separation["p02"], separation["z"]) == (
        (0, None),
        (2, "a"),
        (None, None),
    )


@pytest.mark.parametrize("large_cast", [3, 100])
def test_k_core_iteratively_prunes_dangling_path(spark, large_cast):
    casts = [["a", "b", "c"], *pairwise("cdefghij"), ["f", "g"] * 2]
    core_df = find_k_core(
        CostarNetwork(create_credits_df(spark, casts), large_cast), min_links=2
    )
    assert sorted_rows(core_df) == [("a", 2, 2), ("b", 2, 2), ("c", 2, 3)]


def test_pagerank_matches_sql_when_hub_adjacency_lists_are_split(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(network, "NEIGHBOURS_PER_LIST", 4)
    assert_matches_sql(costar_pagerank(spark, awkward_dir), awkward_dir, sql.PAGERANK)


def test_algorithms_handle_giant_cast_without_materialising_its_edges(spark):
    # Materialising this cast's edges would produce 800 million rows.
    size = 40_000
    giant_cast = [f"p{n:05}" for n in range(size)]
    graph = CostarNetwork(
        create_credits_df(
            spark, [giant_cast, ["fan", *giant_cast[:3]], ["fan", "friend"]]
        )
    )
    assert (graph.giant.count, graph.edges.count()) == (size, 4)

    def collect_sample(result_df, column: str) -> dict:
        sample_df = result_df.where(
            F.col("nconst").isin("fan", "friend", giant_cast[0], giant_cast[-1])
        )
        return dict(collect_rows(sample_df.select("nconst", column)))

    clique_triangles = math.comb(size - 1, 2)
    expected = {
        "fan": 3,
        "friend": 0,
        giant_cast[0]: clique_triangles + 2,
        giant_cast[-1]: clique_triangles,
    }
    assert collect_sample(count_triangles(graph), "n_triangles") == expected
    assert collect_sample(find_k_core(graph), "n_core_links") == {
        giant_cast[0]: size - 1,
        giant_cast[-1]: size - 1,
    }
    assert compute_pagerank(graph, 2).agg(F.sum("score")).first()[0] == pytest.approx(1)
    # The three neighbours of "fan" and one member initially grouped with them may stay separate.
    assert (
        find_communities(graph, (1,)).agg(F.max("community_size")).first()[0]
        >= size - 4
    )


def test_communities_have_high_modularity_and_stay_within_components(spark, sample_dir):
    neighbours = load_adjacency(sample_dir)
    rows = collect_rows(costar_communities(spark, sample_dir))
    members = defaultdict(set)
    for person, community, _ in rows:
        members[community].add(person)
    components = {
        person: component_id
        for person, component_id, _ in fetch(sample_dir, sql.COMPONENTS)
    }
    assert sorted(person for person, *_ in rows) == sorted(neighbours)
    for person, community, size in rows:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert components[person] == components[community]
    total_degree = sum(map(len, neighbours.values()))
    modularity = sum(
        sum(len(neighbours[person] & group) for person in group) / total_degree
        - (sum(len(neighbours[person]) for person in group) / total_degree) ** 2
        for group in members.values()
    )
    assert modularity > 0.55


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_communities_match_with_and_without_pairing_largest_cast(
    spark, request, folder
):
    credits_df = DataFolder(spark, request.getfixturevalue(folder)).credits
    expected = sorted_rows(find_communities(CostarNetwork(credits_df, 10**9)))
    assert (
        sorted_rows(
            find_communities(CostarNetwork(with_duplicate_credits(credits_df), 4))
        )
        == expected
    )


def test_giant_cast_detection_ignores_duplicate_credits(spark):
    graph = CostarNetwork(
        create_credits_df(spark, [["a"] * 50 + ["b"], list("cdefgh")]), large_cast=4
    )
    assert graph.giant.count == 6


def test_communities_do_not_depend_on_partitioning(spark, spark_settings, awkward_dir):
    credits_df = DataFolder(spark, awkward_dir).credits
    expected = sorted_rows(find_communities(CostarNetwork(credits_df)))
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with spark_settings(settings):
        assert (
            sorted_rows(find_communities(CostarNetwork(credits_df.repartition(5))))
            == expected
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_reach_is_close_to_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    neighbours = load_adjacency(data_dir)
    estimates = collect_rows(approx_costar_reach(spark, data_dir))
    assert len(estimates) == len(neighbours)
    for person, reach_1, reach_2 in estimates:
        one_hop = neighbours[person] | {person}
        two_hop = one_hop.union(*(neighbours[other] for other in one_hop))
        assert (reach_1, reach_2) == pytest.approx(
            (len(one_hop), len(two_hop)), rel=0.1
        )
        assert 1 <= reach_1 <= reach_2
