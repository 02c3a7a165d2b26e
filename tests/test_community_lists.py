"""Test that sweeps use stored adjacency lists and that splitting hub lists preserves communities."""

from cinelake.graph import communities
from cinelake.graph.network import CostarNetwork
from cinelake.sources.catalogue import DataFolder
from tests.compare import sorted_rows
from tests.traffic import measure_bytes_per_credit


def make_community_finder(*sweeps_per_level: int):
    def detect_communities(spark, data_dir):
        network = CostarNetwork(DataFolder(spark, data_dir).credits)
        return communities.find_communities(network, sweeps_per_level)

    return detect_communities


def test_sweep_shuffles_at_most_one_row_per_edge(spark, tmp_path_factory):
    baseline_bytes, one_sweep_bytes = (
        measure_bytes_per_credit(
            spark, tmp_path_factory.mktemp("sweeps"), make_community_finder(n)
        )
        for n in (0, 1)
    )
    assert one_sweep_bytes - baseline_bytes < 32


def test_splitting_hub_adjacency_lists_preserves_communities(
    spark, awkward_dir, monkeypatch
):
    expected = sorted_rows(make_community_finder(1, 1)(spark, awkward_dir))
    monkeypatch.setattr(communities, "NEIGHBOURS_PER_LIST", 3)
    assert sorted_rows(make_community_finder(1, 1)(spark, awkward_dir)) == expected
