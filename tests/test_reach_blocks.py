"""Tests that reach sketches are merged in blocks of actors, for any cast size or titles per actor."""

import pytest

from cinelake.graph import reach
from tests.compare import sorted_rows
from tests.traffic import (
    measure_bytes_per_credit,
    generate_clustered_casts,
    write_catalogue,
)


def test_reach_does_not_shuffle_a_sketch_per_credit(spark, tmp_path):
    assert measure_bytes_per_credit(spark, tmp_path, reach.approx_costar_reach) < 300


@pytest.mark.parametrize(("large_cast", "titles_per_part"), [(0, 99), (3, 2), (99, 1)])
def test_reach_is_exact_at_low_cardinality(
    spark, tmp_path, monkeypatch, large_cast, titles_per_part
):
    monkeypatch.setattr(reach, "_LARGE_CAST", large_cast)
    monkeypatch.setattr(reach, "_TITLES_PER_PART", titles_per_part)
    casts = generate_clustered_casts(n_titles=40, n_actors=100) | {
        "presenter": list("wxyz"),
        "solo": ["solo"],
    }

    def expand_one_hop(people: set[str]) -> set[str]:
        return set().union(
            *(cast for cast in casts.values() if people.intersection(cast))
        )

    one_hop = {
        person: expand_one_hop({person}) for cast in casts.values() for person in cast
    }
    expected = sorted(
        (person, len(nodes), len(expand_one_hop(nodes)))
        for person, nodes in one_hop.items()
    )
    estimates_df = reach.approx_costar_reach(spark, write_catalogue(tmp_path, casts))
    assert sorted_rows(estimates_df) == expected
