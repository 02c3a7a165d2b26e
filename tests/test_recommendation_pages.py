"""Tests that paginating the adjacency lists of mutual co-stars does not change recommendations."""

from cinelake.models import recommendations
from tests.compare import sorted_rows
from tests.traffic import (
    measure_bytes_per_credit,
    generate_clustered_casts,
    write_catalogue,
)


def test_candidates_that_cannot_reach_top_k_are_not_shuffled(spark, tmp_path):
    assert (
        measure_bytes_per_credit(spark, tmp_path, recommendations.recommend_costars)
        < 520
    )


def test_recommendations_do_not_depend_on_page_length(spark, tmp_path, monkeypatch):
    data_dir = write_catalogue(
        tmp_path, generate_clustered_casts(n_titles=150, n_actors=200)
    )
    expected = sorted_rows(recommendations.recommend_costars(spark, data_dir))
    monkeypatch.setattr(recommendations, "_PAGE_LENGTH", 3)
    assert sorted_rows(recommendations.recommend_costars(spark, data_dir)) == expected
