"""Tests that related titles are ranked without reshuffling their matches. All casts are synthetic."""

import pytest

from cinelake.plans.basics.credits import get_acting_credits
from cinelake.plans.insights.related import find_related_titles
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.schemas import CREDITS
from tests.catalogues import make_credits, make_df
from tests.compare import sorted_rows
from tests.traffic import measure_bytes_per_credit


def test_hot_actor_pair_does_not_add_shuffles_for_other_pairs(spark, tmp_path):
    hot_pair_credits = make_credits(
        {f"show{n}": ["host", "sidekick"] for n in range(130)}
    )

    def build_related_titles(session, data_dir):
        credits_df = DataFolder(session, data_dir).credits.union(
            make_df(session, hot_pair_credits, CREDITS.schema)
        )
        return find_related_titles(get_acting_credits(credits_df))

    assert measure_bytes_per_credit(spark, tmp_path, build_related_titles) < 110


@pytest.mark.parametrize("titles_per_duo", [3, 128])
def test_handles_null_empty_and_duplicate_ids(spark, titles_per_duo):
    casts = {
        "t1": ["a", "b", "c", "c", None],
        "t2": ["a", "b", "c", "d"],
        "t3": ["", "c", "d"],
        "": ["", "d"],
        "t4": ["a", "b"],
        "t5": ["a", "a", None],
        None: ["", "a", "b", "d", "e"],
    }
    credits_df = get_acting_credits(make_df(spark, make_credits(casts), CREDITS.schema))
    assert sorted_rows(
        find_related_titles(credits_df, 2, titles_per_duo).drop("similarity")
    ) == [
        ("", 1, "t3", 2),
        ("t1", 1, "t2", 3),
        ("t1", 2, "t4", 2),
        ("t2", 1, "t1", 3),
        ("t2", 2, "t4", 2),
        ("t3", 1, "", 2),
        ("t3", 2, "t2", 2),
        ("t4", 1, "t1", 2),
        ("t4", 2, "t2", 2),
    ]
