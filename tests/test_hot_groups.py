"""Tests that the skew-handling paths exactly match the reference SQL.

Thresholds are lowered so that the edge-case catalogue has large casts, frequent actor pairs and
titles with many rating events.
"""

import pytest
from pyspark.sql import functions as F

from cinelake.operators.pairs import tiled_join
from cinelake.plans.basics.credits import get_acting_credits
from cinelake.plans.insights import sql
from cinelake.plans.insights.feed import build_rating_history
from cinelake.plans.insights.related import find_related_titles
from cinelake.plans.insights.teams import (
    find_top_costars,
    find_frequent_trios,
    find_recurring_partnerships,
)
from cinelake.sources.catalogue import Catalogue, DataFolder
from cinelake.sources.schemas import CREDITS, PEOPLE, RATINGS
from tests.catalogues import make_credits, make_df
from tests.compare import assert_matches_sql, sorted_rows


@pytest.fixture
def data(spark, awkward_dir) -> DataFolder:
    return DataFolder(spark, awkward_dir)


@pytest.mark.parametrize(
    ("titles_per_duo", "credits_per_cast"), [(1, 999), (4, 999), (999, 3), (3, 8)]
)
def test_related_titles(data, titles_per_duo, credits_per_cast):
    related_df = find_related_titles(
        get_acting_credits(data.credits), 10, titles_per_duo, credits_per_cast
    )
    assert_matches_sql(related_df, data.path, sql.RELATED_TITLES)


def test_top_costars(data):
    assert_matches_sql(
        find_top_costars(data, large_cast=4), data.path, sql.CLOSEST_COSTARS
    )


def test_recurring_partnerships(data):
    partnerships_df = find_recurring_partnerships(
        data.credits, data.ratings, large_cast=2
    )
    assert_matches_sql(partnerships_df, data.path, sql.PARTNERSHIPS)


def test_frequent_trios(data):
    assert_matches_sql(
        find_frequent_trios(get_acting_credits(data.credits), large_cast=4),
        data.path,
        sql.TRIOS,
    )


def test_rating_history(data):
    history_df = build_rating_history(data.readings, max_events=10)
    assert_matches_sql(history_df, data.path, sql.RATING_VERSIONS)


def test_related_titles_avoids_cross_join_when_two_actors_are_in_every_title(spark):
    # Comparing these titles pairwise would produce 900 million rows.
    casts = {f"t{n:05}": ["host", "sidekick", f"guest{n // 2}"] for n in range(30_000)}
    related_df = find_related_titles(
        get_acting_credits(make_df(spark, make_credits(casts), CREDITS.schema))
    )
    last_title_df = related_df.where("tconst = 't29999'")
    assert sorted_rows(last_title_df.select("pos", "related_tconst", "n_shared")) == [
        (1, "t29998", 3),
        *[(pos, f"t{pos - 2:05}", 2) for pos in range(2, 11)],
    ]


@pytest.mark.parametrize("shape", ["large casts", "troupes"])
def test_candidate_count_scales_linearly_with_titles_per_hot_actor(
    spark, monkeypatch, shape
):
    def count_candidates(scale: int) -> int:
        if shape == "troupes":
            casts = [["host", "sidekick", f"regular{t // 3}"] for t in range(3 * scale)]
        else:
            sizes = enumerate([9] * scale + [1] * 8 * scale)
            casts = [["host", *(f"p{t}-{m}" for m in range(size))] for t, size in sizes]
        credits = make_credits({f"t{index}": cast for index, cast in enumerate(casts)})
        join_results.clear()
        find_related_titles(
            get_acting_credits(make_df(spark, credits, CREDITS.schema)), 10, 2, 8
        )
        return sum(joined_df.count() for joined_df in join_results)

    def tiled_join_spy(*args):
        join_results.append(tiled_join(*args))
        return join_results[-1]

    join_results = []
    monkeypatch.setattr("cinelake.plans.insights.related.tiled_join", tiled_join_spy)
    assert count_candidates(40) == 2 * count_candidates(20) > 0


def test_giant_cast_is_not_self_joined(spark):
    # Self-joining this cast would produce 1.25 billion pairs.
    trio = ["p49997", "p49998", "p49999"]
    casts = {"gala": [f"p{n:05}" for n in range(50_000)], "t1": trio, "t2": trio}
    tables = {CREDITS: make_credits(casts), RATINGS: [], PEOPLE: []}
    catalogue = Catalogue.of(
        {table: make_df(spark, tables[table], table.schema) for table in tables}
    )
    assert sorted_rows(find_frequent_trios(get_acting_credits(catalogue.credits))) == [
        (*trio, 3)
    ]
    top_costars_df = find_top_costars(catalogue, k=3).where(F.col("nconst") == trio[2])
    assert sorted_rows(top_costars_df.select("pos", "costar", "n_titles")) == [
        (1, trio[0], 3),
        (2, trio[1], 3),
        (3, "p00000", 1),
    ]
