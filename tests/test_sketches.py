"""Tests that sketch estimates match the exact results within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from cinelake.plans.basics.sql import ACTING_CREDITS, DECADE, TITLE_GENRES
from cinelake.plans.insights import sketches
from tests.catalogues import make_df
from tests.compare import fetch, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_actors_are_within_tolerance_per_group_and_total(
    spark, data_dir
):
    exact = fetch(
        data_dir,
        f"""SELECT {DECADE} AS decade, genre, count(DISTINCT nconst)
            FROM ({ACTING_CREDITS}) JOIN ({TITLE_GENRES}) USING (tconst)
            WHERE startyear IS NOT NULL GROUP BY CUBE (decade, genre)""",
    )
    estimates = collect_rows(sketches.approx_actors_per_genre_decade(spark, data_dir))
    assert len(estimates) == len(exact)
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.03
    )


def test_approx_vote_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""SELECT titletype, {DECADE}, list(numvotes ORDER BY numvotes)
            FROM title_basics JOIN title_ratings USING (tconst)
            WHERE numvotes IS NOT NULL GROUP BY ALL""",
    )
    votes_by_group = {row[:2]: row[2] for row in exact}
    estimates = collect_rows(sketches.approx_vote_quantiles(spark, data_dir))
    assert len(estimates) == len(votes_by_group)
    for title_type, decade, n, *quantiles in estimates:
        assert n == len(votes_by_group[title_type, decade])
        for probability, value in zip(sketches.VOTE_QUANTILES.values(), quantiles):
            ranks = [
                rank
                for rank, v in enumerate(votes_by_group[title_type, decade], 1)
                if v == value
            ]
            assert any(abs(rank - probability * n) <= 0.001 * n + 1 for rank in ranks)


def test_frequent_actors_per_decade(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""SELECT {DECADE} AS decade, nconst, count(*), sum(count(*)) OVER (PARTITION BY decade)
            FROM ({ACTING_CREDITS}) JOIN title_basics USING (tconst)
            WHERE startyear IS NOT NULL GROUP BY decade, nconst""",
    )
    estimates = collect_rows(sketches.approx_frequent_actors(spark, data_dir))
    reported = {row[:2]: row[2:] for row in estimates}
    for decade, actor_id, n_credits, total in exact:
        if (decade, actor_id) in reported:
            assert n_credits >= 0.001 * total
            assert reported.pop((decade, actor_id)) == (
                pytest.approx(n_credits, abs=0.001 * total),
                total,
            )
        else:
            assert n_credits < 0.002 * total
    assert not reported


def test_frequent_actors_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    actor_id = (
        F.when(row_id % 500 == 0, "just enough")
        .when(row_id % 1002 == 1, "just too few")
        .otherwise(F.hex(row_id))
    )
    credits_df = spark.range(1_000_000).select(
        F.lit("t").alias("tconst"), actor_id.alias("nconst")
    )
    titles_df = make_df(spark, [("t", 1999)], "tconst string, startyear int")
    assert collect_rows(sketches.estimate_frequent_actors(credits_df, titles_df)) == [
        (1990, "just enough", pytest.approx(2000, abs=500), 1_000_000)
    ]
