"""Tests that models beat their baselines on held-out data, avoid leakage and handle edge cases."""

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.models import careers, embeddings, genres, ratings, recommendations
from cinelake.models.fitting import is_held_out
from cinelake.plans.basics.credits import get_acting_credits, get_cast_members
from cinelake.plans.basics.sql import ACTING_CREDITS, CAST_MEMBERS, DISTINCT_GENRES
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.schemas import PEOPLE, RATINGS
from tests.catalogues import make_credits, with_duplicate_credits, write_tables
from tests.compare import assert_matches_sql, fetch, collect_rows, sorted_rows

COSTAR_PAIRS_SQL = f"""
SELECT DISTINCT a.nconst, b.nconst
FROM ({CAST_MEMBERS}) a JOIN ({CAST_MEMBERS}) b USING (tconst) JOIN title_basics USING (tconst)
WHERE a.nconst <> b.nconst AND
"""


@pytest.fixture
def awkward(spark, awkward_dir) -> DataFolder:
    return DataFolder(spark, awkward_dir)


def test_predicted_ratings_beat_training_mean(spark, sample_dir):
    [(train_mean, n_recent)] = fetch(
        sample_dir,
        """SELECT avg(averagerating) FILTER (startyear < 2015), count(*) FILTER (startyear >= 2015)
           FROM title_basics LEFT JOIN title_ratings USING (tconst)""",
    )
    rows = collect_rows(ratings.predict_title_rating(spark, sample_dir))
    assert len(rows) == n_recent
    predicted, actual = np.array(
        [row[1:] for row in rows if row[2] is not None], dtype=float
    ).T
    assert np.linalg.norm(predicted - actual) < 0.82 * np.linalg.norm(
        train_mean - actual
    )


def test_recent_ratings_do_not_leak_into_rating_model(awkward):
    train_ratings_df = awkward.ratings.join(
        awkward.titles.where("startyear < 2015"), "tconst", "left_semi"
    )
    full_predictions, masked_predictions = (
        dict(collect_rows(ratings.predict_ratings(catalogue).drop("actual_rating")))
        for catalogue in (awkward, awkward.replacing(RATINGS, train_ratings_df))
    )
    assert full_predictions == pytest.approx(masked_predictions)
    assert all(1 <= rating <= 10 for rating in full_predictions.values())


def test_predicted_genres_beat_most_frequent_genre(spark, sample_dir):
    true_genres = dict(
        fetch(sample_dir, f"SELECT tconst, {DISTINCT_GENRES} FROM title_basics")
    )
    rows = collect_rows(genres.predict_title_genre(spark, sample_dir))
    assert {row[:2] for row in rows} == {
        (title, bool(labels))
        for title, labels in true_genres.items()
        if not labels or title.endswith("0")
    }
    [(top_genre, _)] = Counter(
        genre for labels in true_genres.values() for genre in labels
    ).most_common(1)
    held_out = [
        (genre, true_genres[title]) for title, in_holdout, genre in rows if in_holdout
    ]
    hits = [(genre in labels, top_genre in labels) for genre, labels in held_out]
    model_accuracy, baseline_accuracy = np.mean(hits, axis=0)
    assert model_accuracy > baseline_accuracy + 0.35


def test_held_out_genres_do_not_leak_into_genre_model(awkward):
    should_mask = is_held_out("tconst") & (F.size(F.array_compact("genres")) > 0)
    masked_genres = F.when(should_mask, F.lit(["Secret"])).otherwise(F.col("genres"))
    full_predictions, masked_predictions = (
        sorted_rows(genres.predict_genres(titles_df, awkward.credits))
        for titles_df in (
            awkward.titles,
            awkward.titles.withColumn("genres", masked_genres),
        )
    )
    assert full_predictions == masked_predictions
    assert all(genre is not None for *_, genre in full_predictions)


def test_estimated_birth_years_beat_training_median(spark, sample_dir):
    [(median,)] = fetch(sample_dir, "SELECT median(birthyear) FROM name_basics")
    rows = collect_rows(careers.estimate_birth_year(spark, sample_dir))
    assert all(
        person.endswith("0") or birth_year is None for person, birth_year, _ in rows
    )
    actual, estimated = np.array([row[1:] for row in rows if row[1] is not None]).T
    assert np.abs(estimated - actual).mean() < 0.4 * np.abs(median - actual).mean()


def test_held_out_birth_years_do_not_leak_into_birth_year_model(awkward):
    masked_birth_year = F.when(~is_held_out("nconst"), F.col("birthyear"))
    masked_people_df = awkward.people.withColumn("birthyear", masked_birth_year)
    full_predictions, masked_predictions = (
        dict(collect_rows(careers.estimate_births(catalogue).drop("birthyear")))
        for catalogue in (awkward, awkward.replacing(PEOPLE, masked_people_df))
    )
    assert full_predictions == masked_predictions
    assert None not in full_predictions.values()


@pytest.mark.parametrize("has_example", [True, False])
def test_models_fit_single_row_and_predict_null_without_training_data(
    spark, tmp_path, has_example
):
    train_title = ("t1", None, None, None, None, 2000, None, None, ["Noir"])
    data_dir = write_tables(
        tmp_path,
        title_basics=[
            ("t2", None, None, None, None, 2020),
            *[train_title] * has_example,
        ],
        title_ratings=[("t1", Decimal(7))],
        title_principals=make_credits({"t1": ["n1"], "t2": ["n2"]}),
        name_basics=[("n1", "Ann", 1970), ("n2", "Bo")],
    )
    rating, genre, birth_year = (
        (7.0, "Noir", 1990) if has_example else (None, None, None)
    )
    assert collect_rows(ratings.predict_title_rating(spark, data_dir)) == [
        ("t2", rating, None)
    ]
    assert collect_rows(genres.predict_title_genre(spark, data_dir)) == [
        ("t2", False, genre)
    ]
    assert collect_rows(careers.estimate_birth_year(spark, data_dir)) == [
        ("n2", None, birth_year)
    ]
    cluster_rows = collect_rows(careers.cluster_actor_careers(spark, data_dir))
    assert cluster_rows == [("n1", 1, 7.0, 2000, 0, 0)] * has_example


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_career_clusters_explain_most_of_the_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = careers.cluster_actor_careers(spark, data_dir)
    assert_matches_sql(
        result_df.drop("career_type"),
        data_dir,
        f"""SELECT nconst, count(*) AS n_credits, avg(averagerating) AS mean_rating,
                   min(startyear) AS first_year, max(startyear)::BIGINT - first_year AS span_years
            FROM ({ACTING_CREDITS})
            JOIN title_basics USING (tconst) JOIN title_ratings USING (tconst)
            WHERE startyear IS NOT NULL AND averagerating IS NOT NULL GROUP BY nconst""",
    )
    matrix = np.array(
        collect_rows(
            result_df.withColumn("n_credits", F.ln("n_credits")).drop("nconst")
        )
    )
    features = matrix[:, :4] / matrix[:, :4].std(axis=0)
    labels = matrix[:, 4]
    assert set(labels) == set(range(8))
    within_cluster_var = sum(
        features[labels == n].var(axis=0).sum() * np.mean(labels == n) for n in range(8)
    )
    assert within_cluster_var < 0.35 * features.var(axis=0).sum()


def test_recommendations_match_brute_force_two_hop_ranking(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    graph = recommendations.build_weighted_graph(
        get_acting_credits(data.credits), data.titles
    )
    adjacency = defaultdict(dict)
    for a, b, weight in collect_rows(graph.ties):
        adjacency[a][b] = weight
    train_pairs = set(fetch(sample_dir, f"{COSTAR_PAIRS_SQL} startyear < 2015"))
    assert {(a, b) for a in adjacency for b in adjacency[a]} == train_pairs
    top_by_degree = sorted(
        adjacency, key=lambda person: (-len(adjacency[person]), person)
    )[:800]

    def get_top_non_neighbours(person, ranked):
        candidates = [
            c
            for c in dict.fromkeys(ranked)
            if c != person and c not in adjacency[person]
        ]
        return [
            (person, pos, candidate) for pos, candidate in enumerate(candidates[:10], 1)
        ]

    def rank_two_hop_candidates(person):
        scored = [
            (-(weight / weighted_degree * second_hop_weight), candidate)
            for neighbour, weight in adjacency[person].items()
            for weighted_degree in [sum(adjacency[neighbour].values())]
            for candidate, second_hop_weight in adjacency[neighbour].items()
        ]
        return [candidate for _, candidate in sorted(scored)]

    actual = sorted_rows(recommendations.suggest_costars(graph))
    expected = [
        row
        for a in sorted(adjacency)
        for row in get_top_non_neighbours(a, rank_two_hop_candidates(a) + top_by_degree)
    ]
    assert actual == expected
    held_out_pairs = set(fetch(sample_dir, f"{COSTAR_PAIRS_SQL} startyear >= 2015"))
    baseline = [
        row for a in adjacency for row in get_top_non_neighbours(a, top_by_degree)
    ]
    hits = sum((a, b) in held_out_pairs for a, _, b in actual)
    baseline_hits = sum((a, b) in held_out_pairs for a, _, b in baseline)
    assert hits > 1.5 * baseline_hits


def test_recommends_all_eligible_candidates_when_fewer_than_ten(spark, tmp_path):
    years = {"t1": -(2**31), "t2": 2014, "t3": 2015}
    data_dir = write_tables(
        tmp_path,
        title_basics=[
            (title, None, None, None, None, year) for title, year in years.items()
        ],
        title_principals=make_credits(
            {"t1": list("ab"), "t2": list("cd"), "t3": list("ace")}
        ),
    )
    actual = sorted_rows(recommendations.recommend_costars(spark, data_dir))
    assert [a + b for a, _, b in actual] == [
        "ac",
        "ad",
        "bc",
        "bd",
        "ca",
        "cb",
        "da",
        "db",
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_recommendations_match_with_and_without_pairing_largest_cast(
    spark, request, folder
):
    data = DataFolder(spark, request.getfixturevalue(folder))
    paired_graph, unpaired_graph = (
        recommendations.build_weighted_graph(
            get_acting_credits(credits_df), data.titles, large_cast=threshold
        )
        for credits_df, threshold in [
            (data.credits, 10**9),
            (with_duplicate_credits(data.credits), 4),
        ]
    )
    assert paired_graph.giant is None and unpaired_graph.giant.size > 4
    actual = sorted_rows(recommendations.suggest_costars(unpaired_graph))
    assert actual == sorted_rows(recommendations.suggest_costars(paired_graph))


def test_giant_cast_members_are_not_recommended_to_each_other(spark, tmp_path):
    giant_cast = [f"p{n:05}" for n in range(20_000)]
    casts = {
        "gala": giant_cast,
        "t1": ["x", giant_cast[7], giant_cast[8]],
        "t2": ["x", "y"],
        "t3": ["a", "b"],
    }
    data_dir = write_tables(
        tmp_path,
        title_basics=[(title, None, None, None, None, 2000) for title in casts],
        title_principals=make_credits(casts),
    )
    recommended = defaultdict(list)
    for person, _, candidate in sorted_rows(
        recommendations.recommend_costars(spark, data_dir)
    ):
        recommended[person].append(candidate)
    assert len(recommended) == len(giant_cast) + 4
    assert (recommended[giant_cast[0]], recommended[giant_cast[7]]) == (
        list("xaby"),
        list("yab"),
    )
    assert recommended["y"] == [
        giant_cast[7],
        giant_cast[8],
        *giant_cast[:7],
        giant_cast[9],
    ]


def test_embeddings_score_held_out_costars_above_random_pairs(spark, sample_dir):
    train_casts_df = get_cast_members(DataFolder(spark, sample_dir).credits).where(
        ~is_held_out("tconst")
    )
    embedding_rows = collect_rows(embeddings.embed_actors(train_casts_df))
    vectors = {person: np.array(vector) for person, vector in embedding_rows}
    assert np.allclose([vector @ vector for vector in vectors.values()], 1, atol=1e-5)
    train_pairs = set(fetch(sample_dir, f"{COSTAR_PAIRS_SQL} tconst NOT LIKE '%0'"))
    held_out_pairs = set(fetch(sample_dir, f"{COSTAR_PAIRS_SQL} tconst LIKE '%0'"))
    pairs = sorted(
        pair for pair in held_out_pairs - train_pairs if vectors.keys() >= set(pair)
    )
    left, right = (
        np.array([vectors[person] for person in side]) for side in zip(*pairs)
    )
    negative_samples = np.random.default_rng(0).permutation(right)
    assert (
        np.mean((left * right).sum(axis=1) > (left * negative_samples).sum(axis=1))
        > 0.72
    )
