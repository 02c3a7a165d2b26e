"""Tests for the insight queries on a small synthetic dataset with hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx
from cinelake.plans.insights import careers, casting, feed, genres
from tests.catalogues import make_reading, write_tables
from tests.compare import sorted_rows

PEOPLE_DUMP = [
    "nconst|name|born|died|trades|titles",
    r"p|Overruled|1970|\N|\N|\N",
    r"p|Pat|1971|\N|writer,actor|t2,t9,t2,\N,t3",
    "q|too few fields",
    r"r|Ray|\N|\N|\N|\N",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        title_basics=[
            ("t1", "movie", "One", None, None, 1990, 1992, None, ["A", "B", "A"]),
            ("t2", "movie", "Two", None, None, 1990, None, None, ["A"]),
            ("t3", "short", None, None, None, 1993, 1980, None, ["B", None, "A"]),
            ("t4", "movie", "Four", None, None, 1997, None, None, ["B"]),
            ("t5", None, "Five", None, None, None, None, None, []),
        ],
        title_ratings=[
            ("t1", Decimal(8), 100),
            ("t2", Decimal(5), 300),
            ("t4", Decimal(9), 0),
        ],
        title_principals=[
            ("t1", 1, "p", "actor", None, '["Hero", " HERO "]'),
            ("t1", 2, "p", "actor", None, '["Ève"]'),
            ("t2", 1, "p", "self", None, '["Ève"]'),
            ("t3", 1, "p", "actor", None, '["hero", "Eve"]'),
            ("t4", 1, "p", "actor", None, '["Hero"'),
            ("t8", 1, "p", "actress", None, '["Hero"]'),
            ("t5", 1, "q", "actor"),
            ("t1", 3, "q", "director"),
        ],
        name_basics=[
            (
                "p",
                "Pat",
                1970,
                None,
                ["actor", "writer"],
                ["t2", "t9", "t2", None, "t3"],
            ),
            ("q", "Quin"),
        ],
        name_basics_tsv=[
            ("a", n, row.replace("|", "\t")) for n, row in enumerate(PEOPLE_DUMP, 1)
        ],
        # The feed starts on Monday, 1 March 2021, so its second week starts at hour 168.
        rating_updates=[
            make_reading(1, "t2", "6.0", 0),
            make_reading(2, "t2", "9.0", 1),
            make_reading(3, "t2", "6.0", 1),
            make_reading(3, "t2", "6.0", 1),
            make_reading(4, "t2", "8.0", 2),
            make_reading(5, "t2", None, 3),
            make_reading(6, "t2", "8.1", 168),
            make_reading(7, "t2", "6.0", 24 * 21),
        ],
    )


def test_weekly_best_title_ignores_future_rating_updates(spark, data_dir):
    weekly_rows = sorted_rows(feed.best_title_as_of(spark, data_dir))
    assert [row for row in weekly_rows if row[1] == 1990] == [
        (date(2021, 3, 1), 1990, "t1", "One", Decimal("8.0")),
        (date(2021, 3, 8), 1990, "t2", "Two", Decimal("8.1")),
        (date(2021, 3, 22), 1990, "t1", "One", Decimal("8.0")),
    ]
    assert [row[1:3] for row in weekly_rows if row[1] != 1990] == [(1997, "t4")] * 3


def test_reverting_to_earlier_rating_starts_new_version(spark, data_dir):
    start_times = [
        datetime(2021, 3, day, hour) for day, hour in [(1, 0), (1, 2), (8, 0), (22, 0)]
    ]
    assert sorted_rows(feed.rating_history(spark, data_dir)) == [
        ("t2", 1, Decimal("6.0"), start_times[0], start_times[1], 2),
        ("t2", 2, Decimal("8.0"), start_times[1], start_times[2], 1),
        ("t2", 3, Decimal("8.1"), start_times[2], start_times[3], 1),
        ("t2", 4, Decimal("6.0"), start_times[3], None, 1),
    ]


def test_rating_cube_counts_each_title_once_per_cell(spark, data_dir):
    cube_df = genres.catalogue_rating_cube(spark, data_dir)
    assert sorted_rows(cube_df.where("level >= 5")) == [
        (5, None, None, None, 1, 0, None, 0),
        (5, None, 1990, None, 4, 3, approx(22 / 3), 400),
        (6, None, None, None, 1, 0, None, 0),
        (6, None, None, "A", 3, 2, 6.5, 400),
        (6, None, None, "B", 3, 2, 8.5, 100),
        (7, None, None, None, 5, 3, approx(22 / 3), 400),
    ]


def test_genre_trend_window_uses_calendar_years(spark, data_dir):
    assert sorted_rows(genres.genre_share_trend(spark, data_dir)) == [
        (1990, "A", 2, 1.0, 1.0, 2),
        (1990, "B", 1, 0.5, 0.5, 1),
        (1993, "A", 1, 1.0, 1.0, 1),
        (1993, "B", 1, 1.0, approx(2 / 3), 1),
        (1997, "B", 1, 1.0, 1.0, 1),
    ]


def test_lift_counts_only_titles_with_a_genre(spark, data_dir):
    assert sorted_rows(genres.genre_pair_lift(spark, data_dir)) == [
        ("A", "B", 2, approx(8 / 9), 8)
    ]


def test_weighted_chart_shrinks_ratings_towards_mean_of_titles_with_votes(
    spark, data_dir
):
    chart_df = genres.weighted_title_chart(spark, data_dir).select(
        "genre", "pos", "tconst", "score"
    )
    assert sorted_rows(chart_df) == [
        ("A", 1, "t1", 7.25),
        ("A", 2, "t2", 5.375),
        ("B", 1, "t1", 7.25),
    ]


def test_career_spells_merge_adjacent_years(spark, data_dir):
    assert sorted_rows(careers.actor_career_spells(spark, data_dir)) == [
        ("p", 1, 1990, 1993, 3, None),
        ("p", 2, 1997, 1997, 1, 3),
    ]


def test_reports_top_hit_missing_from_known_for_titles(spark, data_dir):
    expected = [("p", 3, 2, 1, "t4"), ("q", 0, 0, 0, None)]
    assert sorted_rows(careers.known_for_versus_hits(spark, data_dir)) == expected


def test_character_matching_is_case_insensitive_and_accent_sensitive(spark, data_dir):
    expected = [("p", "hero", 3, 1990, 1993)]
    assert sorted_rows(casting.recurring_characters(spark, data_dir)) == expected
