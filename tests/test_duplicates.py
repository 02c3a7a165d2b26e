"""Tests for duplicate person detection, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

from cinelake.plans.quality.duplicates import find_duplicates, merge_identities
from cinelake.sources.schemas import PEOPLE
from tests.catalogues import make_df
from tests.compare import sorted_rows


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_finds_all_pairs_within_one_edit_with_multibyte_characters(spark):
    rng = random.Random(6)
    people = [
        (f"n{n:03}", "".join(rng.choices("aAé語🎬 ", k=rng.randrange(7))), 1960 + n % 2)
        for n in range(400)
    ]
    normalised = [
        (person, " ".join(name.lower().split()), year) for person, name, year in people
    ]
    expected = [
        (a, b, year, distance)
        for (a, name, year), (b, other_name, other_year) in combinations(normalised, 2)
        if name and other_name and year == other_year
        if (distance := edit_distance(name, other_name)) <= 1
    ]
    assert (
        sorted_rows(find_duplicates(make_df(spark, people, PEOPLE.schema))) == expected
    )


def test_reports_all_pairs_when_many_people_share_a_name(spark):
    people = [(f"n{n}", "Ann Lee" if n else "Anne Lee", 1960) for n in range(601)]
    pair_counts_df = (
        find_duplicates(make_df(spark, people, PEOPLE.schema)).groupBy("edits").count()
    )
    assert sorted_rows(pair_counts_df) == [(0, 600 * 599 // 2), (1, 600)]


def test_merge_identities_groups_transitive_matches(spark):
    people = [
        ("c", "Jon", 1960),
        ("b", "John", 1960),
        ("a", "Johan", 1960),
        ("d", "Jon", 1961),
    ]
    credits_df = make_df(
        spark, [("t", "a"), ("t", "c"), ("t", "d")], "tconst string, nconst string"
    )
    merged_df = merge_identities(make_df(spark, people, PEOPLE.schema), credits_df)
    assert sorted_rows(merged_df) == [(person, "a", 3, 2) for person in "abc"]
