"""Test benchmark decontamination against a dynamic programming reference, using synthetic data."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm.decontamination import (
    MatchTolerance,
    benchmark_contamination,
    drop_contaminated,
    substring_edit_distance,
    find_benchmark_items,
)
from tests.catalogues import make_df
from tests.compare import fetch, physical_plan, collect_rows, sorted_rows
from tests.llm.corpora import ITEMS_SCHEMA, documents, make_edge_case_rows, random_text


def reference_edit_distance(pattern: str, text: str) -> int:
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for n, char in enumerate(pattern, 1):
        row = np.append(
            n, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def with_typos(text: str, n_typos: int, seed: int) -> str:
    rng, chars = random.Random(seed), list(text)
    for index in rng.sample(range(len(chars)), n_typos):
        chars[index] = rng.choice(["", "ж", f"{chars[index]}x"])
    return " ".join("".join(chars).split())


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(10, 10**6), (2, 300), (25, 10**6)]
)
def test_finds_exactly_the_matches_within_tolerance(spark, percent, block_bytes):
    items = [(n, random_text(n, n)) for n in (4, 9, 20, 45)]
    noisy_items = [
        with_typos(text, len(text) * percent * noise_level // 400, noise_level + seed)
        for _, text in items
        for noise_level in range(8)
        for seed in (0, 10, 20)
    ]
    texts = (
        f"{random_text(99, n % 3)} {item} {random_text(98, n % 2)}"
        for n, item in enumerate(noisy_items)
    )
    rows = list(enumerate(map(str.strip, texts)))
    distances = [
        [(n, reference_edit_distance(item, text), len(item)) for n, item in items]
        for _, text in rows
    ]
    expected = [
        [match for match in row if match[1] <= match[2] * percent // 100]
        for row in distances
    ]
    tolerance = MatchTolerance(percent, block_bytes=block_bytes)
    result_df = find_benchmark_items(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA), tolerance
    )
    assert sorted_rows(result_df) == [
        (n, bool(matches), matches) for n, matches in enumerate(expected)
    ]
    assert any(expected) and not all(expected)


def test_drops_only_contaminated_rows_regardless_of_id(spark):
    item = random_text(1, 30)
    items = make_df(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, "x"), (4, " ")],
        ITEMS_SCHEMA,
    )
    contaminated_rows = [
        (-9, f"{random_text(2, 50_000)} {item}"),
        (None, item.upper().replace(" ", " \n\t")),
    ]
    docs = documents(spark, make_edge_case_rows() + contaminated_rows)
    clean_docs = documents(spark, make_edge_case_rows())
    assert sorted_rows(drop_contaminated(docs, items)) == sorted_rows(clean_docs)
    matches = [(None, 0, len(item)), (1, 0, len(item))]
    result_df = find_benchmark_items(docs, items).where("contaminated")
    assert sorted_rows(result_df) == [(None, True, matches), (-9, True, matches)]


def test_multi_pass_matches_single_pass_on_edge_cases_and_duplicates(spark):
    texts = [random_text(n, 30) for n in range(4)]
    items = make_df(spark, list(enumerate(texts)), ITEMS_SCHEMA)
    contaminated_rows = [
        (-9, texts[0]),
        (None, texts[1]),
        *[(7, " ".join(texts[:3]))] * 2,
    ]
    docs = documents(spark, make_edge_case_rows() + contaminated_rows)
    multi_pass = MatchTolerance(block_bytes=1)
    single_pass_rows = sorted_rows(find_benchmark_items(docs, items))
    assert (
        sorted_rows(find_benchmark_items(docs, items, multi_pass)) == single_pass_rows
    )
    clean_rows = sorted_rows(documents(spark, make_edge_case_rows()))
    assert sorted_rows(drop_contaminated(docs, items, multi_pass)) == clean_rows


def test_does_not_match_across_document_boundaries(spark):
    item = random_text(1, 30)
    docs = make_df(
        spark, [(1, item[:90]), (2, item[90:])], "doc_id long, text string"
    ).coalesce(1)
    assert (
        drop_contaminated(docs, make_df(spark, [(1, item)], ITEMS_SCHEMA)).count() == 2
    )


def test_empty_tables(spark):
    for items in ([], [(1, "short")]):
        result_df = find_benchmark_items(
            documents(spark, make_edge_case_rows()), make_df(spark, items, ITEMS_SCHEMA)
        )
        assert Counter(collect_rows(result_df.select("contaminated"))) == {
            (False,): len(make_edge_case_rows())
        }
    assert drop_contaminated(
        documents(spark, []), make_df(spark, [(1, random_text(1))], ITEMS_SCHEMA)
    ).isEmpty()


def test_sample_data_is_searched_once_without_shuffle(spark, sample_dir):
    result_df = benchmark_contamination(spark, sample_dir)
    plan = physical_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    exact_match_sql = "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    pairs = collect_rows(result_df.selectExpr("doc_id", "explode(matches.item_id)"))
    assert set(pairs) >= set(fetch(sample_dir, exact_match_sql)) != set()
    assert len(pairs) < 1.2 * len(fetch(sample_dir, exact_match_sql))
