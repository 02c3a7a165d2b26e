"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest

from cinelake.llm import near_duplicates
from cinelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import fetch, collect_rows, sorted_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    random_text,
    split_words,
)


def brute_force_duplicate_groups(rows: list[tuple], shingle_size: int) -> Counter:
    def get_shingles(text: str | None) -> set[tuple]:
        words = split_words(text, lower=True)
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, set_a), (b, set_b) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        overlap = len(set_a & set_b)
        if (
            100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap)
            and group_ids[a] != group_ids[b]
        ):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return Counter(
        (doc_id, len(s), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, s in shingle_sets
    )


def edge_case_rows() -> list[tuple]:
    revisions = [random_text(1, 200)]
    for step in range(12):
        revisions.append(replace_words(revisions[-1], 4, step))
    words = random_text(2, 103).split()
    texts = [
        *revisions,
        *(replace_words(random_text(3, 150), n % 7, 100 + n) for n in range(120)),
        *(
            replace_words(replace_words(random_text(3, 150), 5, n // 2), 1, 300 + n)
            for n in range(20)
        ),
        *(
            f"{random_text(4, 100)} {random_text(400 + n, 8 + n % 12)}"
            for n in range(60)
        ),
        " ".join(words),
        " ".join(words[:83]).replace("a", "A"),
        "\n".join(words[21:]),
        "Two words",
        "two\twords",
        "two words more",
        "é",
        "É",
        "with two texts",
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("block_shingles", [3_000, 10**9])
def test_groups_match_brute_force_for_any_block_size(spark, block_shingles):
    rows = edge_case_rows()
    config = SimilarityConfig(shingle_words=4, block_shingles=block_shingles)
    result_df = find_near_duplicates(documents(spark, rows), config)
    assert Counter(collect_rows(result_df)) == brute_force_duplicate_groups(rows, 4)


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    template = random_text(1, 103)
    pages = [f"{template} {random_text(100 + n, 30)}" for n in range(300)]
    near_duplicate_pages = [
        replace_words(page, 1, n) for n, page in enumerate(pages[::3])
    ]
    at_threshold, below_threshold = (
        f"{template} {random_text(n, n)}" for n in (25, 26)
    )
    rows = list(
        enumerate(
            [template, at_threshold, below_threshold, *pages, *near_duplicate_pages]
        )
    )
    n_tile_rows = spark.sparkContext.accumulator(0)
    link_tile = near_duplicates._link_tile

    def link_tile_spy(tile, similarity):
        n_tile_rows.add(len(tile))
        return link_tile(tile, similarity)

    monkeypatch.setattr(near_duplicates, "_link_tile", link_tile_spy)
    config = SimilarityConfig(shingle_words=4, block_shingles=8_000)
    actual = Counter(collect_rows(find_near_duplicates(documents(spark, rows), config)))
    assert actual == brute_force_duplicate_groups(rows, 4)
    assert actual[1, 125, 0, False] == actual[2, 126, 2, True] == 1
    assert len(rows) < n_tile_rows.value < 4 * len(rows)


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_duplicate_groups(
        fetch(sample_dir, "SELECT doc_id, text FROM documents"), 4
    )
    assert Counter(collect_rows(near_duplicate_groups(spark, sample_dir))) == expected


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    duplicate_rows = [
        (n, replace_words(random_text(1, 120), n % 2, n)) for n in range(10, 6_000)
    ]
    rows = [
        *duplicate_rows,
        (10, duplicate_rows[0][1]),
        (1, "b"),
        (1, "a"),
        (2, ""),
        (3, ""),
        (None, "a"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, "a"), (1, "a"), (2, ""), (3, ""), duplicate_rows[0]]
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == expected


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_sketch_max_misses_follows_binomial_tail():
    # For X ~ Binomial(4, 0.5), P(X > 2) = 5/16 and P(X > 3) = 1/16.
    assert (
        SimilarityConfig(percent=50, sketch_size=4, miss_probability=0.1).max_misses
        == 3
    )
    assert SimilarityConfig(percent=100).max_misses == 0
