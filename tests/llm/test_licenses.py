"""Test license detection. The documents and the single-letter licenses are synthetic."""

from collections import Counter

from cinelake.llm.license_notices import standard_notices
from cinelake.llm.licenses import (
    MatchConfig,
    document_licenses,
    required_band_count,
    scan_licenses,
)
from tests.catalogues import make_df
from tests.compare import fetch, collect_rows, sorted_rows
from tests.llm.corpora import documents, replace_words, make_edge_case_rows, random_text

TEMPLATES_SCHEMA = "license string, text string"


def test_identifies_every_standard_notice_at_any_offset(spark):
    cases = [
        (name, text, n) for name, text in standard_notices() for n in (0, 5, 14, 31)
    ]
    texts = (
        f"{random_text(len(text), n)}\n{text.upper()}. {random_text(1, n)}"
        for _, text, n in cases
    )
    rows = list(enumerate(texts))
    actual = sorted_rows(scan_licenses(documents(spark, rows)).drop("matches"))
    assert actual == [(doc_id, [name]) for doc_id, (name, _, _) in enumerate(cases)]


def test_containment_matches_reference_for_any_block_size(spark):
    def get_shingles(text: str) -> set[tuple]:
        words = text.split()
        return set(zip(words, words[1:], words[2:]))

    templates = [
        (name, random_text(ord(name), n)) for name, n in zip("abcd", (12, 40, 90, 300))
    ]
    notices = [
        replace_words(text, n, n)
        for _, text in templates
        for n in (0, 1, 2, 3, 6, 7, 12)
    ]
    rows = [
        (n, f"{random_text(n, 3 * n)} {notice} {random_text(-n, 50)}")
        for n, notice in enumerate(notices)
    ]
    expected = {
        (doc_id, name, containment)
        for doc_id, text in rows
        for name, template in templates
        if (
            containment := len(get_shingles(text) & get_shingles(template))
            / len(get_shingles(template))
        )
        >= 0.8
    }
    templates_df = make_df(
        spark,
        [*templates, templates[0], (None, "a b c"), ("e", None)],
        TEMPLATES_SCHEMA,
    )
    for block_bytes in (500, 10**6):
        result_df = scan_licenses(
            documents(spark, rows), templates_df, MatchConfig(block_bytes=block_bytes)
        )
        matches = result_df.selectExpr("doc_id", "inline(matches)")
        actual = collect_rows(matches.select("doc_id", "license", "containment"))
        assert Counter(actual) == Counter(expected)


def test_preserves_edge_case_rows_and_scans_long_documents_fully(spark):
    long_row = (
        1,
        f"{random_text(1, 50_000)} All rights reserved. Released under the MIT license!",
    )
    rows = [*make_edge_case_rows(), long_row, long_row]
    actual = collect_rows(scan_licenses(documents(spark, rows)))
    assert Counter(doc_id for doc_id, *_ in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    matches = [
        (50_000, 50_002, "All-Rights-Reserved", 1.0, 1),
        (50_004, 50_007, "MIT", 1.0, 2),
    ]
    assert [row for row in actual if row[1]] == [
        (1, ["All-Rights-Reserved", "MIT"], matches)
    ] * 2


def test_reports_all_licenses_sharing_a_notice(spark):
    templates = make_df(
        spark,
        [("b", "free as air"), ("a", "Free, as air"), ("c", "air")],
        TEMPLATES_SCHEMA,
    )
    docs = documents(spark, [(1, "free as air"), (2, "air")])
    assert sorted_rows(scan_licenses(docs, templates).drop("matches")) == [
        (1, ["a", "b"]),
        (2, []),
    ]


def test_empty_tables(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    docs = documents(spark, [(1, "All rights reserved")])
    assert collect_rows(scan_licenses(docs, make_df(spark, [], TEMPLATES_SCHEMA))) == [
        (1, [], [])
    ]


def test_required_band_count_is_minimal():
    n_bands = required_band_count(0.2, 1e-6)
    assert (1 - 0.2**2) ** n_bands <= 1e-6 < (1 - 0.2**2) ** (n_bands - 1)


def test_sample_data_detections_match_license_mentions(spark, sample_dir):
    mentions_license = (
        "regexp_matches(text, '[Ll]icensed under|MIT License|rights reserved')"
    )
    expected = fetch(
        sample_dir, f"SELECT doc_id, {mentions_license} FROM documents ORDER BY 1"
    )
    result_df = document_licenses(spark, sample_dir).selectExpr(
        "doc_id", "size(licenses) > 0"
    )
    assert sorted_rows(result_df) == expected
