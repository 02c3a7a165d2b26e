"""Test text metrics against a Python reference and the error bound of the calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cinelake.llm.quality_rules import QualityRules, binomial_cdf, quality_rule_verdicts
from cinelake.llm.quality_signals import text_counts
from tests.catalogues import make_df
from tests.compare import fetch, physical_plan, collect_rows, sorted_rows
from tests.llm.corpora import (
    LABELS_SCHEMA,
    documents,
    junk,
    make_edge_case_rows,
    random_text,
    split_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def prose_with_symbols(seed: int, n_symbols: int) -> str:
    return f"{random_text(seed)} {'#' * n_symbols}"


def test_counts_and_base_rules_on_unlabeled_edge_cases(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = [
        *map(junk, range(3)),
        "a a a a",
        "a\n\na\n \n \na \nb\r\nb\r",
        "a b c " * 40_000,
        random_text(1, 49),
        random_text(1, 50),
        half_repeated,
        f"{half_repeated} {random_text(2, 1)}",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = documents(spark, rows)
    rules = QualityRules(docs, make_df(spark, [], LABELS_SCHEMA))
    actual = Counter(collect_rows(rules.verdicts().select("doc_id", *BASE_COLUMNS)))
    assert actual == Counter(
        (doc_id, *expected_base_metrics(text)) for doc_id, text in rows
    )
    assert sorted_rows(rules.kept_rows()) == sorted_rows(
        docs.where("doc_id IN (-6, 0, 1, 7, 8)")
    )


def test_calibrates_cutoffs_for_each_stratum_with_enough_labels(spark):
    # In "code", 1/6 of the high-quality texts are symbol-heavy. "few" repeats 20 distinct texts.
    rng, rows, true_labels = random.Random(0), [], {}
    for n in range(6_000):
        lang, true_labels[n] = (None, "code", "few")[n % 3], int(n % 4 > 0)
        is_noisy = not true_labels[n] or (lang == "code" and rng.random() < 1 / 6)
        n_symbols = is_noisy * (100 if lang == "few" else rng.randrange(50, 150))
        rows.append(
            (n, prose_with_symbols(n % 20 if lang == "few" else n, n_symbols), lang)
        )
    labels = [(n, true_labels[n]) for n in range(3_000)] + [
        (None, 0),
        (1, None),
        (1, 1),
        (3, 0),
    ]
    rules = QualityRules(documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA))

    rejected = Counter()
    for doc_id, is_kept in collect_rows(
        rules.verdicts().where("doc_id >= 3000").select("doc_id", "kept")
    ):
        rejected[rows[doc_id][2], true_labels[doc_id]] += not is_kept
    assert (rejected[None, 0], rejected[None, 1]) == (250, 0)
    assert rejected["code", 0] > 0 and rejected["code", 1] <= 0.05 * 750
    assert rejected["few", 0] == rejected["few", 1] == 0

    cutoffs = {row.stratum: row for row in rules.cutoffs.collect()}
    assert cutoffs.keys() == {None, "code"}
    assert cutoffs["code"].cutoffs["symbols"] > cutoffs[None].cutoffs["symbols"]
    assert 0 < cutoffs["code"].p_value <= 0.05 / 3


def test_binomial_cdf_matches_exact_values(spark):
    def exact_cdf(k: int, n: int) -> float:
        return float(
            Fraction(sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n)
        )

    cases = [(0, 1), (1, 1), (0, 90), (3, 200), (180, 5_000), (250, 5_000)]
    cdf_col = binomial_cdf(F.col("k"), F.col("n"), 0.05)
    actual = collect_rows(
        make_df(spark, [*cases, (5 * 10**7, 10**9)], "k long, n long").select(cdf_col)
    )
    assert [p for (p,) in actual[:-1]] == pytest.approx(
        [exact_cdf(*case) for case in cases], rel=1e-9
    )
    assert actual[-1][0] == pytest.approx(0.5, abs=1e-3)


def test_empty_input_returns_no_verdicts(spark):
    assert (
        QualityRules(documents(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA))
        .verdicts()
        .isEmpty()
    )


def test_sample_data_is_evaluated_without_python_udfs(spark, sample_dir):
    verdicts = quality_rule_verdicts(spark, sample_dir)
    counts = documents(spark, [(1, "a")]).select(text_counts())
    assert "Python" not in physical_plan(verdicts) + physical_plan(counts)
    rows = fetch(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    assert sorted_rows(verdicts.select("doc_id", *BASE_COLUMNS)) == [
        (n, *expected_base_metrics(t)) for n, t in rows
    ]
    true_labels = dict(fetch(sample_dir, "SELECT doc_id, quality FROM labels"))
    predictions = collect_rows(
        verdicts.where("NOT base_failed").select("doc_id", "kept")
    )
    confusion_matrix = Counter(
        (true_labels.get(doc_id), is_kept) for doc_id, is_kept in predictions
    )
    assert (
        confusion_matrix[0, False] > 0
        and confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    )
