"""Test that language model scores match reference word counts and form a valid distribution."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm import context_mixing, language_model
from cinelake.llm.arrays import Ragged, lower_ascii, token_spans, word_stream
from cinelake.llm.context_mixing import (
    ContextLayout,
    Predictors,
    code_lengths,
    odds_from_counts,
)
from cinelake.llm.language_model import LanguageModel, language_model_scores
from tests.compare import fetch, collect_rows, sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, random_text, split_words

TRAINING_ROWS = [(n, random_text(n, 200)) for n in range(200)] + make_edge_case_rows()
CONTEXTS = ContextLayout(16)


def tokenize(text: str | None) -> list[str]:
    return [*split_words(text, lower=True), ""]


def score_by_frequency(text: str | None, counts: Counter) -> tuple[int, int, float]:
    tokens = tokenize(text)
    total = counts.total() + len(counts) + 1
    log_probability = sum(math.log10((counts[token] + 1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), log_probability


def build_word_stream(texts: list[str]) -> Ragged:
    return word_stream(Ragged.of_strings(pa.array(texts)))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.learn(documents(spark, TRAINING_ROWS), CONTEXTS.table_bits)


@pytest.fixture(scope="module")
def odds() -> Predictors:
    counts = np.zeros(16 * CONTEXTS.first_slots[-1], np.uint32)
    CONTEXTS.count(build_word_stream([random_text(n, 200) for n in range(200)]), counts)
    return Predictors(CONTEXTS, odds_from_counts(counts))


@pytest.mark.parametrize("frequent_words", [0, 500, 10**6])
def test_unigram_scores_match_reference_for_any_broadcast_size(
    spark, model, frequent_words
):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    rows = [(1, f"{random_text(999).upper()} unheard of"), *make_edge_case_rows()]
    scores = model.score(documents(spark, rows), frequent_words)
    actual = sorted(collect_rows(scores.select("n_tokens", "n_known", "base_score")))
    assert np.allclose(
        actual, sorted(score_by_frequency(text, counts) for _, text in rows), rtol=1e-10
    )


@pytest.mark.parametrize("frequent_words", [0, 10**6])
def test_interpolates_unigram_probabilities_whether_broadcast_or_joined(
    spark, model, frequent_words
):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    prob_by_token = {
        token: 0.25 * (n - 0.75) / model.n_tokens for token, n in counts.items()
    }
    text = f"{random_text(999)} Unheard of"
    stream = lower_ascii(build_word_stream([text]))
    context_probs = 2 ** -code_lengths(
        stream, model.predictors.value, token_spans(stream)[0]
    )
    unigram_probs = [prob_by_token.get(token, 0) for token in tokenize(text)]
    expected = np.log10(
        (1 - sum(prob_by_token.values())) * context_probs + unigram_probs
    ).sum()
    (row,) = model.score(documents(spark, [(1, text)]), frequent_words).collect()
    assert row.score == pytest.approx(expected, rel=1e-6)


def test_word_counts_compensate_for_hash_collisions(spark):
    small_model = LanguageModel.learn(documents(spark, TRAINING_ROWS), table_bits=8)
    held_out = documents(spark, [(1, random_text(999, 500))])
    context_only = small_model.score(held_out, frequent_words=0, count_share=0).first()
    (bits,) = code_lengths(
        lower_ascii(build_word_stream([random_text(999, 500)])),
        small_model.predictors.value,
    )
    assert context_only.score == pytest.approx(-bits * math.log10(2))
    assert (
        small_model.score(held_out).first().bits_per_byte
        < 0.75 * context_only.bits_per_byte
    )


def test_odds_are_independent_of_partitioning_and_fan_in(spark, model, monkeypatch):
    monkeypatch.setattr(language_model, "_FAN_IN", 2)
    retrained = LanguageModel.learn(
        documents(spark, TRAINING_ROWS).repartition(7), CONTEXTS.table_bits
    )
    assert np.array_equal(retrained.predictors.value.odds, model.predictors.value.odds)


def test_next_byte_probabilities_sum_to_one(odds):
    context = build_word_stream([random_text(999, 30)]).values[:-3]
    continuations = np.concatenate([[*context, byte] for byte in range(256)]).astype(
        np.uint8
    )
    lengths = [len(context)] + [len(context) + 1] * 256
    texts = Ragged.of_lengths(np.concatenate([context, continuations]), lengths)
    bits = code_lengths(texts, odds)
    assert np.sum(2 ** (bits[0] - bits[1:])) == pytest.approx(1, abs=1e-3)


def test_code_length_is_independent_of_batching(odds):
    texts = [random_text(900, 5), "", random_text(901, 3_000), "é"]
    unbatched_bits = [
        code_lengths(build_word_stream([text]), odds)[0] for text in texts
    ]
    assert code_lengths(build_word_stream(texts), odds) == pytest.approx(
        unbatched_bits, rel=1e-6
    )


def test_code_length_is_lower_for_unshuffled_text_and_with_online_learning(
    odds, monkeypatch
):
    text = random_text(999, 2_000)
    texts = build_word_stream([text, "".join(random.Random(0).sample(text, len(text)))])
    adaptive_bits = code_lengths(texts, odds)
    assert adaptive_bits[0] < adaptive_bits[1] / 2
    monkeypatch.setattr(context_mixing, "_MIXER_RATE", 1e-12)
    monkeypatch.setattr(context_mixing, "_CORRECTION_RATE", 1e-12)
    assert (adaptive_bits < code_lengths(texts, odds)).all()


def test_empty_training_set_yields_uniform_distribution(spark):
    empty_model = LanguageModel.learn(documents(spark, []), table_bits=10)
    (row,) = empty_model.score(documents(spark, [(1, None)])).collect()
    assert row == (1, 1, 0, 0.0, pytest.approx(-8 * math.log10(2)), pytest.approx(8))
    assert empty_model.score(documents(spark, [])).count() == 0


def test_sample_data_is_scored_using_training_split(spark, sample_dir):
    rows = fetch(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows
    }
    counts = Counter(
        token for n, text in rows if not is_held_out[n] for token in tokenize(text)
    )
    scores = sorted_rows(language_model_scores(spark, sample_dir))
    for (doc_id, text), score in zip(rows, scores, strict=True):
        n_tokens, n_known, base_score = score_by_frequency(text, counts)
        expected = (
            doc_id,
            is_held_out[doc_id],
            n_tokens,
            n_known,
            counts.total(),
            pytest.approx(base_score),
        )
        assert score[:6] == expected
    assert np.median([score[-1] for score in scores if score[1]]) < 2.5
