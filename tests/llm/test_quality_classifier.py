"""Test the subword quality classifier on held-out data and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm import quality_classifier
from cinelake.llm.arrays import Ragged
from cinelake.llm.quality_classifier import (
    SubwordClassifier,
    TrainingConfig,
    drop_low_quality,
)
from cinelake.llm.tables import read_table
from tests.catalogues import make_df
from tests.compare import fetch, collect_rows, sorted_rows
from tests.llm.corpora import (
    LABELS_SCHEMA,
    documents,
    junk,
    make_edge_case_rows,
    random_text,
)

FAST_TRAINING = TrainingConfig(n_steps=15_000)


@pytest.fixture(scope="module")
def model(spark) -> SubwordClassifier:
    rows = [(n, junk(n) if n % 4 == 0 else random_text(n)) for n in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (5, 0),
        (999, 0),
        (-1, 1),
        (-8, 1),
    ]
    labels = make_df(
        spark,
        [(n, int(n % 4 > 0)) for n in range(400)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return SubwordClassifier.fit(
        documents(spark, rows + make_edge_case_rows()), labels, how=FAST_TRAINING
    )


def test_drops_only_low_quality_rows_from_unseen_data(spark, model):
    docs = documents(
        spark, [(n, junk(n) if n % 2 else random_text(n)) for n in range(1000, 1060)]
    )
    assert sorted_rows(drop_low_quality(docs, model)) == sorted_rows(
        docs.where("doc_id % 2 = 0")
    )


def test_score_matches_softmax_of_per_document_mean_embedding(spark, model):
    def compute_expected_score(text: str | None) -> float:
        texts = Ragged.of_strings(pa.array([text or ""]))
        feature_groups = quality_classifier.text_features(
            texts, FAST_TRAINING.bucket_bits
        )
        embeddings = model.embeddings[
            np.concatenate([group.values for group in feature_groups])
        ]
        exp_logits = np.exp(
            embeddings.mean(axis=0, dtype=float) @ model.weights + model.bias
        )
        return exp_logits[1] / exp_logits.sum()

    scores = collect_rows(
        documents(spark, make_edge_case_rows()).select("text", model.score())
    )
    assert len(scores) == len(make_edge_case_rows())
    assert [score for _, score in scores] == pytest.approx(
        [compute_expected_score(t) for t, _ in scores], abs=1e-5
    )


def test_long_text_is_scored_without_truncation(spark, model):
    docs = documents(spark, [(1, f"{random_text(1, 5_000)} {junk(3, 50_000)}")])
    assert drop_low_quality(docs, model).count() == 0


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [(n, f"{n:010}") for n in range(100)] * 2)
    labels = make_df(spark, [(n, n % 2) for n in range(100)], "doc_id long, label int")
    row_limited = quality_classifier.draw_sample(
        docs, labels, TrainingConfig(max_rows=7)
    )
    byte_limited = quality_classifier.draw_sample(
        docs.repartition(5), labels, TrainingConfig(max_bytes=75)
    )
    assert len(row_limited) == 7 and row_limited == byte_limited


def test_empty_training_set_yields_scores_of_one_half(spark):
    empty_model = SubwordClassifier.fit(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert set(
        collect_rows(
            documents(spark, make_edge_case_rows()).select(empty_model.score())
        )
    ) == {(0.5,)}
    assert (
        drop_low_quality(
            documents(spark, [(1, "tie")]), empty_model, min_score=0.5
        ).count()
        == 1
    )
    assert drop_low_quality(documents(spark, []), empty_model).count() == 0


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_held_out_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flip_held_out_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scores = sorted_rows(quality_classifier.quality_scores(spark, sample_dir))
    assert scores == sorted_rows(
        quality_classifier.quality_scores(spark, str(tmp_path))
    )
    true_labels = dict(fetch(sample_dir, "SELECT doc_id, quality FROM labels"))
    is_correct = [
        true_labels[n] == label
        for n, held_out, _, label in scores
        if held_out and n in true_labels
    ]
    assert np.mean(is_correct) >= 0.97
