"""End-to-end tests for the corpus pipeline, with known bad rows for each filter stage."""

import pytest

import corpus_pipeline
from tests.catalogues import make_df
from tests.compare import collect_rows
from tests.llm.corpora import (
    ITEMS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    replace_words,
    junk,
    make_edge_case_rows,
    random_text,
    unpack_ids,
)

CLEAN_ROWS = [(n, random_text(n, 120)) for n in range(1, 200)]
BENCHMARK_ITEM = random_text(777, 30)
BAD_ROWS_BY_STAGE = {
    "quality_classifier": [(n, junk(n)) for n in range(200, 260)],
    "quality_rules": [(300, random_text(300, 40))],
    "near_duplicates": [
        (400, CLEAN_ROWS[0][1]),
        (401, replace_words(CLEAN_ROWS[1][1], 1, 0)),
    ],
    "decontamination": [
        (
            500,
            f"{random_text(500)} {BENCHMARK_ITEM[:50]}x{BENCHMARK_ITEM[52:]} {random_text(501)}",
        )
    ],
}


@pytest.fixture
def write_folder(spark, tmp_path):
    def write(rows: list[tuple], labels: list[tuple], items: list[tuple]) -> str:
        documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        make_df(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        make_df(spark, items, ITEMS_SCHEMA).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_drops_bad_rows_at_each_stage_and_packs_clean_rows(
    spark, write_folder, plain_ids, monkeypatch
):
    rows = [
        *CLEAN_ROWS,
        CLEAN_ROWS[5],
        *make_edge_case_rows(),
        *(row for bad_rows in BAD_ROWS_BY_STAGE.values() for row in bad_rows),
    ]
    folder = write_folder(
        rows, [(n, int(n < 200)) for n in range(250)], [(1, BENCHMARK_ITEM), (2, None)]
    )
    input_ids = []

    def spy_on(stage):
        def run_stage(session, docs, data_dir):
            assert docs.dtypes == documents(spark, []).dtypes
            input_ids.append(
                {
                    doc_id
                    for (doc_id,) in collect_rows(docs.where("doc_id > 0")[["doc_id"]])
                }
            )
            return stage(session, docs, data_dir)

        return run_stage

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = (
        corpus_pipeline.run(spark, folder).where("doc_id > 0").select("doc_id", "ids")
    )

    for (name, _), before, after in zip(stages, input_ids, input_ids[1:]):
        assert before - after == {doc_id for doc_id, _ in BAD_ROWS_BY_STAGE[name]}
    packed = sorted((doc_id, unpack_ids(ids)) for doc_id, ids in collect_rows(pieces))
    assert packed == [(doc_id, plain_ids(text)) for doc_id, text in CLEAN_ROWS]


def test_empty_input_returns_no_sequences(spark, write_folder):
    assert corpus_pipeline.run(spark, write_folder([], [], [])).count() == 0
