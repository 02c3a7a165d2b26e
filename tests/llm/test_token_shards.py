"""Test that token shards round-trip exactly and that searches match the decoded tokens."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from cinelake.llm.token_shards import TokenShards, stored_token_ids, write_token_shards
from cinelake.llm.wavelet import WaveletMatrix
from tests.compare import fetch, collect_rows, sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, random_text, unpack_ids


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 3000])
@pytest.mark.parametrize("n_symbols", [1, 2, 300, 2**16, 2**20])
def test_wavelet_matrix_queries_match_source_array(size, n_symbols):
    rng = np.random.default_rng(size)
    symbols = rng.choice(rng.integers(0, n_symbols, 20), size)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(symbols).to_bytes(), size)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == symbols.tolist()
    )
    for symbol in [*symbols[:3].tolist(), 0, -1, 2**21]:
        assert (
            matrix.occurrences(symbol).tolist()
            == np.flatnonzero(symbols == symbol).tolist()
        )
        start, end = size // 3, size // 2
        assert matrix.count(symbol, start, end) == np.sum(symbols[start:end] == symbol)


def test_corpus_round_trip_and_search(spark, vocabulary, plain_ids, tmp_path):
    rows = (
        [(n * 7 % 101, random_text(n, n)) for n in range(101)]
        + make_edge_case_rows()
        + [(5, "hot")] * 300
    )
    write_token_shards(
        documents(spark, rows), str(tmp_path), vocabulary, shard_tokens=1000
    )
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 10

    corpus = TokenShards(spark, str(tmp_path))
    stored_rows = sorted(collect_rows(corpus.documents()), key=lambda row: row[1])
    doc_ids, starts, lengths, ids = zip(*stored_rows)
    expected = Counter((doc_id, *plain_ids(text)) for doc_id, text in rows)
    assert (
        Counter(
            (doc_id, *unpack_ids(packed_ids))
            for doc_id, packed_ids in zip(doc_ids, ids)
        )
        == expected
    )
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert starts == (0, *accumulate(lengths[:-1]))

    tokens = [
        (start + offset, doc_id, offset, token)
        for doc_id, start, _, packed_ids in stored_rows
        for offset, token in enumerate(unpack_ids(packed_ids))
    ]
    query_tokens = [2, tokens[-5][3], 50_000]
    assert (
        sorted_rows(corpus.tokens_between(len(tokens) - 2500, 10**9)) == tokens[-2500:]
    )
    assert sorted_rows(corpus.occurrences(query_tokens)) == [
        row for row in tokens if row[3] in query_tokens
    ]
    counts = Counter(row[3] for row in tokens)
    assert dict(collect_rows(corpus.counts(query_tokens))) == {
        token: counts[token] for token in query_tokens
    }


def test_writes_empty_corpus_and_rejects_overwrite(spark, vocabulary, tmp_path):
    corpus = write_token_shards(documents(spark, []), str(tmp_path), vocabulary)
    assert corpus.documents().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents(spark, []), str(tmp_path), vocabulary)


def test_sample_data_checksums_match_reference_encoding(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in fetch(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_rows(stored_token_ids(spark, sample_dir)) == expected
