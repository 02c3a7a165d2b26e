"""Test that packing places every token exactly once in a near-minimal number of sequences."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm.packing import assemble_sequences, pack_documents, packed_documents
from cinelake.llm.packing_plan import (
    best_fit_decreasing,
    plan_sequences,
    solve_fractional,
)
from tests.compare import fetch, collect_rows, sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, random_text, unpack_ids


def cut(ids: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    ends = reversed(range(len(ids), 0, -capacity))
    return [(start := max(end - capacity, 0), ids[start:end]) for end in ends]


def count_tokens_per_sequence(pieces) -> Counter:
    """Return the token count per sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for sequence_id, offset, length in sorted_rows(
        pieces.select("sequence_id", "offset", "length")
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return token_counts


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=16))
def test_plan_satisfies_demand_exactly(counts):
    planned_counts = [0] * (len(counts) + 1)
    for pattern, n_sequences in plan_sequences(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts) and n_sequences > 0
        for length in pattern:
            planned_counts[length] += n_sequences
    assert planned_counts == [0, *counts]


def test_linear_program_uses_fewer_sequences_than_best_fit():
    # The optimum has no padding: 6,000 sequences of 51 + 26 + 23 and 3,000 of 27 + 27 + 23 + 23.
    demand = np.bincount([51, 27, 26, 23, 23] * 6_000, minlength=101)
    assert best_fit_decreasing(demand.tolist(), Counter()).total() == 11_000
    assert sum(solve_fractional(demand, 0.3).values()) == pytest.approx(9_000, rel=0.01)
    assert plan_sequences(demand).total() == 9_000


def test_packing_preserves_all_document_tokens(spark, vocabulary, plain_ids):
    rows = (
        [(n, random_text(n, n % 50)) for n in range(300)]
        + make_edge_case_rows()
        + [(7, "hot")] * 500
    )
    rows += [(1000 + n, " a" * n) for n in (62, 63, 64, 127, 128)]
    pieces = pack_documents(documents(spark, rows), vocabulary, capacity=64)
    expected = Counter(
        (doc_id, piece, start, len(ids), *ids)
        for doc_id, text in rows
        for piece, (start, ids) in enumerate(cut(plain_ids(text), 64))
    )
    packed_rows = collect_rows(pieces)
    assert Counter((*row[:4], *unpack_ids(row[4])) for row in packed_rows) == expected
    token_counts = count_tokens_per_sequence(pieces)
    assert max(token_counts.values()) == 64 and sorted(token_counts) == list(
        range(len(token_counts))
    )

    sequences = {row.sequence_id: row for row in assemble_sequences(pieces).collect()}
    for doc_id, _, _, length, ids, sequence_id, offset in packed_rows:
        sequence = sequences[sequence_id]
        assert sequence.ids[4 * offset : 4 * (offset + length)] == ids
        assert sequence.doc_ids[sequence.offsets.index(offset)] == doc_id


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).count() == 0


def test_sample_data_packing_is_near_optimal(spark, sample_dir, plain_ids):
    pieces = packed_documents(spark, sample_dir)
    expected = [
        (doc_id, piece, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, text in fetch(
            sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
        )
        for piece, (start, ids) in enumerate(cut(plain_ids(text), 1024))
    ]
    assert [row[:5] for row in sorted_rows(pieces)] == expected
    token_counts = count_tokens_per_sequence(pieces)
    assert (
        max(token_counts.values()) == 1024
        and len(token_counts) <= 1.005 * token_counts.total() / 1024
    )
