"""Detect benchmark contamination in documents with approximate substring matching.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, every match
contains at least one segment unchanged, so an exact search for the segments has no false negatives.
Candidates are verified in two stages with the bit-parallel edit distance of Myers (1999). By the
same principle, some group of g adjacent segments has fewer than g edits. A group fits in a machine
word, so all candidates are first checked against their group in one vectorised pass. The few that
remain are checked against the full item. The search does not shuffle the documents.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.arrays import Ragged, word_stream
from cinelake.llm.searching import search_in_passes
from cinelake.llm.tables import read_table, sanitize_text

_MATCH_ARROW_TYPE = pa.struct(
    [("item_id", pa.int64()), ("n_edits", pa.int64()), ("n_chars", pa.int64())]
)
_MATCHES_SCHEMA = "array<struct<item_id: long, n_edits: long, n_chars: long>>"
_PIECES_PER_GROUP = 3
_WORD_BITS = 64


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching settings. A match allows up to ``percent`` edits per 100 item characters.

    Case and whitespace are normalised before matching. Items shorter than ``min_chars`` are skipped
    because they cause false positives. ``block_bytes`` is the size of the item block searched in
    each pass over the documents; it bounds task memory and does not affect the result.
    """

    percent: int = 10
    min_chars: int = 20
    block_bytes: int = 2 * 1024 * 1024


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Search each row's full ``text`` and return ``doc_id``, ``contaminated`` and ``matches``.

    ``items`` must have ``item_id`` and ``text`` columns. Matches are sorted, and each holds the
    item's id, its length and its minimum edit distance to any substring of the document. Null or
    empty texts have no matches, and an empty ``items`` produces none. Duplicate items count once.
    Duplicate documents and null ids are processed normally, and other columns are ignored.
    """
    results = _search(docs.select("doc_id", "text"), items, tolerance)
    return results.select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows that ``find_benchmark_items`` flags as contaminated, preserving all columns."""
    return _search(docs, items, tolerance).where(F.size("matches") == 0).select("row.*")


def _search(docs: DataFrame, items: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    patterns = items.select("item_id", sanitize_text().alias("text"))
    build_index = partial(_ItemIndex, tolerance=tolerance)
    return search_in_passes(
        docs, patterns, build_index, _MATCHES_SCHEMA, tolerance.block_bytes
    )


def _normalise(texts: list[str]) -> str:
    """Lowercase and join the texts, with a space after each word and a newline after each text."""
    lowercased = pa.array([text.lower() for text in texts], pa.string())
    return word_stream(Ragged.of_strings(lowercased)).values.tobytes().decode()


def _low_bytes(text: str) -> np.ndarray:
    """Return the low byte of each code point. Collisions only add candidates to verify."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint8)


class _ItemIndex:
    """Aho-Corasick index that finds all segments of a block of items in a single pass."""

    def __init__(self, items: list[tuple[int, str]], tolerance: MatchTolerance):
        texts = (
            text.rstrip(" ")
            for text in _normalise([text for _, text in items]).split("\n")
        )
        self.items = [
            (item_id, text, len(text) * tolerance.percent // 100)
            for (item_id, _), text in zip(items, texts)
            if len(text) >= max(tolerance.min_chars, 1)
        ]
        groups, postings = [], defaultdict(list)
        for item_idx, (_, text, max_edits) in enumerate(self.items):
            bounds = [
                len(text) * segment // (max_edits + 1)
                for segment in range(max_edits + 2)
            ]
            n_groups = -(-(max_edits + 1) // _PIECES_PER_GROUP)
            for first, last in pairwise(
                (max_edits + 1) * g // n_groups for g in range(n_groups + 1)
            ):
                group = text[bounds[first] : bounds[last]][:_WORD_BITS]
                for start, end in pairwise(bounds[first : last + 1]):
                    posting = (
                        item_idx,
                        end,
                        len(groups),
                        end - bounds[first],
                        len(group),
                        last - first - 1,
                    )
                    postings[text[start:end]].append(posting)
                groups.append(group)

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for segment_id, segment in enumerate(postings):
            self.automaton.add_word(segment, segment_id)
        self.automaton.make_automaton()
        table = np.array(
            list(chain.from_iterable(postings.values())), np.int64
        ).reshape(-1, 6)
        self.uses = Ragged.of_lengths(
            table, np.array(list(map(len, postings.values())), np.int64)
        )
        self.group_masks = np.zeros((len(groups), 256), np.uint64)
        for masks, group in zip(self.group_masks, groups):
            np.bitwise_or.at(
                masks, _low_bytes(group), 1 << np.arange(len(group), dtype=np.uint64)
            )

    def search(self, texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in Ragged.of_strings(texts).chunks():
            yield pa.array(
                self._matches(_normalise(chunk.to_strings())),
                pa.list_(_MATCH_ARROW_TYPE),
            )

    def _matches(self, joined_text: str) -> list[list[tuple]]:
        texts = joined_text.split("\n")[:-1]
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        item_indices, ends, offsets = self._candidates(joined_text)
        doc_indices = np.searchsorted(starts, ends - 1, "right") - 1
        candidates = defaultdict(set)
        for doc_idx, item_idx, offset in zip(
            doc_indices, item_indices, (offsets - starts[doc_indices]).tolist()
        ):
            candidates[doc_idx, item_idx].add(offset)

        matches = [[] for _ in texts]
        for (doc_idx, item_idx), offsets in candidates.items():
            item_id, pattern, max_edits = self.items[item_idx]
            n_edits = _min_edit_distance_near(
                pattern, texts[doc_idx], sorted(offsets), max_edits
            )
            if n_edits <= max_edits:
                matches[doc_idx].append((item_id, n_edits, len(pattern)))
        return matches

    def _candidates(
        self, joined_text: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, end offset and implied item start of hits whose group matches."""
        hits = self.automaton.iter(joined_text) if self.items else ()
        last_positions, segment_ids = (
            np.fromiter(chain.from_iterable(hits), np.int64).reshape(-1, 2).T
        )
        postings = self.uses.take(segment_ids)
        ends = np.repeat(last_positions + 1, postings.lengths)
        item_indices, end_in_item, group_ids, end_in_group, lengths, max_edits = (
            postings.values.T
        )
        window_starts = ends - end_in_group - max_edits
        n_edits = self._group_edits(
            _low_bytes(joined_text), window_starts, group_ids, lengths, max_edits
        )
        is_candidate = n_edits <= max_edits
        return (
            item_indices[is_candidate],
            ends[is_candidate],
            (ends - end_in_item)[is_candidate],
        )

    def _group_edits(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        group_ids: np.ndarray,
        lengths: np.ndarray,
        max_edits: np.ndarray,
    ) -> np.ndarray:
        """Vectorised ``substring_edit_distance`` for short patterns, each in its own text window."""
        row_offsets = 256 * group_ids
        last_bit = (lengths - 1).astype(np.uint64)
        v_neg = np.zeros(len(starts), np.uint64)
        v_pos = ~v_neg
        distance = lengths.astype(np.uint64)
        min_distance = distance.copy()
        for step in range((lengths + 2 * max_edits).max(initial=0)):
            match_mask = self.group_masks.take(
                row_offsets + text.take(starts + step, mode="clip")
            )
            v_pos, v_neg, h_pos, h_neg = _myers_step(match_mask, v_pos, v_neg)
            distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
            np.minimum(min_distance, distance, out=min_distance)
        return min_distance


def _myers_step[Bits: (int, np.ndarray)](
    match_mask: Bits, v_pos: Bits, v_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance an edit distance column, encoded as +1 and -1 vertical deltas, by one character.

    Returns the new vertical delta bit vectors, followed by the +1 and -1 horizontal deltas.
    """
    diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diagonal | v_pos)
    h_neg = v_pos & diagonal
    return h_neg << 1 | ~(diagonal | h_pos << 1), h_pos << 1 & diagonal, h_pos, h_neg


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    if pattern in text:
        return 0
    masks = defaultdict(int)
    for position, char in enumerate(pattern):
        masks[char] |= 1 << position
    all_bits = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg = all_bits, 0
    min_distance = distance = len(pattern)
    for char in text:
        v_pos, v_neg, h_pos, h_neg = _myers_step(masks[char], v_pos, v_neg)
        v_pos, v_neg = v_pos & all_bits, v_neg & all_bits
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def _min_edit_distance_near(
    pattern: str, text: str, offsets: list[int], max_edits: int
) -> int:
    """Return the minimum edit distance in windows around the sorted candidate start ``offsets``.

    Overlapping windows are merged to avoid scanning the same text twice.
    """
    windows = []
    for offset in offsets:
        start, end = max(offset - max_edits, 0), offset + len(pattern) + max_edits
        if windows and start <= windows[-1][1]:
            start = windows.pop()[0]
        windows.append((start, end))
    return min(
        substring_edit_distance(pattern, text[start:end]) for start, end in windows
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact and approximate benchmark matches for every document."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, items)
