"""Detect license notices in documents using MinHash LSH over sliding windows.

Templates are bucketed by length. For each bucket, texts are split into windows with 50% overlap,
sized so that any notice in the bucket fits entirely within one. This gives a lower bound on the
Jaccard similarity between a template and a window that contains it, and each bucket uses enough
bands to make a collision almost certain at that similarity. Every candidate is verified by counting
the template's shingles in the window. The search does not shuffle the documents.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import arrays
from cinelake.llm.arrays import Ragged
from cinelake.llm.license_notices import standard_notices
from cinelake.llm.searching import search_in_passes
from cinelake.llm.tables import read_table, sanitize_text

_MATCH_ARROW_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "license": pa.string(),
        "containment": pa.float64(),
        "n_shingles": pa.int64(),
    }
)
_MATCHES_SCHEMA = (
    "array<struct<first_word: long, last_word: long, license: string, containment: double, "
    "n_shingles: long>>"
)
_ROWS_PER_BAND = 2
_PREFILTER_BITS = 22
_HASHES_PER_BATCH = 1 << 20

# Byte lookup table that lowercases ASCII letters and maps non-alphanumeric ASCII to spaces.
_NORMALISATION_TABLE = np.frombuffer(
    re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. A window must contain ``percent``% of a template's distinct shingles.

    ``miss_probability`` bounds the LSH false negative rate for such a window. ``block_bytes`` is
    the size of the template block searched in each pass over the documents; it bounds task memory.
    """

    shingle_words: int = 3
    percent: int = 80
    miss_probability: float = 1e-6
    block_bytes: int = 1024 * 1024


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id``, sorted ``licenses`` and ``matches``.

    ``templates`` must have ``license`` and ``text`` columns, and defaults to the standard notices.
    Words are alphanumeric runs, compared ignoring ASCII case, and each match reports the zero-based
    positions of its first and last word. When notices for several licenses match the same span,
    ``licenses`` includes only the best match and any ties. Null or empty texts have no matches.
    Templates with a null license or shorter than one shingle are skipped, and duplicates count once.
    Duplicate documents and null ids are processed normally, and other columns are ignored.
    """
    if templates is None:
        notices = pa.table(list(zip(*standard_notices())), ["license", "text"])
        templates = docs.sparkSession.createDataFrame(notices)
    patterns = templates.dropna(subset="license").select(
        "license", sanitize_text().alias("text")
    )
    build_index = partial(_TemplateIndex, matching=matching)
    results = search_in_passes(
        docs.select("doc_id", "text"),
        patterns,
        build_index,
        _MATCHES_SCHEMA,
        matching.block_bytes,
    )
    licenses = F.sort_array(
        F.array_distinct(F.filter("matches", _is_best_match)["license"])
    )
    return results.select("row.doc_id", licenses.alias("licenses"), "matches")


def _is_best_match(match: Column) -> Column:
    def is_better_match(other: Column) -> Column:
        midpoint = (match["first_word"] + match["last_word"]) / 2
        score, other_score = (
            F.array(m["containment"], m["n_shingles"]) for m in (match, other)
        )
        return midpoint.between(other["first_word"], other["last_word"]) & (
            other_score > score
        )

    return ~F.exists("matches", is_better_match)


def _normalised_word_hashes(texts: Ragged) -> Ragged:
    return arrays.word_hashes(
        arrays.word_stream(texts.holding(_NORMALISATION_TABLE.take(texts.values)))
    )


@dataclass(frozen=True, eq=False)
class _Template:
    license: str
    shingles: frozenset[int]


class _TemplateIndex:
    def __init__(self, templates: list[tuple[str, str]], matching: MatchConfig):
        self.matching = matching
        words = _normalised_word_hashes(
            Ragged.of_strings(pa.array([text for _, text in templates]))
        )
        shingles = arrays.shingle_hashes(words, matching.shingle_words)
        by_stride = defaultdict(list)
        for (license_id, _), n_words, hashes in zip(templates, words.lengths, shingles):
            if n_words >= matching.shingle_words:
                # Pad the template length by 25% to allow for inserted words.
                stride = 1 << (len(hashes) + len(hashes) // 4 - 1).bit_length()
                by_stride[max(stride, 2)].append(
                    _Template(license_id, frozenset(hashes.tolist()))
                )
        self.classes = [_BandIndex(*bucket, matching) for bucket in by_stride.items()]

    def search(self, texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in Ragged.of_strings(texts).chunks():
            shingles = arrays.shingle_hashes(
                _normalised_word_hashes(chunk), self.matching.shingle_words
            )
            yield pa.array(self._matches(shingles), pa.list_(_MATCH_ARROW_TYPE))

    def _matches(self, shingles: Ragged) -> list[list[tuple]]:
        """Return the best match per document and template, breaking ties by earliest position."""
        best = {}
        for band_index in self.classes:
            for doc_idx, start, template in band_index.collisions(shingles):
                window = shingles[doc_idx][
                    start : start + 2 * band_index.stride
                ].tolist()
                shared = template.shingles.intersection(window)
                if 100 * len(shared) >= self.matching.percent * len(template.shingles):
                    positions = [
                        pos
                        for pos, shingle in enumerate(window, start)
                        if shingle in shared
                    ]
                    sort_key = (
                        -len(shared),
                        positions[0],
                        positions[-1] + self.matching.shingle_words - 1,
                    )
                    best[doc_idx, template] = min(
                        sort_key, best.get((doc_idx, template), sort_key)
                    )
        matches = [[] for _ in range(len(shingles))]
        for (doc_idx, template), (neg_n_shared, first, last) in best.items():
            n_shingles = len(template.shingles)
            matches[doc_idx].append(
                (first, last, template.license, -neg_n_shared / n_shingles, n_shingles)
            )
        return matches


class _BandIndex:
    """LSH index for templates that fit in half of a window of ``2 * stride`` shingles."""

    def __init__(self, stride: int, templates: list[_Template], matching: MatchConfig):
        self.stride, self.templates = stride, templates
        min_shingles = min(len(template.shingles) for template in templates)
        self.min_shared = ceil(min_shingles * matching.percent / 100)
        min_similarity = self.min_shared / (2 * stride + min_shingles - self.min_shared)
        self.n_bands = required_band_count(min_similarity, matching.miss_probability)
        self.multipliers = (
            arrays.mix64(np.arange(1, 1 + self.n_bands * _ROWS_PER_BAND)) | 1
        )

        shingle_sets = [
            np.fromiter(template.shingles, np.uint64) for template in templates
        ]
        keys = np.concatenate(
            [self._band_keys(shingles[None]) for shingles in shingle_sets]
        ).ravel()
        order = np.argsort(keys)
        self.keys, self.owners = keys[order], order // self.n_bands
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[np.concatenate(shingle_sets) >> (64 - _PREFILTER_BITS)] = True

    def collisions(self, shingles: Ragged) -> Iterator[tuple[int, int, _Template]]:
        """Yield (document index, window offset in the document, template) per LSH candidate."""
        doc_indices, starts, ends = self._windows(shingles)
        batch_size = max(_HASHES_PER_BATCH // len(self.multipliers), 1)
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            positions = starts[batch, None] + np.arange(2 * self.stride)
            positions = np.minimum(positions, ends[batch, None] - 1)
            keys = self._band_keys(shingles.values[positions]).ravel()
            low, high = (
                np.searchsorted(self.keys, keys, side) for side in ("left", "right")
            )
            window_indices = batch_start + np.repeat(
                np.arange(len(keys)) // self.n_bands, high - low
            )
            template_indices = self.owners[arrays.concat_ranges(low, high - low)]
            for pair in np.unique(
                window_indices * len(self.templates) + template_indices
            ).tolist():
                window_idx, template_idx = divmod(pair, len(self.templates))
                doc_idx = int(doc_indices[window_idx])
                yield doc_idx, int(
                    starts[window_idx] - shingles.starts[doc_idx]
                ), self.templates[template_idx]

    def _windows(self, shingles: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, start and end of each candidate window. Windows sharing too few
        shingles with the union of the templates cannot match, so they are pruned before hashing.
        """
        is_hit = self.sieve.take(
            (shingles.values >> (64 - _PREFILTER_BITS)).view(np.int64)
        )
        hits = np.flatnonzero(is_hit)
        doc_indices = np.searchsorted(shingles.bounds, hits, "right") - 1
        aligned_starts = hits - (hits - shingles.starts[doc_indices]) % self.stride
        starts = np.union1d(
            aligned_starts,
            np.maximum(aligned_starts - self.stride, shingles.starts[doc_indices]),
        )
        doc_indices = np.searchsorted(shingles.bounds, starts, "right") - 1
        ends = np.minimum(starts + 2 * self.stride, shingles.bounds[doc_indices + 1])
        is_candidate = (
            np.searchsorted(hits, ends) - np.searchsorted(hits, starts)
            >= self.min_shared
        )
        return doc_indices[is_candidate], starts[is_candidate], ends[is_candidate]

    def _band_keys(self, shingle_sets: np.ndarray) -> np.ndarray:
        """Compute ``keys[set, band]`` from a matrix with one set per row, duplicates allowed."""
        signatures = np.full(
            (len(shingle_sets), len(self.multipliers)),
            np.iinfo(np.uint64).max,
            np.uint64,
        )
        for column in shingle_sets.T:
            np.minimum(signatures, column[:, None] * self.multipliers, out=signatures)
        return signatures.reshape(len(shingle_sets), _ROWS_PER_BAND, self.n_bands).sum(
            axis=1
        )


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the number of bands needed to meet ``miss_probability`` at this Jaccard similarity."""
    return ceil(log(miss_probability) / log(1 - similarity**_ROWS_PER_BAND))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for the standard license notices."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
