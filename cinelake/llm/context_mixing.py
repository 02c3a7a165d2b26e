"""Logistic context mixing (Mahoney, 2005), vectorised over batches of texts.

Every bit of a ``word_stream`` is predicted from several hashed contexts: the last few bytes and
the current word prefix. Each context has one *slot* per nibble, holding the log-odds of its 15
binary decisions, estimated from corpus counts. A mixer takes their weighted sum, with a gate
selecting the weights by the evidence level of the long contexts. A final calibration stage
corrects the sum based on past errors. The mixer and correction are reset for each text and
trained online, so a text's probability does not depend on the other texts in its batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cinelake.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    SPACE,
    Ragged,
    sliding_uint64,
    mix64,
    concat_ranges,
)

ORDERS = (3, 4, 6)
N_PREDICTORS = len(ORDERS) + 1

# Index bits subtracted from the largest table size for each predictor. The word predictor is last.
_TABLE_BITS_REDUCTIONS = (2, 1, 0, 0)
# The gate buckets the slot counts of the last _N_GATING predictors by these thresholds.
_N_GATING = 3
_EVIDENCE_LEVELS = (1, 8, 64)
_N_LEVELS = len(_EVIDENCE_LEVELS) + 1
_N_GATES = _N_LEVELS**_N_GATING

_PSEUDO_COUNT = 0.25
_LOG_ODDS_UNIT = 1 / 12
_INITIAL_WEIGHT = 0.28
_MIXER_RATE, _CORRECTION_RATE = 0.003, 0.02
_N_CORRECTIONS, _MAX_LOG_ODDS = 25, 12
# Initial and maximum bytes between parameter updates. Batching updates keeps steps vectorised.
_FIRST_STEP, _LONGEST_STEP = 32, 8192

# For each of a nibble's four bits: its shift, and its node in a 1-indexed binary tree.
_SHIFTS = np.array([3, 2, 1, 0], np.uint8)
_NODES = (np.arange(16, 32)[:, None] >> _SHIFTS) // 2
_KEYS = mix64(np.arange(1, 1 + 32 * 256)).astype(np.uint32)


@dataclass(frozen=True)
class ContextLayout:
    """Layout of the context hash tables. The largest have ``2 ** table_bits`` slots each."""

    table_bits: int

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The offset of each predictor's first slot, followed by the total slot count."""
        return np.cumsum(
            [
                0,
                *(
                    1 << (self.table_bits - reduction)
                    for reduction in _TABLE_BITS_REDUCTIONS
                ),
            ]
        )

    def cells(self, stream: Ragged) -> Iterator[np.ndarray]:
        """Yield each predictor's cell indices, ``16 * slot + nibble``, for high and low nibbles."""
        nibbles = _split_nibbles(stream.values)
        high_nibble_hashes = _KEYS.take(nibbles[0])
        for key, reduction, offset in zip(
            _context_keys(stream), _TABLE_BITS_REDUCTIONS, self.first_slots
        ):
            cells = np.stack([key, key + high_nibble_hashes])
            cells >>= 32 - self.table_bits + reduction
            cells += int(offset)
            cells <<= 4
            cells |= nibbles
            yield cells

    def count(self, stream: Ragged, counts: np.ndarray) -> None:
        """Increment ``counts`` in place for the cells of each nibble in ``stream``."""
        for cells in self.cells(stream):
            np.add.at(counts, cells.ravel(), counts.dtype.type(1))


@dataclass(frozen=True)
class Predictors:
    """Lookup tables holding the ``odds_from_counts`` output for every slot in ``contexts``."""

    contexts: ContextLayout
    odds: np.ndarray

    @cached_property
    def _paths(self) -> np.ndarray:
        """The log-odds of each cell's four bits, packed into a uint32 for a single read."""
        return (
            self.odds.reshape(-1, 16)
            .take(_NODES.ravel(), axis=1)
            .view(np.uint32)
            .ravel()
        )

    @cached_property
    def _evidence(self) -> np.ndarray:
        return self.odds[::16].copy()

    def look_up(self, stream: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return ``paths[predictor, nibble, byte]`` and ``gates[nibble, byte]`` for ``stream``."""
        paths = np.empty((N_PREDICTORS, 2, len(stream.values)), np.uint32)
        gates = np.zeros(paths.shape[1:], np.int8)
        for predictor, cells in enumerate(self.contexts.cells(stream)):
            self._paths.take(cells, out=paths[predictor], mode="clip")
            if predictor >= N_PREDICTORS - _N_GATING:
                gates = gates * _N_LEVELS + self._evidence.take(cells >> 4)
        return paths, gates


def _split_nibbles(data: np.ndarray) -> np.ndarray:
    return np.stack([data >> 4, data & 15])


def _context_keys(stream: Ragged) -> Iterator[np.ndarray]:
    history = sliding_uint64(stream.values, shift=8).copy()
    n_leading = np.minimum(stream.lengths, 8)
    history[concat_ranges(stream.starts, n_leading)] &= ~LOW_BYTE_MASKS[
        8 - concat_ranges(0, n_leading)
    ]
    for order in ORDERS:
        yield ((history >> 64 - 8 * order) * GOLDEN_RATIO_64 >> 32).astype(np.uint32)

    is_word_start = np.concatenate([[True], stream.values == SPACE])
    is_word_start[stream.bounds] = True
    words = Ragged(stream.values, np.flatnonzero(is_word_start))
    byte_hashes = _KEYS.take(
        (concat_ranges(0, words.lengths) & 31) * 256 + stream.values
    )
    prefix_sums = np.cumsum(byte_hashes, dtype=np.uint32) - byte_hashes
    yield prefix_sums - np.repeat(prefix_sums[words.starts], words.lengths)


def odds_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert one predictor's counts to 16 bytes per slot: an evidence level and 15 log-odds."""
    counts = counts.reshape(-1, 16)
    odds = np.zeros(counts.shape, np.int8)
    for n_nodes in (8, 4, 2, 1):
        zeros, ones = counts[:, 0::2], counts[:, 1::2]
        log_odds = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
        odds[:, n_nodes : 2 * n_nodes] = np.clip(
            np.rint(log_odds / _LOG_ODDS_UNIT), -127, 127
        )
        counts = zeros + ones
    # At high load, rare contexts collide in every slot. Only counts above that noise are evidence.
    noise_floor = max(np.median(counts), 1)
    odds[:, 0] = np.searchsorted(_EVIDENCE_LEVELS, counts[:, 0] / noise_floor, "right")
    return odds.ravel()


def code_lengths(
    stream: Ragged, predictors: Predictors, starts: np.ndarray | None = None
) -> np.ndarray:
    """Return the code length in bits of each text, or of each segment beginning at ``starts``."""
    paths, gates = predictors.look_up(stream)
    mixers = _Mixers(len(stream))
    lengths = stream.lengths
    nats = np.empty(len(stream.values))
    texts, offset = np.argsort(-lengths), 0
    while len(texts := texts[lengths[texts] > offset]):
        step = min(max(offset, _FIRST_STEP), _LONGEST_STEP)
        n_bytes = np.minimum(lengths[texts] - offset, step)
        indices = concat_ranges(stream.starts[texts] + offset, n_bytes)
        offset += step
        # Texts that end in this step are sorted last and need no further parameter updates.
        n_train = step * np.count_nonzero(lengths > offset)

        log_odds = (
            paths.take(indices, axis=2).view(np.int8).reshape(N_PREDICTORS, 2, -1, 4)
        )
        inputs = log_odds.transpose(0, 3, 1, 2).astype(np.float32, order="C")
        bits = _split_nibbles(stream.values.take(indices)) >> _SHIFTS[:, None, None] & 1
        text_ids = np.repeat(texts, n_bytes)
        nats[indices] = mixers.code(
            text_ids, gates.take(indices, axis=1), inputs, bits, n_train
        )
    return np.add.reduceat(nats, stream.starts if starts is None else starts) / np.log(
        2
    )


class _Mixers:
    """Online mixer weights and corrections for each of ``n_texts`` texts.

    Each update is the gradient divided by an accumulator (``*_inertia``) that grows with each use,
    by the squared gradient for weights. This prevents overshooting on long steps and outlier texts.
    """

    def __init__(self, n_texts: int):
        self.weights = np.full(
            (N_PREDICTORS, n_texts * _N_GATES), _INITIAL_WEIGHT, np.float32
        )
        self.corrections = np.zeros(n_texts * _N_CORRECTIONS, np.float32)
        self.weight_inertia = np.full(n_texts * _N_GATES, 1 / _MIXER_RATE)
        self.correction_inertia = np.full(len(self.corrections), 1 / _CORRECTION_RATE)

    def code(
        self,
        texts: np.ndarray,
        gates: np.ndarray,
        inputs: np.ndarray,
        bits: np.ndarray,
        n_train: int,
    ) -> np.ndarray:
        """Predict ``bits[bit, nibble, byte]``, train on the first ``n_train`` bytes, and return
        each byte's code length in nats."""
        weight_ids = texts * _N_GATES + gates
        weights = (self.weights * _LOG_ODDS_UNIT).take(weight_ids, axis=1, mode="clip")
        log_odds = np.einsum("phn,pbhn->bhn", weights, inputs)
        log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS, out=log_odds)
        bins = (log_odds + (_MAX_LOG_ODDS + 0.5)).astype(
            np.int32
        ) + texts * _N_CORRECTIONS
        log_odds += self.corrections.take(bins, mode="clip")
        log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS, out=log_odds)

        odds = np.exp(log_odds, out=log_odds)
        errors = np.subtract(bits, odds / (1 + odds), out=odds)
        if n_train:
            self._learn(
                *(array[..., :n_train] for array in (weight_ids, bins, inputs, errors))
            )
        return -np.log((1 - np.abs(errors, out=errors)).prod(axis=0)).sum(axis=0)

    def _learn(
        self,
        weight_ids: np.ndarray,
        bins: np.ndarray,
        inputs: np.ndarray,
        errors: np.ndarray,
    ) -> None:
        weight_ids = weight_ids.ravel()
        bins = bins.ravel()
        gradients = np.einsum("bhn,pbhn->phn", errors, inputs).reshape(N_PREDICTORS, -1)
        squared_norms = np.einsum("pn,pn->n", gradients, gradients)
        self.weight_inertia += np.bincount(
            weight_ids, squared_norms, len(self.weight_inertia)
        )
        for weights, gradient in zip(self.weights, gradients):
            weights += (
                np.bincount(weight_ids, gradient, len(weights)) / self.weight_inertia
            )
        n_bins = len(self.corrections)
        self.correction_inertia += np.bincount(bins, minlength=n_bins) / 4
        self.corrections += (
            np.bincount(bins, errors.ravel(), n_bins) / self.correction_inertia
        )
