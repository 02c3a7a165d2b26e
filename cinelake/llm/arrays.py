"""Ragged NumPy arrays of texts, words or tokens, with vectorised token and shingle hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPACE, END = ord(" "), ord("\n")
# Process texts in chunks of about this many bytes so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_strings(cls, strings: pa.Array) -> "Ragged":
        """Return a zero-copy view of the UTF-8 bytes of non-null strings."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        bounds = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array of ``values`` with the same row boundaries."""
        return Ragged(values, self.bounds)

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        totals = np.add.reduceat(self.values, self.starts[non_empty], dtype=dtype)
        sums = np.zeros(len(self), totals.dtype)
        sums[non_empty] = totals
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the values where ``mask`` is true."""
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.bounds)
        return Ragged(self.values[mask], self.bounds - dropped_before)

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.bounds[rows], lengths)], lengths
        )

    def heads(self, n: int) -> "Ragged":
        """Truncate each row to its first ``n`` values."""
        lengths = np.minimum(self.lengths, n)
        return Ragged.of_lengths(
            self.values[concat_ranges(self.starts, lengths)], lengths
        )

    def ending_with(self, *suffix: int) -> "Ragged":
        """Return a copy with ``suffix`` appended to each row."""
        positions = np.repeat(self.bounds[1:], len(suffix))
        values = np.insert(self.values, positions, np.tile(suffix, len(self)))
        return Ragged(values, self.bounds + len(suffix) * np.arange(len(self.bounds)))

    def chunks(self, max_values: int = CHUNK_BYTES) -> Iterator["Ragged"]:
        """Yield whole rows in chunks of up to ``max_values`` values. A longer row gets its own."""
        start = 0
        while start < len(self):
            max_end = (
                np.searchsorted(self.bounds, self.bounds[start] + max_values, "right")
                - 1
            )
            end = max(max_end, start + 1)
            bounds = self.bounds[start : end + 1]
            yield Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])
            start = end

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each row."""
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_strings(self) -> list[str]:
        return self.to_binary().cast(pa.string()).to_pylist()


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on all input bits."""
    keys = keys.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        keys ^= keys >> np.uint64(shift)
        keys *= multiplier
    keys ^= keys >> np.uint64(31)
    return keys


def sliding_uint64(data: np.ndarray, shift: int = 0) -> np.ndarray:
    """For each position ``i``, read the zero-padded 8-byte window at ``i - shift`` as a uint64."""
    padded = np.concatenate([np.zeros(shift, np.uint8), data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def lower_ascii(texts: Ragged) -> Ragged:
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return texts.holding(texts.values + is_upper * np.uint8(32))


def word_stream(texts: Ragged) -> Ragged:
    """Normalise whitespace so that each word ends with one ``SPACE`` and each text with ``END``.

    Words are delimited by ASCII whitespace: the space and bytes 9 to 13.
    """
    padded = texts.ending_with(SPACE, SPACE)
    data = padded.values
    data[data - np.uint8(9) < 5] = SPACE
    keep = data != SPACE
    keep[1:] |= data[:-1] != SPACE
    data[padded.bounds[1:] - 1] = END
    keep[padded.bounds[1:] - 1] = True
    return padded.where(keep)


def token_spans(stream: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return token offsets and lengths for a ``word_stream``. ``END`` counts as an empty token."""
    ends = np.flatnonzero((stream.values == SPACE) | (stream.values == END))
    lengths = np.diff(ends, prepend=-1) - 1
    return ends - lengths, lengths


def token_hashes(stream: Ragged) -> Ragged:
    """Return a 64-bit hash for each word and end-of-text token in a ``word_stream``."""
    starts, lengths = token_spans(stream)
    windows = sliding_uint64(stream.values)
    prefixes = windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + (lengths + 1).astype(np.uint64) * GOLDEN_RATIO_64)

    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    words = np.repeat(long_words, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = (
        windows[starts[words] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[words] - offsets, 8)]
    )
    hashes[long_words] += Ragged.of_lengths(
        mix64(blocks + mix64(offsets)), n_extra_blocks
    ).sums()
    return Ragged(hashes, np.searchsorted(starts, stream.bounds))


def word_hashes(stream: Ragged) -> Ragged:
    """Return ``token_hashes`` without the end-of-text tokens."""
    tokens = token_hashes(stream)
    return Ragged.of_lengths(
        np.delete(tokens.values, tokens.bounds[1:] - 1), tokens.lengths - 1
    )


def shingle_hashes(words: Ragged, size: int) -> Ragged:
    """Hash each shingle of ``size`` words. Shorter rows yield one shingle, and empty rows none."""
    padded = words.ending_with(*[0] * size)
    n_windows = max(len(padded.values) - size, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded.values[offset : offset + n_windows]
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    return Ragged.of_lengths(
        mix64(hashes[concat_ranges(padded.starts, counts)]), counts
    )


def sorted_sets(rows: Ragged) -> Ragged:
    """Return the distinct values of each row in ascending order."""
    rows = rows.holding(rows.values.copy())
    for row in rows:
        row.sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first[rows.starts] = True
    return rows.where(is_first[:-1])
