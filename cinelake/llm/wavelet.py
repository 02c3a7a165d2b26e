"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015), a self-indexed sequence representation.

Bit plane 0 holds the most significant bit of every symbol. Before each subsequent plane, symbols
are stably partitioned by the previous bit, zeros first. Rank (counting the ones before a position)
traces a symbol down the planes, and select (finding the n-th one or zero) traces it back up.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_BLOCK_BITS = 512
_WORDS_PER_BLOCK = _BLOCK_BITS // 64
# Row n has the first n bits of a block set.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), 1, "little").view(
    "<u8"
)


@dataclass(frozen=True)
class WaveletMatrix:
    """Stores ``size`` symbols as ``planes[level, block, word]``, one bit per symbol per level."""

    planes: np.ndarray
    size: int

    @classmethod
    def build(cls, symbols: np.ndarray) -> "WaveletMatrix":
        max_symbol = int(symbols.max(initial=1))
        symbols = symbols.astype(np.min_scalar_type(max_symbol))
        n_bytes = (len(symbols) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        planes = []
        for shift in reversed(range(max_symbol.bit_length())):
            bits = symbols & (1 << shift) != 0
            planes.append(
                np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0")
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls.from_bytes(b"".join(planes), len(symbols))

    @classmethod
    def from_bytes(cls, planes: bytes, size: int) -> "WaveletMatrix":
        shape = (-1, size // _BLOCK_BITS + 1, _WORDS_PER_BLOCK)
        return cls(np.frombuffer(planes, "<u8").reshape(shape), size)

    def to_bytes(self) -> bytes:
        """Serialize the bit planes from most to least significant.

        Each plane is stored in position order and padded to a whole number of blocks.
        """
        return self.planes.tobytes()

    def decode(self) -> np.ndarray:
        """Reconstruct the original sequence by inverting each level's permutation, last first."""
        symbols = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.size, bitorder="little"
            )
            zeros = np.flatnonzero(bits == 0)
            ones = np.flatnonzero(bits.view(bool))
            restored = np.empty_like(symbols)
            restored[zeros] = symbols[: len(zeros)]
            restored[ones] = symbols[len(zeros) :] | (1 << shift)
            symbols = restored
        return symbols

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions without decoding the rest of the sequence."""
        symbols = np.zeros(len(positions), np.int64)
        for level in range(len(self.planes)):
            bits = self._rank(level, 1, positions + 1) - self._rank(level, 1, positions)
            symbols = 2 * symbols + bits
            positions = self._descend(level, bits, positions)
        return symbols

    def count(self, symbol: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``symbol`` in ``[start, end)``."""
        lower, upper = self._final_range(
            symbol, start, self.size if end is None else end
        )
        return int(upper - lower)

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return all positions of ``symbol`` in ascending order."""
        positions = np.arange(*self._final_range(symbol, 0, self.size))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = symbol >> shift & 1
            positions = self._select(level, bit, positions - bit * self._n_zeros[level])
        return positions

    @cached_property
    def _ones_before(self) -> np.ndarray:
        """Rank directory: per plane, the count of ones before each block, followed by the total."""
        ones_per_block = np.bitwise_count(self.planes).sum(axis=2, dtype=np.int64)
        return np.pad(ones_per_block.cumsum(axis=1), ((0, 0), (1, 0)))

    @cached_property
    def _n_zeros(self) -> np.ndarray:
        return self.size - self._ones_before[:, -1]

    def _rank(
        self, level: int, bit: int | np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        popcounts = np.bitwise_count(
            self.planes[level, blocks] & _PREFIX_MASKS[offsets]
        )
        ones = self._ones_before[level, blocks] + popcounts.sum(axis=1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        ones = self._ones_before[level, :-1]
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        positions = _BLOCK_BITS * (np.searchsorted(block_ranks, ranks, "right") - 1)
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self._rank(level, bit, positions + step) <= ranks)
        return positions

    def _descend(
        self, level: int, bit: int | np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return self._rank(level, bit, positions) + bit * self._n_zeros[level]

    def _final_range(self, symbol: int, start: int, end: int) -> np.ndarray:
        """Map occurrences of ``symbol`` in ``[start, end)`` to their range after the last level."""
        depth = len(self.planes)
        positions = np.array([start, end] if 0 <= symbol < 1 << depth else [0, 0])
        for level in range(depth):
            positions = self._descend(
                level, symbol >> (depth - 1 - level) & 1, positions
            )
        return positions
