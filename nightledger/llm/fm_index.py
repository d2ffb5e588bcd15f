"""A word-level FM-index over one shard of texts (Ferragina and Manzini, 2000).

The index stores no raw text, only the Burrows-Wheeler transform (BWT) in a wavelet tree and a
sampled suffix array. All operations are vectorized over arrays of phrases or occurrences.
"""

from typing import NamedTuple

import numpy as np

from nightledger.llm.arrays import segment_offsets

# Sentinel that terminates each text. Word IDs start at 1, so no match can span two texts.
END = 0

# Suffix array sampling interval. Locating an occurrence takes at most this many backward steps.
SAMPLE_EVERY = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with ``END``.

    An earlier ``END`` sorts before a later one. Suffixes are first sorted by as many symbols as fit
    in one integer key, and the remaining ties are then resolved by prefix doubling.
    """
    size = len(symbols)
    ends = np.flatnonzero(symbols == END)
    codes = symbols.astype(np.int64) + len(ends)
    codes[ends] = np.arange(len(ends))
    bit_width = max(int(codes.max()).bit_length(), 1)
    prefix_len = min(63 // bit_width, size)
    keys = codes.copy()
    for shift in range(1, prefix_len):
        keys <<= bit_width
        keys[:-shift] |= codes[shift:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    rows = starts = np.arange(size)
    while len(rows):
        order = keys.argsort()
        keys = keys.take(order)
        starts = starts.take(order)
        suffixes[rows] = starts
        is_boundary = np.ones(len(rows) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        ranks[starts] = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, starts = rows.take(tied), starts.take(tied)
        keys = ranks.take(starts) * size + ranks.take(starts + prefix_len)
        prefix_len *= 2
    return suffixes


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack ``flags`` into 64-bit integers, with at least one bit of padding."""
    packed = np.zeros(len(flags) // 64 * 8 + 8, np.uint8)
    packed[: -(-len(flags) // 8)] = np.packbits(flags, bitorder="little")
    return packed.view("<u8")


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, packed: np.ndarray) -> None:
        self._packed = packed
        self._before = segment_offsets(np.bitwise_count(packed))
        self.n_set = int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._packed.take(positions >> 6) >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before.take(blocks) + np.bitwise_count(
            self._packed.take(blocks) & mask
        )


def wavelet_levels(symbols: np.ndarray) -> np.ndarray:
    """Build a wavelet tree as one row of packed bits per level, most significant bit first.

    Each level stores all left children before all right children (the wavelet matrix layout), so
    no node boundaries are needed.
    """
    levels = []
    for bit in reversed(range(max(int(symbols.max()).bit_length(), 1))):
        is_right = symbols & (1 << bit) != 0
        levels.append(pack_bits(is_right))
        symbols = np.concatenate(
            [symbols.compress(~is_right), symbols.compress(is_right)]
        )
    return np.array(levels)


class WaveletTree:
    """A sequence of ``size`` symbols that supports rank and access queries."""

    def __init__(self, levels: np.ndarray, size: int) -> None:
        self._levels = [
            BitVector(level) for level in levels.reshape(-1, size // 64 + 1)
        ]
        self._size = size

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. ``positions`` may be 2-D."""
        positions = np.vstack([np.zeros_like(symbols), positions])
        for bit, level in zip(reversed(range(len(self._levels))), self._levels):
            positions = self._descend(level, positions, (symbols >> bit) & 1 == 1)
        return positions[1:] - positions[0]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol at each position."""
        symbols = np.zeros_like(positions)
        for level in self._levels:
            is_right = level.at(positions)
            symbols = 2 * symbols + is_right
            positions = self._descend(level, positions, is_right)
        return symbols

    def _descend(
        self, level: BitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        n_right = level.rank(positions)
        return np.where(
            is_right, self._size - level.n_set + n_right, positions - n_right
        )


class IndexParts(NamedTuple):
    """The serialized form of an index: flat arrays with the dtypes in ``PART_TYPES``.

    Attributes:
        counts: Number of occurrences of each symbol.
        levels: The ``wavelet_levels`` of the BWT.
        sampled: Packed bitmap marking which suffix array rows are sampled.
        samples: Text positions of the sampled rows.
    """

    counts: np.ndarray
    levels: np.ndarray
    sampled: np.ndarray
    samples: np.ndarray


PART_TYPES = {"counts": "<u4", "levels": "<u8", "sampled": "<u8", "samples": "<u4"}


def build_parts(symbols: np.ndarray) -> IndexParts:
    """Build the index arrays for concatenated texts, each terminated by ``END``."""
    suffixes = suffix_array(symbols)
    bwt = symbols.take(suffixes - 1)
    # Also sample the first word of each text, so that ``locate`` never crosses a text boundary.
    is_sampled = (suffixes & (SAMPLE_EVERY - 1) == 0) | (bwt == END)
    levels = wavelet_levels(bwt).ravel()
    return IndexParts(
        np.bincount(symbols),
        levels,
        pack_bits(is_sampled),
        suffixes.compress(is_sampled),
    )


class FmIndex:
    """Maps phrases to ranges of suffix array *rows*, and rows to text positions."""

    def __init__(self, parts: IndexParts) -> None:
        self._first_rows = segment_offsets(parts.counts)
        self._preceding = WaveletTree(parts.levels, int(self._first_rows[-1]))
        self._sampled = BitVector(parts.sampled)
        self._samples = parts.samples

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase ``symbols[start:end]``.

        Phrases must be non-empty. Backward search stops early for a phrase once its range is empty.
        ``END`` in a phrase represents an out-of-vocabulary word.
        """
        n_unknown = segment_offsets(symbols == END)
        active = np.flatnonzero(n_unknown.take(starts) == n_unknown.take(ends))
        bounds = np.zeros((2, len(starts)), np.int64)
        last_symbols = symbols.take(ends[active] - 1)
        bounds[:, active] = self._first_rows.take([last_symbols, last_symbols + 1])
        for offset in range(2, int((ends - starts).max(initial=0)) + 1):
            can_extend = (bounds[0, active] < bounds[1, active]) & (
                ends[active] - offset >= starts[active]
            )
            active = active[can_extend]
            bounds[:, active] = self._prepend(
                symbols.take(ends[active] - offset), bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_EVERY):
            done = self._sampled.at(rows)
            positions[pending[done]] = (
                self._samples.take(self._sampled.rank(rows[done])) + steps
            )
            pending, rows = pending[~done], rows[~done]
            if not len(rows):
                break
            (rows,) = self._prepend(self._preceding.at(rows), rows)
        return positions

    def _prepend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the row each suffix would sort to with its symbol prepended (the LF mapping)."""
        return self._first_rows.take(symbols) + self._preceding.rank(symbols, rows)
