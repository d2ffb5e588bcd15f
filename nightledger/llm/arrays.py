"""NumPy steps that the operators share inside their tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTES[n] keeps the first n bytes of a little-endian 64-bit number.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Factorization(NamedTuple):
    """Ascending ``distinct`` values, an ``example`` place of each, and the one ``at`` a place."""

    distinct: np.ndarray
    example: np.ndarray
    at: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit numbers."""
    values = (values ^ values >> np.uint64(30)) * MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these sizes begin, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive segments of these sizes, the number of its segment."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the matching size, end to end."""
    offsets = segment_offsets(sizes)
    places = np.repeat(starts - offsets[:-1], sizes)
    places += np.arange(offsets[-1])
    return places


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of consecutive segments of ``values`` along its first axis; 0 for an empty one."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(sizes), *values.shape[1:]), kind)
    filled = sizes > 0
    sums[filled] = np.add.reduceat(
        values, segment_offsets(sizes)[:-1][filled], axis=0, dtype=kind
    )
    return sums


def run_lengths(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and the length of each run of equal neighbours."""
    changes = np.ones(len(ordered) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=changes[1:-1])
    edges = changes.nonzero()[0]
    return ordered[edges[:-1]], edges[1:] - edges[:-1]


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    return run_lengths(np.sort(values))


def factorize(values: np.ndarray) -> Factorization:
    """Find the distinct values by hashing, so that only they have to be sorted."""
    encoded = pa.array(values).dictionary_encode()
    unordered = encoded.dictionary.to_numpy()
    order = unordered.argsort()
    ranks, example = np.empty((2, len(order)), np.int64)
    ranks[order] = np.arange(len(order))
    at = ranks.take(encoded.indices.to_numpy())
    example[at] = np.arange(len(at))
    return Factorization(unordered[order], example, at)


def find_sorted_positions(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in an ascending array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    places = ordered.searchsorted(wanted)
    return np.where(ordered.take(places, mode="clip") == wanted, places, -1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A signed 64-bit hash of each span of the bytes ``data``, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(eight_at[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])

    longer = np.flatnonzero(sizes > 8)
    further = (sizes[longer] - 1) // 8
    step = concat_ranges(1, further)
    place = np.repeat(starts[longer], further) + 8 * step
    left = np.repeat(ends[longer], further) - place
    parts = mix64(eight_at[place] & LOW_BYTE_MASKS[np.minimum(left, 8)])
    parts = mix64(parts + step.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[longer] += np.add.reduceat(parts, segment_offsets(further)[:-1])
    return mix64(hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64).view(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair. One side at least must be hashes already."""
    return first * GOLDEN_RATIO_64.view(np.int64) + second


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for shift in range(1, width):
        windows = combine_hashes(windows, hashes[shift : shift + count])
    return windows
