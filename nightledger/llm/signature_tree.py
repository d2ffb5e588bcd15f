"""Exact Jaccard similarity join of two small set collections by dual signature tree traversal.

Each node stores the bitwise OR of its sets' token bitmaps and their size range. Every potentially
shared token has its own bit, so the bits two nodes have in common give an upper bound on the
overlap of any sets below them. For two leaves, the bound is exact.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from nightledger.llm.arrays import segment_ids, find_sorted_positions, unique_counts

FAN_OUT = 4

# Node pairs are compared in batches of about this many 64-bit words.
BATCH_WORDS = 1 << 18

Pairs = tuple[np.ndarray, np.ndarray]


class Level(NamedTuple):
    """The nodes at one depth. Children are contiguous in the next level, ``FAN_OUT`` per parent."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level."""
        offsets = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, offsets),
            np.minimum.reduceat(self.smallest, offsets),
            np.maximum.reduceat(self.largest, offsets),
        )


class SignatureTree:
    """A tree of ``height`` levels whose leaves are ``sets`` sorted by size.

    ``members`` maps each leaf to its index in ``sets``.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], tokens: np.ndarray, height: int
    ) -> None:
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        self.members = sizes.argsort(kind="stable")
        sizes = sizes[self.members]
        bits = find_sorted_positions(
            tokens, np.concatenate([sets[member] for member in self.members])
        )
        leaves = segment_ids(sizes)[bits >= 0]
        bits = bits[bits >= 0].view(np.uint64)
        bitmaps = np.zeros((len(sets), len(tokens) // 64 + 1), np.uint64)
        np.bitwise_or.at(bitmaps, (leaves, bits // 64), np.uint64(1) << bits % 64)
        self.levels = [Level(bitmaps, sizes, sizes)]
        while len(self.levels) < height:
            self.levels.append(self.levels[-1].parents())


def similar_pairs(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None, percent: int
) -> Pairs:
    """Return (``left``, ``right``) index pairs with Jaccard similarity of at least ``percent``.

    Each set is a non-empty array of distinct tokens. If ``right`` is None, ``left`` is self-joined
    and each unordered pair is returned once, excluding self-pairs.
    """
    tokens, counts = unique_counts(np.concatenate(left))
    if right is None:
        tokens = tokens[counts > 1]
    else:
        tokens = tokens[
            find_sorted_positions(np.sort(np.concatenate(right)), tokens) >= 0
        ]
    height = 1
    while FAN_OUT ** (height - 1) < max(len(left), len(right or ())):
        height += 1
    first = SignatureTree(left, tokens, height)
    second = first if right is None else SignatureTree(right, tokens, height)
    root = np.zeros(1, np.int64)
    matches = [
        (root[:0], root[:0]),
        *_descend(first, second, height - 1, (root, root), percent),
    ]
    left_idx, right_idx = map(np.concatenate, zip(*matches))
    return first.members[left_idx], second.members[right_idx]


def _descend(
    first: SignatureTree, second: SignatureTree, level: int, nodes: Pairs, percent: int
) -> Iterator[Pairs]:
    """Yield similar leaf pairs under the node pairs ``nodes``, depth-first and in batches."""
    batch_size = max(BATCH_WORDS // first.levels[0].bitmaps.shape[1], 1)
    for start in range(0, len(nodes[0]), batch_size):
        left, right = (side[start : start + batch_size] for side in nodes)
        mask = may_be_similar(
            first.levels[level], second.levels[level], (left, right), percent
        )
        left, right = left[mask], right[mask]
        if level == 0:
            yield left, right
            continue
        left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        left = (left[:, None] * FAN_OUT + left_offsets).ravel()
        right = (right[:, None] * FAN_OUT + right_offsets).ravel()
        is_valid = left < len(first.levels[level - 1].bitmaps)
        is_valid &= right < len(second.levels[level - 1].bitmaps)
        if first is second:
            is_valid &= left < right if level == 1 else left <= right
        yield from _descend(
            first, second, level - 1, (left[is_valid], right[is_valid]), percent
        )


def may_be_similar(
    first: Level, second: Level, nodes: Pairs, percent: int
) -> np.ndarray:
    """Return a mask of the node pairs whose Jaccard similarity upper bound reaches ``percent``."""
    left, right = nodes
    shared_bits = np.bitwise_count(first.bitmaps[left] & second.bitmaps[right])
    size_bound = np.minimum(first.largest[left], second.largest[right])
    overlap = np.minimum(shared_bits.sum(axis=1, dtype=np.int64), size_bound)
    sizes = np.maximum(first.smallest[left], overlap) + np.maximum(
        second.smallest[right], overlap
    )
    return 100 * overlap >= percent * (sizes - overlap)
