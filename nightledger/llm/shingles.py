"""Word shingling and Jaccard similarity thresholds for shingle sets."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.arrays import find_sorted_positions, unique_counts, window_hashes
from nightledger.llm.words import WordSpans, chunk_slices


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by the Jaccard similarity of their ``width``-word shingle sets.

    ``percent`` is the minimum similarity for a match. ``cell_weight`` is the size of one signature
    tree in shingles and does not affect the result.
    """

    width: int = 5
    percent: int = 75
    cell_weight: int = 1 << 19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word at least, and percent runs from 1 to 100."
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        for chunk in chunk_slices(texts):
            for words in WordSpans(pc.ascii_lower(texts[chunk])).hashes_by_text():
                yield unique_counts(window_hashes(words, min(self.width, len(words))))[
                    0
                ]

    def prefix_size(self, size: int) -> int:
        """Return the prefix-filter length for a set of ``size`` shingles.

        This is the maximum number of shingles a similar set can lack, plus one, plus a margin.
        """
        return size * (100 - self.percent) // 100 + 1 + _prefix_margin(size)

    def slack(self, size: int) -> int:
        """Return a strict lower bound on the prefix shingles shared with any similar set."""
        min_overlap = -(-size * self.percent // 100)
        return min(_prefix_margin(min_overlap), min_overlap - 1)

    def is_central(self, shingles: np.ndarray, centre: np.ndarray) -> bool:
        """Return whether a set is within half the maximum Jaccard distance of ``centre``.

        Jaccard distance satisfies the triangle inequality, so any two such sets are similar.
        """
        overlap = np.count_nonzero(find_sorted_positions(centre, shingles) >= 0)
        return 200 * overlap >= (100 + self.percent) * (
            len(shingles) + len(centre) - overlap
        )


def _prefix_margin(size: int) -> int:
    return size // 25 + 4
