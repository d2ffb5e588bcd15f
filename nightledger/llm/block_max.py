"""A single inverted index shard with block-max WAND top-k search.

Pruning follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes"
(SIGIR 2011), but is vectorized over all documents in a shard instead of advancing cursors.

Scores are quantized to integer multiples of ``SCORE_UNIT``. This makes sums exact in any order, so
bounds have no rounding error and identical documents get the same score in every shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import (
    segment_offsets,
    segment_ids,
    concat_ranges,
    run_lengths,
)

SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<long>, list_sizes array<int>, "
    "postings binary, frequencies binary"
)
MAX_SHARD_DOCUMENTS = 1 << 13
BLOCK_DOCUMENTS = 32
SCORE_UNIT = 2.0**-30

# Term scores are rounded up, so any matching document scores at least this many units.
MIN_MATCH_SCORE = 1.0

# Number of posting lists per shard, longest first, that get random access and block maxima. The
# rest are short enough that a full scan is cheaper than skipping.
SKIPPABLE_LISTS = 512

# The upper bounds of the lists before the pivot may sum to any value below the threshold. Capping
# the sum at this fraction of it scans a few more lists but leaves far fewer candidates to score.
PIVOT_SHARE = 0.65


class Document(NamedTuple):
    """A document's distinct terms and their frequencies."""

    doc_id: int
    terms: np.ndarray
    frequencies: np.ndarray


class Hits(NamedTuple):
    """A query's current top documents in descending score order, scored in ``SCORE_UNIT`` units."""

    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)

    def merged(self, doc_ids: np.ndarray, scores: np.ndarray, k: int) -> "Hits":
        """Return the top ``k`` of the current and new hits, breaking ties by lowest id."""
        doc_ids = np.append(self.doc_ids, doc_ids)
        scores = np.append(self.scores, scores)
        top_k = np.lexsort((doc_ids, -scores))[:k]
        return Hits(doc_ids[top_k], scores[top_k])


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring parameters and corpus-wide statistics."""

    n_docs: int
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency, in score units, for each of ``doc_freqs``."""
        return (
            np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)) / SCORE_UNIT
        )

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization: the term frequency that gives half the maximum score."""
        return self.k1 * (1 - self.b + self.b * lengths / self.mean_length)


def encode_shard(documents: Sequence[Document]) -> pa.RecordBatch:
    """Build an inverted index of ``documents`` as a single ``SHARD_SCHEMA`` row.

    Documents are sorted by distinct term count so that scores within a block are similar and the
    block maximum is a tight bound.
    """
    documents = sorted(documents, key=lambda document: len(document.terms))
    doc_ids, terms, frequencies = zip(*documents)
    lengths = [int(counts.sum()) for counts in frequencies]
    postings = np.repeat(
        np.arange(len(documents), dtype="<u2"), [len(t) for t in terms]
    )
    terms, frequencies = np.concatenate(terms), np.concatenate(frequencies)
    frequencies = frequencies.astype(np.min_scalar_type(frequencies.max(initial=0)))
    order = terms.argsort(kind="stable")
    distinct_terms, list_sizes = run_lengths(terms[order])
    return pa.record_batch(
        {
            "doc_ids": [np.array(doc_ids, np.int64)],
            "lengths": [lengths],
            "terms": [distinct_terms],
            "list_sizes": [list_sizes.astype(np.int32)],
            "postings": [postings[order].tobytes()],
            "frequencies": [frequencies[order].tobytes()],
        }
    )


class Shard:
    """A searchable shard, loaded from a ``SHARD_SCHEMA`` row with at least one term.

    ``doc_freqs`` holds the corpus-wide document frequency of each term in the shard. A posting's
    score contribution (its *gain*) is independent of the query, so it is precomputed.
    """

    def __init__(self, row: pa.StructScalar, bm25: Bm25, doc_freqs: np.ndarray) -> None:
        self.doc_ids, lengths, self.list_sizes = (
            row[name].values.to_numpy() for name in ("doc_ids", "lengths", "list_sizes")
        )
        self.list_starts = segment_offsets(self.list_sizes)[:-1]
        self.postings = np.frombuffer(row["postings"].as_buffer(), "<u2")
        freq_buffer = row["frequencies"].as_buffer()
        frequencies = np.frombuffer(
            freq_buffer, f"<u{len(freq_buffer) // len(self.postings)}"
        )
        self.gains = frequencies / (frequencies + bm25.damping(lengths)[self.postings])
        self.gains *= ((bm25.k1 + 1) * bm25.weights(doc_freqs)).repeat(self.list_sizes)
        np.ceil(self.gains, out=self.gains)
        self.n_evaluated = 0

        self.skippable = np.argsort(-self.list_sizes, kind="stable")[:SKIPPABLE_LISTS]
        self.row_of = np.full(len(self.list_sizes), -1, np.int32)
        self.row_of[self.skippable] = np.arange(len(self.skippable))
        sizes = self.list_sizes[self.skippable]
        indices = concat_ranges(self.list_starts[self.skippable], sizes)
        self.gain_rows = np.zeros((len(sizes), len(self.doc_ids)))
        self.gain_rows[segment_ids(sizes), self.postings[indices]] = self.gains[indices]
        block_starts = np.arange(0, len(self.doc_ids), BLOCK_DOCUMENTS)
        self.block_maxima = np.maximum.reduceat(self.gain_rows, block_starts, axis=1)
        self.list_maxima = self.block_maxima.max(axis=1)

    def search(self, list_ids: np.ndarray, hits: Hits, k: int) -> Hits:
        """Search the query's posting lists (``list_ids``) and merge the top ``k`` with ``hits``."""
        rows = self.row_of[list_ids]
        scores = np.zeros(len(self.doc_ids))
        self._read(list_ids[rows < 0], scores)
        rows = np.sort(rows[rows >= 0]).astype(np.intp)
        upper_bounds = np.append(0, self.list_maxima[rows].cumsum())

        # Even combined, the lists before the pivot cannot reach the threshold, so they are only
        # probed for candidates from the other lists. With fewer than k hits, halve the pivot on
        # each iteration and seed the threshold from the documents with the best partial scores.
        needs_seed = len(hits.scores) < k
        pivot = len(rows)
        threshold = MIN_MATCH_SCORE if needs_seed else hits.scores[-1]
        while True:
            if needs_seed:
                threshold = max(threshold, self._seed(scores, rows[:pivot], k))
            max_pivot = upper_bounds.searchsorted(PIVOT_SHARE * threshold) - 1
            if max_pivot >= pivot:
                break
            to_scan = slice(max(max_pivot, pivot // 2 if needs_seed else 0), pivot)
            self._read(self.skippable[rows[to_scan]], scores)
            pivot = to_scan.start
        skipped_rows = rows[:pivot]
        candidates = (scores >= threshold - upper_bounds[pivot]).nonzero()[0]

        # Prune again with block maxima, which bound the skipped lists' contribution more tightly.
        min_scores = threshold - self.block_maxima.take(skipped_rows, axis=0).sum(
            axis=0
        )
        candidates = candidates[
            scores[candidates] >= min_scores[candidates // BLOCK_DOCUMENTS]
        ]
        self.n_evaluated += len(candidates)
        scores = scores[candidates] + self._look_up(skipped_rows, candidates)
        mask = scores >= threshold
        return (
            hits.merged(self.doc_ids[candidates[mask]], scores[mask], k)
            if mask.any()
            else hits
        )

    def _read(self, list_ids: np.ndarray, scores: np.ndarray) -> None:
        """Scan the given posting lists and add their gains to ``scores`` in place."""
        indices = concat_ranges(self.list_starts[list_ids], self.list_sizes[list_ids])
        # All indices are in range; mode="clip" is just cheaper than bounds checking.
        doc_indices = self.postings.take(indices, mode="clip")
        np.add.at(scores, doc_indices, self.gains.take(indices, mode="clip"))

    def _look_up(self, rows: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return each given document's total gain from the skippable lists in ``rows``."""
        flat_indices = rows[:, None] * len(self.doc_ids) + doc_indices
        return self.gain_rows.take(flat_indices, mode="clip").sum(axis=0)

    def _seed(
        self, partial_scores: np.ndarray, unread_rows: np.ndarray, k: int
    ) -> float:
        """Return the minimum full score among the top ``k`` documents by partial score."""
        if len(partial_scores) < k:
            return 0.0
        # Prefilter on the smallest of k chunk maxima: at least k scores pass, but rarely many more.
        cutoff = (
            partial_scores[: len(partial_scores) // k * k]
            .reshape(k, -1)
            .max(axis=1)
            .min()
        )
        candidates = (partial_scores >= cutoff).nonzero()[0]
        candidates = candidates[partial_scores[candidates].argsort()[-k:]]
        return (
            partial_scores[candidates] + self._look_up(unread_rows, candidates)
        ).min()
