"""Vectorized word splitting on Arrow buffers, without creating Python strings."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.arrays import hash_spans, segment_offsets, run_lengths

# Process text in chunks of about this size so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# Per-row overhead added to the text size, which bounds the row count of a chunk of empty texts.
ROW_BYTES = 64


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is True for each byte in ``byte_values``."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return table


WHITE_SPACE = byte_lookup_table(b" \t\n\v\f\r")


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of ``texts`` of about ``chunk_bytes`` each, never splitting a text."""
    offsets = segment_offsets(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    )[:-1]
    _, sizes = run_lengths(offsets // chunk_bytes)
    return [
        slice(start, end) for start, end in pairwise(segment_offsets(sizes).tolist())
    ]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


class WordSpans:
    """The words in a batch of non-null texts, stored as UTF-8 byte spans.

    ``data`` holds the concatenated texts, each followed by a newline. Text ``i`` begins at
    ``text_offsets[i]`` and has ``counts[i]`` words.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> None:
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.text_offsets = segment_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, self.text_offsets[-1]
        )
        boundaries = np.flatnonzero(np.diff(separators.take(self.data), prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = np.diff(self.starts.searchsorted(self.text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_spans(self.data, self.starts, self.ends)

    def hashes_by_text(self) -> list[np.ndarray]:
        """Return the word hashes as one array per text."""
        hashes = self.hashes()
        return [
            hashes[start:end]
            for start, end in pairwise(segment_offsets(self.counts).tolist())
        ]

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices`` to strings."""
        data = self.data.tobytes()
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end].decode() for start, end in spans]
