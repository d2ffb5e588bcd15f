"""Character, word, line and repetition counts for each text in a batch."""

import string

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import (
    combine_hashes,
    hash_spans,
    segment_ids,
    segment_sums,
    window_hashes,
)
from nightledger.llm.words import WordSpans

# Byte values for each character class. Non-ASCII characters are counted by their UTF-8 lead byte.
CHARACTER_CLASSES = {
    "n_lower": string.ascii_lowercase.encode(),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".",
    "n_exclamations": b"!?",
    "n_pauses": b",;:",
    "n_other_marks": b"\"'()+-/=@[\\]^_`{}~",
    "n_controls": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "n_non_ascii": bytes(range(0xC0, 0x100)),
}

REPEAT_NGRAM_SIZE = 3
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20


def count_characters(words: WordSpans) -> dict[str, np.ndarray]:
    """Return per-text counts for each character class, plus their total as ``word_chars``."""
    n_classes = len(CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, byte_values in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(byte_values)] = class_id
    n_bins = len(words.counts) * n_classes
    bin_ids = np.repeat(np.arange(0, n_bins, n_classes), np.diff(words.text_offsets))
    bin_ids += byte_to_class.take(words.data)
    counts = np.bincount(bin_ids, minlength=n_bins).reshape(-1, n_classes)[:, :-1]
    return {**dict(zip(CHARACTER_CLASSES, counts.T)), "word_chars": counts.sum(axis=1)}


def count_lines(words: WordSpans) -> dict[str, np.ndarray]:
    """Count each text's lines with words (``n_lines``) and their duplicates (``n_dup_lines``)."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends + 1])[:-1]
    has_words = words.starts.searchsorted(ends) > words.starts.searchsorted(starts)
    starts, ends = starts[has_words], ends[has_words]
    n_lines = np.diff(starts.searchsorted(words.text_offsets))
    occurrences = _count_occurrences(
        hash_spans(words.data, starts, ends), segment_ids(n_lines)
    )
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _count_distinct(occurrences, n_lines),
    }


def count_repeat_words(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by a word trigram repeated in that text."""
    text_ids = segment_ids(words.counts)
    ngram_hashes = window_hashes(hashes, REPEAT_NGRAM_SIZE)
    starts = np.flatnonzero(
        text_ids[: len(ngram_hashes)] == text_ids[REPEAT_NGRAM_SIZE - 1 :]
    )
    repeated_starts = starts[
        _count_occurrences(ngram_hashes[starts], text_ids[starts]) > 1
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        covered[repeated_starts + offset] = True
    return segment_sums(covered, words.counts)


def compute_word_stats(words: WordSpans, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Return each text's distinct, short, long and doubled word counts and top word frequency."""
    text_ids = segment_ids(words.counts)
    occurrences = _count_occurrences(hashes, text_ids)
    max_frequency = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_frequency, text_ids, occurrences)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    word_lengths = words.ends - words.starts
    return {
        "n_distinct_words": _count_distinct(occurrences, words.counts),
        "n_commonest_word": max_frequency,
        "n_doubled_words": np.bincount(
            text_ids[1:][repeats_previous], minlength=len(words.counts)
        ),
        "n_short_words": segment_sums(word_lengths <= SHORT_WORD_BYTES, words.counts),
        "n_long_words": segment_sums(word_lengths >= LONG_WORD_BYTES, words.counts),
    }


def _count_occurrences(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the frequency of each item within its own text."""
    codes = (
        pa.array(combine_hashes(text_ids, hashes))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(codes).take(codes)


def _count_distinct(occurrences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count distinct items per text by summing 1 / frequency over all occurrences."""
    return np.rint(segment_sums(1 / occurrences, sizes)).astype(np.int64)
