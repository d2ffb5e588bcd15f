"""Public tokenizer vocabularies, broadcast to executors and applied once per distinct word."""

import base64
import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from nightledger.llm.arrays import (
    Factorization,
    factorize,
    segment_offsets,
    find_sorted_positions,
    concat_ranges,
    segment_sums,
)
from nightledger.llm.words import WordSpans

# Larger than the default chunk size, since each distinct word is looked up only once per chunk.
ENCODING_CHUNK_BYTES = 1 << 21

# A worker clears its word cache once it exceeds this many token IDs (about 60 MB).
MAX_CACHED_IDS = 1 << 23

# Batch size for tokenizer calls, which bounds the tokenizer's working memory.
WORDS_PER_CALL = 4096

# Pre-tokenization regex for byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A tokenizer that drops whitespace gives the same IDs for this text whole or word by word.
WHITESPACE_PROBE = " It's  one,\ttwo\r\n\n3 4\v\fend . "

# Flattened token IDs and the token count of each input.
Encoded = tuple[np.ndarray, np.ndarray]


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(directory, filename)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Callable[[], "Vocabulary"]:
    """Broadcast the local file ``path`` and return a function tasks call to load the tokenizer.

    Workers reuse broadcast values across tasks. The tokenizer is stored in the broadcast value,
    so later tasks on the same worker also reuse its word cache.
    """
    classes = {
        ".json": JsonVocabulary,
        ".model": SentencePieceVocabulary,
        ".tiktoken": TiktokenVocabulary,
    }
    vocabulary_cls = classes.get(Path(path).suffix)
    if vocabulary_cls is None:
        raise ValueError(
            f"{path} is no vocabulary file: its name must end in one of {[*classes]}."
        )
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def load() -> Vocabulary:
        cache = broadcast.value
        if "vocabulary" not in cache:
            cache["vocabulary"] = vocabulary_cls(cache["content"])
        return cache["vocabulary"]

    return load


class Vocabulary:
    """A tokenizer with a bounded cache of encoded words."""

    def __init__(self) -> None:
        self._forget()

    def encode_words(self, words: Sequence[str]) -> Encoded:
        """Encode each word as if it were preceded by a space."""
        raise NotImplementedError

    def byte_tokens(self) -> np.ndarray:
        """Return a mask of byte-fallback token IDs, used for characters not in the vocabulary."""
        raise NotImplementedError

    def encode_by_word(
        self, words: WordSpans, factorization: Factorization | None = None
    ) -> Encoded:
        """Encode each text word by word, reusing the word hashes' ``factorization`` if given."""
        if len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        unique_hashes, word_indices, inverse = factorization or factorize(
            words.hashes()
        )
        is_uncached = find_sorted_positions(self._hashes, unique_hashes) < 0
        if is_uncached.any():
            self._remember(
                unique_hashes[is_uncached], words.spelled(word_indices[is_uncached])
            )
        cache_idx = self._hashes.searchsorted(unique_hashes)
        starts = self._starts[cache_idx].take(inverse)
        sizes = self._sizes[cache_idx].take(inverse)
        return self._ids.take(concat_ranges(starts, sizes)), segment_sums(
            sizes, words.counts
        )

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        batch_starts = range(0, len(words), WORDS_PER_CALL)
        ids, sizes = zip(
            *(self.encode_words(words[i : i + WORDS_PER_CALL]) for i in batch_starts)
        )
        sizes = np.concatenate(sizes)
        positions = self._hashes.searchsorted(hashes)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._starts = np.insert(
            self._starts, positions, len(self._ids) + segment_offsets(sizes)[:-1]
        )
        self._sizes = np.insert(self._sizes, positions, sizes)
        self._ids = np.concatenate([self._ids, *ids])

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.int64)
        self._starts, self._sizes = np.empty(0, np.int32), np.empty(0, np.int32)
        self._ids = np.empty(0, np.uint32)


class JsonVocabulary(Vocabulary):
    """A vocabulary loaded from a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, content: bytes) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids, _ = self.encode_words(WHITESPACE_PROBE.split())
        self.drops_white_space = per_word_ids.tolist() == self._encode(WHITESPACE_PROBE)

    def encode_texts(self, texts: pa.Array) -> Encoded:
        """Return the exact IDs the tokenizer gives each full text, without special tokens."""
        if self.drops_white_space:
            return self.encode_by_word(WordSpans(texts))
        return _flatten([self._encode(text) for text in texts.to_pylist()])

    def encode_words(self, words: Sequence[str]) -> Encoded:
        prefixed = [f" {word}" for word in words]
        encoding = self._tokenizer.encode(
            prefixed, is_pretokenized=True, add_special_tokens=False
        )
        word_ids = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, np.uint32), np.bincount(
            word_ids, minlength=len(words)
        )

    def byte_tokens(self) -> np.ndarray:
        from tokenizers.decoders import ByteLevel

        decoder = self._tokenizer.decoder or ByteLevel()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.array(
            ["\N{REPLACEMENT CHARACTER}" in decoder.decode([t]) for t in tokens]
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class SentencePieceVocabulary(Vocabulary):
    """A vocabulary loaded from a SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self._model = SentencePieceProcessor(model_proto=content)

    def encode_words(self, words: Sequence[str]) -> Encoded:
        return _flatten(self._model.encode(list(words), num_threads=1))

    def byte_tokens(self) -> np.ndarray:
        return np.array(self._model.is_byte(list(range(len(self._model)))))


class TiktokenVocabulary(Vocabulary):
    """A vocabulary loaded from a ``tiktoken`` file of byte-level BPE merge ranks."""

    def __init__(self, content: bytes) -> None:
        from tiktoken import Encoding

        super().__init__()
        lines = map(bytes.split, content.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode_words(self, words: Sequence[str]) -> Encoded:
        return _flatten([self._encoding.encode_ordinary(f" {word}") for word in words])

    def byte_tokens(self) -> np.ndarray:
        is_byte_token = np.zeros(max(self._ranks.values()) + 1, bool)
        for token, rank in self._ranks.items():
            is_byte_token[rank] = token.decode(errors="ignore").encode() != token
        return is_byte_token


def _flatten(id_lists: list[list[int]]) -> Encoded:
    sizes = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, sizes.sum()), sizes
