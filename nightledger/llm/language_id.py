"""Language identification by multinomial naive Bayes over hashed character n-grams.

Tasks count the n-grams of all labelled texts into hash buckets, and Spark aggregates the counts.
The resulting log-probability matrix, whose size is independent of the corpus size, is broadcast. A
batch of texts is scored by multiplying its sparse count matrix by that matrix.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import segment_sums, unique_counts
from nightledger.llm.frames import Measure, measure_texts, sanitize_text, with_fields
from nightledger.llm.words import chunk_batches

UNDETERMINED = "und"

# The matrix is broadcast, so it is limited to this many cells (128 MB).
MAX_CELLS = 1 << 25
MAX_BUCKET_BITS = 18

# Number of languages scored at once. Bounds the temporary array used by the matrix product.
LANGUAGES_PER_PASS = 16

# The odd multiplier of 32-bit Fibonacci hashing.
MULTIPLIER = np.uint32(0x9E3779B1)
GAP = ord(" ")
FIRST_COMBINING_MARK = ord("\N{COMBINING GRAVE ACCENT}")


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and log-likelihoods per bucket (row) and language (column)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    bucket_bits: int


class NgramHasher:
    """Hashes the character n-grams of lowercased texts.

    Combining marks attached to a letter, such as vowel signs, are preserved. Any other run of
    non-letters is collapsed into a single space.
    """

    def __init__(self, max_order: int, bucket_bits: int) -> None:
        self.max_order = max_order
        self.bucket_bits = bucket_bits
        codepoints = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self.letter_or_gap = np.where(
            np.strings.isalpha(codepoints.view("U1")), codepoints, GAP
        )
        self.is_mark = np.zeros(len(codepoints), bool)
        all_chars = (
            codepoints.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        )
        for match in regex.finditer(r"\p{M}+", all_chars):
            self.is_mark[match.start() : match.end()] = True

    def _spell(self, codepoints: np.ndarray) -> np.ndarray:
        normalized = self.letter_or_gap.take(codepoints)
        mark_idx = np.flatnonzero(codepoints >= FIRST_COMBINING_MARK)
        mark_idx = mark_idx[self.is_mark.take(codepoints[mark_idx])]
        base_idx = np.maximum.accumulate(
            np.where(np.diff(mark_idx, prepend=-1) > 1, mark_idx - 1, 0)
        )
        attached_idx = mark_idx[normalized[base_idx] != GAP]
        normalized[attached_idx] = codepoints[attached_idx]
        return normalized

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the text index and bucket of every n-gram containing a letter."""
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        codepoints = np.frombuffer(
            "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
        )
        codepoints = self._spell(codepoints)
        text_idx = np.repeat(
            np.arange(len(texts), dtype=np.uint32), pc.utf8_length(padded)
        )
        keep_mask = codepoints != GAP
        keep_mask[1:] |= (codepoints[:-1] != GAP) | (text_idx[1:] != text_idx[:-1])
        keep_mask[:1] = True
        codepoints = codepoints[keep_mask]
        text_idx = text_idx[keep_mask]

        hashes = np.zeros(len(codepoints) + 1, np.uint32)
        for offset in range(self.max_order):
            hashes = (hashes[:-1] + codepoints[offset:]) * MULTIPLIER
            hashes ^= hashes >> 15
            is_valid = (
                text_idx[offset:] == text_idx[: len(hashes)]
                if offset
                else codepoints != GAP
            )
            yield text_idx[offset:][is_valid], hashes[is_valid] >> (
                32 - self.bucket_bits
            )

    def count_matrix(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a chunk's sparse text-by-bucket matrix as row sizes, column indices and counts."""
        cells = [
            text_idx << self.bucket_bits | buckets
            for text_idx, buckets in self.buckets(texts)
        ]
        cells, counts = unique_counts(np.concatenate(cells))
        row_sizes = np.bincount(cells >> self.bucket_bits, minlength=len(texts))
        return row_sizes, cells & ((1 << self.bucket_bits) - 1), counts


def fit_languages(
    docs: DataFrame,
    label: str = "lang",
    max_order: int = 4,
    smoothing: float = 0.1,
    bucket_bits: int = MAX_BUCKET_BITS,
) -> LanguageModel:
    """Fit the model on the full ``text`` of every row with a non-null ``label``.

    Duplicate rows are counted each time they occur, and a text without letters contributes only to
    its language's prior. If no rows are labelled, the model has no languages. Each language has
    ``2 ** bucket_bits`` buckets. Raises ``ValueError`` if the matrix would exceed ``MAX_CELLS``.
    """
    if not 1 <= bucket_bits <= MAX_BUCKET_BITS:
        raise ValueError(f"bucket_bits runs from 1 to {MAX_BUCKET_BITS}.")
    labelled = docs.select(
        F.col(label).cast("string").alias("label"), sanitize_text().alias("text")
    )
    labelled = labelled.filter(F.col("label").isNotNull())
    max_languages = MAX_CELLS >> bucket_bits
    label_counts = sorted(
        labelled.groupBy("label").count().limit(max_languages + 1).collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"Column {label} has over {max_languages} values, which needs fewer bucket_bits."
        )
    languages = tuple(language for language, _ in label_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = NgramHasher(max_order, bucket_bits)
        counts_by_language = defaultdict(lambda: np.zeros(1 << bucket_bits, np.int64))
        for chunk in chunk_batches(batches):
            for language in pc.unique(chunk["label"]):
                texts = chunk["text"].filter(pc.equal(chunk["label"], language))
                for _, buckets in hasher.buckets(texts):
                    np.add.at(counts_by_language[language.as_py()], buckets, 1)
        for language, bucket_counts in counts_by_language.items():
            nonzero_buckets = np.flatnonzero(bucket_counts)
            cells = nonzero_buckets * len(languages) + languages.index(language)
            yield pa.record_batch(
                {"cell": cells, "count": bucket_counts[nonzero_buckets]}
            )

    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, count long")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((1 << bucket_bits, len(languages)), smoothing, np.float64)
    counts.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
    doc_counts = np.array([n_docs for _, n_docs in label_counts], np.float64)
    counts /= counts.sum(axis=0)
    log_likelihoods = np.log(counts, out=counts).astype(np.float32)
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
        max_order,
        bucket_bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its posterior ``score``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties resolve to the first language in code point order. Only ``text`` is read. All
    rows are kept, including duplicates, and existing columns with either output name are replaced.
    """
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    hasher_args = (model.max_order, model.bucket_bits)

    def build_predictor() -> Measure:
        hasher = NgramHasher(*hasher_args)

        def predict(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
            row_sizes, buckets, counts = hasher.count_matrix(texts)
            log_joint = np.tile(log_priors, (len(texts), 1))
            for start in range(0, len(log_priors), LANGUAGES_PER_PASS):
                language_slice = slice(start, start + LANGUAGES_PER_PASS)
                terms = (
                    broadcast_matrix.value[buckets, language_slice] * counts[:, None]
                )
                log_joint[:, language_slice] += segment_sums(terms, row_sizes)
            best_idx = np.full(len(texts), len(log_priors))
            score = np.zeros(len(texts))
            if len(log_priors):
                has_letters = row_sizes > 0
                odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))[
                    has_letters
                ]
                best_idx[has_letters], score[has_letters] = odds.argmax(
                    axis=1
                ), 1 / odds.sum(axis=1)
            return {"lang_pred": pa.array(labels).take(best_idx), "score": score}

        return predict

    return with_fields(
        docs, measure_texts(build_predictor, "lang_pred string, score double")
    )
