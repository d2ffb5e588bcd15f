"""Document quality classifier based on an additive model over full-text statistics.

The features describe text structure rather than topic or language. Each model term is a small
lookup table that can be inspected to explain why a document was rejected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from nightledger.llm.frames import (
    materialize_lookup,
    measure_texts,
    stored,
    with_fields,
)
from nightledger.llm.text_statistics import (
    count_characters,
    count_lines,
    count_repeat_words,
    compute_word_stats,
)
from nightledger.llm.words import WordSpans

# Each feature is a ratio of two text counts, given as (numerator, denominator).
FEATURES = {
    "words": ("n_words", "one"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "symbol_share": ("n_symbols", "word_chars"),
    "other_mark_share": ("n_other_marks", "word_chars"),
    "control_share": ("n_controls", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "pauses_per_word": ("n_pauses", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "long_word_share": ("n_long_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "commonest_word_share": ("n_commonest_word", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``FEATURES`` for each text. A ratio with a zero denominator is 0."""
    words = WordSpans(texts)
    hashes = words.hashes()
    counts = {
        "one": 1,
        "n_words": words.counts,
        "n_repeat_words": count_repeat_words(words, hashes),
        **count_characters(words),
        **count_lines(words),
        **compute_word_stats(words, hashes),
    }
    return {
        name: counts[numerator] / np.maximum(counts[denominator], 1)
        for name, (numerator, denominator) in FEATURES.items()
    }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 100_000,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the model on a sample of at most ``max_rows`` documents labeled 0 or 1 in ``labels``.

    Documents are sampled by a hash of ``doc_id`` before any text is read, so the sample is
    deterministic, and only its features are collected to the driver. Null ids, null labels and
    labels with no matching document are ignored. Documents and labels are deduplicated, and
    conflicting labels resolve to 0. Unless both classes are present, the model predicts the
    smoothed positive rate for every text, which is 0.5 if there are no labels.
    """
    labeled = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id")
    labeled = labeled.agg(F.min(label).cast("double").alias("label"))
    labeled = stored(labeled.join(docs.select("doc_id"), "doc_id", "semi"))
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(labeled.count(), 1)))
    sample = materialize_lookup(labeled.filter(hash_bucket < max_rows))

    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    examples = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = with_fields(
        examples, measure_texts(lambda: text_features, feature_schema)
    ).drop("text")
    table = (
        examples.distinct()
        .orderBy(F.xxhash64("doc_id"), *FEATURES)
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = np.stack([table[name].to_numpy() for name in FEATURES]).T
    return fit_additive_model(
        feature_matrix, table["label"].to_numpy(), boosting_config
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    The only input is the full ``text``. Null or empty texts are scored with all features set to 0.
    All rows are preserved, including duplicates, and existing columns with these two names are
    overwritten.
    """
    return with_fields(docs, _verdict(model, threshold))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Return the unmodified rows of ``docs`` that ``score_quality`` classifies as high quality."""
    return docs.filter(_verdict(model, threshold)["predicted"] == 1)


def _verdict(model: AdditiveModel, threshold: float) -> Column:
    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        scores = model.probability(np.stack(list(text_features(texts).values())).T)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return measure_texts(lambda: score_batch, "score double, predicted int")
