"""Quality filters based on tokenizer fertility.

Public tokenizers are trained on natural text, so their output shows how natural a text is: noise
and encoding errors split into short tokens and raw bytes, while padding and lists repeat the same
tokens. Typical values vary by script and language. Each script therefore has fixed *limits*,
derived from a reference text and independent of the corpus. Within those limits, each language's
*bands* (accepted ranges) narrow toward its own medians and quartiles as its sample size grows.

For scripts that are tokenized character by character (Greek, Hebrew, Arabic and Asian scripts),
token metrics cannot distinguish random letters from prose, so only noise with digits is detected.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    factorize,
    segment_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    unique_counts,
)
from nightledger.llm.frames import (
    Measure,
    materialize_lookup,
    measure_texts,
    unique_column_name,
    with_fields,
)
from nightledger.llm.scripts import REFERENCE_TEXTS
from nightledger.llm.text_statistics import (
    count_characters,
    count_lines,
    count_repeat_words,
)
from nightledger.llm.vocabularies import ENCODING_CHUNK_BYTES, broadcast_vocabulary
from nightledger.llm.words import WordSpans

# A text is labeled "Other" if most of its letters belong to none of these scripts.
SCRIPTS = tuple(REFERENCE_TEXTS)
NO_SCRIPT, OTHER_SCRIPT = "None", "Other"

# Entropy is averaged over windows of about this many tokens, so that it does not grow with length.
ENTROPY_WINDOW = 64

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Band:
    """Threshold settings for the metric named by ``measure``.

    Attributes:
        limits: Maps the metric's value on a script's reference text to that script's limits.
        otherwise: Fallback limits for scripts without a reference text.
        below, above: Minimum margins around a group's median, even if the group has no variance.
    """

    measure: str
    limits: Callable[[float], tuple[float, float]]
    otherwise: tuple[float, float]
    below: float
    above: float


def _token_length_limits(usual: float) -> tuple[float, float]:
    """Return the ``chars_per_token`` limits for the reference value ``usual``.

    Even a poorly covered language achieves a sixth of the best-covered language's gain over one
    character per token.
    """
    return min(0.7 * usual, 1 + (usual - 1) / 6), 2 * usual + 1


BANDS = (
    Band("chars_per_token", _token_length_limits, (0.2, 9.0), below=0.6, above=1.5),
    Band(
        "byte_share", lambda usual: (0.0, usual + 0.4), (0.0, 1.0), below=1.0, above=0.1
    ),
    Band(
        "token_entropy",
        lambda usual: (0.6 * usual, 1.0),
        (0.4, 1.0),
        below=0.06,
        above=1.0,
    ),
    Band("digit_switches", lambda usual: (0.0, 0.2), (0.0, 0.2), below=1.0, above=1.0),
)


@dataclass(frozen=True)
class FertilityRules:
    """Configuration for the fertility filter.

    A text needs at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them
    in repeated windows.

    A group's bands start at the script limits and converge to ``spreads`` interquartile ranges
    around its medians. The remaining gap halves with every ``halving_texts`` texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 4.0
    halving_texts: float = 3.0
    bands: tuple[Band, ...] = BANDS

    def base_failed(self) -> Column:
        """Flag texts that are too short or too repetitive, regardless of token metrics."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


def measure_fertility(
    docs_df: DataFrame,
    vocabulary_paths: Sequence[str],
    rules: FertilityRules = FertilityRules(),
) -> DataFrame:
    """Add each full text's ``COUNTS``, fertility metrics, ``script`` and script ``limits``.

    Token metrics are averaged over the tokenizer files in ``vocabulary_paths``. Words are encoded
    individually, so whitespace has no effect. ``chars_per_token`` counts only characters in words,
    ``byte_share`` is the fraction of tokens that are raw bytes, and ``token_entropy`` ranges from
    0 (a single repeated token) to 1 (no repeats within a window). ``digit_switches`` is the number
    of digit-letter transitions, which split tokens, per character.

    Null texts and texts without words get all zeros, the script ``None`` and no limits. All rows
    are preserved, including duplicates, and existing columns with the same names are overwritten.
    Empty input produces empty output.
    """
    loaders = [
        broadcast_vocabulary(docs_df.sparkSession, path) for path in vocabulary_paths
    ]
    script_table_bc = docs_df.sparkSession.sparkContext.broadcast(_script_table())
    token_metrics = "chars_per_token", "byte_share", "token_entropy"

    def make_measure() -> Measure:
        vocabularies = [
            (vocabulary := load(), vocabulary.byte_tokens()) for load in loaders
        ]

        def measure(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
            words = WordSpans(texts)
            hashes = words.hashes()
            counts = {
                "n_words": words.counts,
                "n_repeat_words": count_repeat_words(words, hashes),
                **count_characters(words),
                **count_lines(words),
            }
            factorized, metrics = factorize(hashes), []
            for vocabulary, is_byte in vocabularies:
                ids, sizes = vocabulary.encode_by_word(words, factorized)
                sums = (
                    counts["word_chars"],
                    segment_sums(is_byte[ids], sizes),
                    _window_entropy(ids, sizes),
                )
                metrics.append(np.stack(sums) / np.maximum(sizes, 1))
            scripts, n_transitions = _compute_script_stats(texts, script_table_bc.value)
            return {
                **{name: counts[name] for name in COUNTS},
                "script": scripts,
                **dict(zip(token_metrics, np.mean(metrics, axis=0))),
                "digit_switches": n_transitions / np.maximum(counts["word_chars"], 1),
            }

        return measure

    baseline = make_measure()(pa.array(REFERENCE_TEXTS.values()))
    limits = defaultdict(dict)
    for band in rules.bands:
        band_limits = [
            *map(band.limits, baseline[band.measure].tolist()),
            band.otherwise,
        ]
        for script, (low, high) in zip([*SCRIPTS, OTHER_SCRIPT], band_limits):
            limits[script][band.measure] = {"low": low, "high": high}
    limits_schema = ", ".join(
        f"{band.measure} struct<low double, high double>" for band in rules.bands
    )
    limits_map = F.from_json(
        F.lit(json.dumps(limits)), f"map<string, struct<{limits_schema}>>"
    )

    fields = [*(f"{name} long" for name in COUNTS), "script string"]
    fields += [f"{name} double" for name in (*token_metrics, "digit_switches")]
    metrics_col = measure_texts(
        make_measure, ", ".join(fields), portion_bytes=ENCODING_CHUNK_BYTES
    )
    return with_fields(docs_df, metrics_col).withColumn(
        "limits", F.try_element_at(limits_map, "script")
    )


def fit_bands(
    metrics_df: DataFrame,
    by: Sequence[str] = ("script",),
    rules: FertilityRules = FertilityRules(),
) -> DataFrame:
    """Fit a band for every metric in each ``group``, keyed by the ``by`` columns and the script.

    Only texts that pass the base rules and script limits are used, so low-quality text cannot set
    its own thresholds. Texts are deduplicated first, so duplicates cannot skew a band. Null is a
    valid group key. Metrics are rounded to keep the aggregation state for exact quartiles small.
    """
    group = F.struct(*dict.fromkeys([*by, "script"])).alias("group")
    metrics = [band.measure for band in rules.bands]
    is_valid = (
        ~rules.base_failed() & _first_out_of_band(F.col("limits"), rules).isNull()
    )
    valid_df = metrics_df.filter(is_valid).select(group, "limits", *metrics).distinct()
    quartiles = (
        F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
        for name in metrics
    )
    shrinkage = F.pow(0.5, F.col("n_texts") / rules.halving_texts)

    def fit_band(band: Band) -> Column:
        q1, median, q3 = (F.col(band.measure)[i] for i in range(3))
        margin = rules.spreads * (q3 - q1)
        limits = F.col("limits")[band.measure]
        empirical = {
            "low": F.greatest(
                median - F.greatest(margin, F.lit(band.below)), limits["low"]
            ),
            "high": F.least(
                median + F.greatest(margin, F.lit(band.above)), limits["high"]
            ),
        }
        bounds = (
            (bound + shrinkage * (limits[side] - bound)).alias(side)
            for side, bound in empirical.items()
        )
        return F.struct(*bounds)

    groups_df = valid_df.groupBy("group", "limits").agg(
        F.count("*").alias("n_texts"), *quartiles
    )
    return groups_df.withColumns(
        {band.measure: fit_band(band) for band in rules.bands}
    ).drop("limits")


def apply_bands(
    metrics_df: DataFrame, bands_df: DataFrame, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``outside`` (the first out-of-band metric, if any).

    Groups missing from ``bands_df`` fall back to the script limits, and texts without letters are
    always out of band. Bounds are inclusive. All rows are preserved, including duplicates, and
    existing columns with the same names are overwritten. Empty input produces empty output.
    """
    by = bands_df.schema["group"].dataType.names
    temp_col = unique_column_name(metrics_df, "bands")
    bounds = F.struct(*(band.measure for band in rules.bands)).alias("bounds")
    lookup_df = materialize_lookup(
        bands_df.select(F.struct("group", bounds).alias(temp_col))
    )
    joined_df = metrics_df.join(
        lookup_df, F.col(temp_col)["group"] == F.struct(*by), "left"
    )
    failed_metric = _first_out_of_band(
        F.coalesce(F.col(temp_col)["bounds"], "limits"), rules
    )
    result = F.struct(
        rules.base_failed().alias("base_failed"),
        (~rules.base_failed() & failed_metric.isNull()).alias("kept"),
        failed_metric.alias("outside"),
    )
    return with_fields(joined_df, result).drop(temp_col)


def _first_out_of_band(bounds: Column, rules: FertilityRules) -> Column:
    def flag_out_of_band(metric: str) -> Column:
        in_band = F.col(metric).between(bounds[metric]["low"], bounds[metric]["high"])
        return F.when(~in_band.eqNullSafe(True), F.lit(metric))

    return F.coalesce(*(flag_out_of_band(band.measure) for band in rules.bands))


def _window_entropy(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each text's normalized window entropies, weighted by the number of tokens per window."""
    n_windows = np.maximum(sizes // ENTROPY_WINDOW, 1)
    text_ids = segment_ids(n_windows)
    widths = (sizes[text_ids] + concat_ranges(0, n_windows)) // n_windows[text_ids]
    _, counts = unique_counts(segment_ids(widths) << 32 | ids)
    n_distinct = np.diff(segment_offsets(counts).searchsorted(segment_offsets(widths)))
    redundancy = segment_sums(counts * np.log(counts), n_distinct) / np.log(
        np.maximum(widths, 2)
    )
    return segment_sums(widths - redundancy, n_windows)


def _script_table() -> np.ndarray:
    """Map each code point to its index in (none, ``SCRIPTS``, other). Non-letters map to none."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full(len(code_points), len(SCRIPTS) + 1, np.uint8)
    for script_id, script in enumerate(SCRIPTS, 1):
        for match in regex.finditer(rf"\p{{Script={script}}}+", all_chars):
            table[match.start() : match.end()] = script_id
    return table * np.strings.isalpha(code_points.view("U1"))


def _compute_script_stats(
    texts: pa.Array, script_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's dominant script by letter count and its digit-letter transition count.

    Ties are broken by the order of ``SCRIPTS``.
    """
    names = [NO_SCRIPT, *SCRIPTS, OTHER_SCRIPT]
    sizes = pc.utf8_length(texts).to_numpy() + 1
    code_points = np.frombuffer(
        " ".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    scripts = script_table.take(code_points)
    n_bins = len(texts) * len(names)
    bins = np.repeat(np.arange(0, n_bins, len(names)), sizes)
    bins += scripts
    letter_counts = np.bincount(bins, minlength=n_bins).reshape(len(texts), -1)
    letter_counts[:, 0] = 0

    digit_idx = np.flatnonzero(code_points - ord("0") < 10)
    transitions = (scripts.take(digit_idx - 1) > 0).astype(int) + (
        scripts.take(digit_idx + 1) > 0
    )
    n_transitions = np.bincount(bins[digit_idx] // len(names), transitions, len(texts))
    return pa.array(names).take(letter_counts.argmax(axis=1)), n_transitions
