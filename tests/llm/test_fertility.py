"""Test fertility metrics against direct tokenizer output, and band filtering on corrupted text."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nightledger.llm import text_statistics
from nightledger.llm.fertility import (
    BANDS,
    COUNTS,
    apply_bands,
    fit_bands,
    measure_fertility,
)
from nightledger.llm.frames import stored
from nightledger.llm.vocabularies import broadcast_vocabulary, vocabulary_path
from nightledger.llm.words import WordSpans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    split_words,
)

TOKENIZER_MODEL = "piece_bpe_32k.model"
GROUP_COLUMNS = "lang", "script"
LATIN = "qxzjkv0123456789"
CYRILLIC = "ъыэжфц0123456789"
DIGITS = "0123456789+-/=:;"


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_entropy(ids):
    def normalised_entropy(window):
        entropy = -sum(
            n / len(window) * math.log(n / len(window))
            for n in Counter(window).values()
        )
        return entropy / math.log(len(window)) if len(window) > 1 else 1

    windows = np.array_split(ids[::-1], max(len(ids) // 64, 1))
    return sum(
        len(window) * normalised_entropy(window.tolist()) for window in windows
    ) / len(ids)


@given(st.lists(st.text("aaAé#  \n\n\r\x00", max_size=40), min_size=1, max_size=5))
@settings(deadline=None, max_examples=300)
def test_counts_match_python_reference(texts):
    words = WordSpans(pa.array(texts))
    counts = text_statistics.count_characters(words) | text_statistics.count_lines(
        words
    )
    counts["n_words"] = words.counts
    counts["n_repeat_words"] = text_statistics.count_repeat_words(words, words.hashes())
    assert list(zip(*(counts[name] for name in COUNTS))) == [*map(plain_counts, texts)]


def test_metrics_match_full_text_encoding(spark):
    texts = [
        generate_prose(1, 300),
        generate_prose(2, 20_000, "de"),
        generate_prose(3, 90, "ru"),
        "ᚠᚢᚦ ᚨᚱ",
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = collect_by_id(
        measure_fertility(
            make_documents_df(spark, texts), [vocabulary_path(TOKENIZER_MODEL)]
        )
    )
    tokenizer = SentencePieceProcessor(model_file=vocabulary_path(TOKENIZER_MODEL))
    for doc_id, text in enumerate(texts):
        row, ids = rows_by_id[doc_id], tokenizer.encode(" ".join(split_words(text)))
        assert tuple(row[name] for name in COUNTS) == plain_counts(text)
        expected = (0, 0, 0)
        if ids:
            expected = (
                row.word_chars / len(ids),
                np.mean(tokenizer.is_byte(ids)),
                reference_entropy(ids),
            )
        assert (
            row.chars_per_token,
            row.byte_share,
            row.token_entropy,
        ) == pytest.approx(expected)
    assert [rows_by_id[n].script for n in range(5)] == [
        "Latin",
        "Latin",
        "Cyrillic",
        "Other",
        "None",
    ]


def test_json_and_tiktoken_vocabularies_are_equivalent(spark):
    names = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
    json_vocab, tiktoken_vocab = (
        broadcast_vocabulary(spark, vocabulary_path(name))() for name in names
    )
    words = WordSpans(pa.array(["Plain words, it's said.", "東京 😀"]))
    ids, sizes = json_vocab.encode_by_word(words)
    assert ids.tolist() == tiktoken_vocab.encode_by_word(words)[0].tolist()
    for is_byte in (json_vocab.byte_tokens(), tiktoken_vocab.byte_tokens()):
        assert not is_byte[ids[: sizes[0]]].any() and is_byte[ids[sizes[0] :]].all()


def test_bands_are_fitted_and_applied_per_language(spark):
    rng = random.Random(0)
    clean = [
        (generate_prose(n, 60 + n, lang), lang)
        for lang in ("en", "ru")
        for n in range(60)
    ]
    clean += [(generate_prose(1, 80, "de"), None)] * 2
    # These texts are deliberately corrupted.
    noise = " ".join("".join(rng.choices("qxzjkv0123456789", k=8)) for _ in range(80))
    corrupted = {
        " ".join(
            f"{word},the,the,the" for word in generate_prose(1, 100).split()
        ): "token_entropy",
        noise: "chars_per_token",
        generate_prose(2, 49): None,
        f"{generate_prose(3, 80)} " * 2: None,
        None: "chars_per_token",
    }
    texts, languages = zip(
        *clean, *((text, "en") for text in [*corrupted, *[noise] * 200])
    )
    conflicting_cols = dict.fromkeys(
        ("kept", "script", "_bands", "group"), [0] * len(texts)
    )
    docs_df = make_documents_df(
        spark, texts, [None] * len(texts), lang=languages, **conflicting_cols
    )
    metrics_df = stored(measure_fertility(docs_df, [vocabulary_path(TOKENIZER_MODEL)]))
    bands_df = fit_bands(metrics_df, by=("lang", "script"))
    group_sizes = {row.group: row.n_texts for row in bands_df.collect()}
    assert group_sizes == {
        ("en", "Latin"): 60,
        ("ru", "Cyrillic"): 60,
        (None, "Latin"): 1,
    }
    rows = apply_bands(metrics_df, bands_df).collect()
    assert len(rows) == len(texts)
    assert {row.text: row.outside for row in rows if not row.kept} == corrupted
    assert {row.text for row in rows if row.base_failed} == set([*corrupted][2:])


def generate_noise(characters, seed=0):
    """Generate synthetic junk text that is long and varied enough to pass the base rules."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(characters, k=8)) for _ in range(80))


def compute_fertility(spark, pairs):
    texts, languages = zip(*pairs)
    docs_df = make_documents_df(spark, texts, lang=pa.array(languages, pa.string()))
    return stored(measure_fertility(docs_df, [vocabulary_path(TOKENIZER_MODEL)]))


def collect_rejected_pairs(spark, pairs):
    metrics_df = compute_fertility(spark, pairs)
    rows = apply_bands(metrics_df, fit_bands(metrics_df, GROUP_COLUMNS)).collect()
    assert len(rows) == len(pairs) and not any(row.base_failed for row in rows)
    return {(row.text, row.lang) for row in rows if not row.kept}


def make_labelled_texts(n_texts, text_lang, label_lang):
    return [
        (generate_prose(n, 150 + n % 50, text_lang), label_lang) for n in range(n_texts)
    ]


@pytest.mark.parametrize("lang", ["de", None])
def test_rejects_junk_in_small_rare_or_null_language_group(spark, lang):
    junk = [
        (generate_noise(characters), lang) for characters in (LATIN, DIGITS, CYRILLIC)
    ]
    clean = make_labelled_texts(60, "en", "en") + make_labelled_texts(7, "de", lang)
    assert collect_rejected_pairs(spark, clean + junk) == set(junk)


@pytest.mark.parametrize("n_junk", [1, 55])
def test_non_alphabetic_and_wrong_script_junk_does_not_define_bands(spark, n_junk):
    junk = [
        (generate_noise(characters, n), "en")
        for characters in (DIGITS, CYRILLIC)
        for n in range(n_junk)
    ]
    assert collect_rejected_pairs(
        spark, make_labelled_texts(600, "en", "en") + junk
    ) == set(junk)


@pytest.mark.parametrize("lang", ["el", "en", None])
def test_rare_or_secondary_script_uses_script_specific_bands(spark, lang):
    to_greek = str.maketrans("theronaigdslywu", "τηερωναιγδσλυβο")
    greek_texts = [
        (text.translate(to_greek), lang)
        for text, _ in make_labelled_texts(10, "en", lang)
    ]
    # This text is deliberately corrupted.
    padded = " ".join(f"{word},ααααααααα" for word in greek_texts[0][0].split()), lang
    assert collect_rejected_pairs(
        spark, [*make_labelled_texts(60, "en", "en"), *greek_texts, padded]
    ) == {padded}


def test_rejects_junk_in_very_small_corpus(spark):
    junk = [(generate_noise(DIGITS), "en"), (generate_noise(LATIN), "en")]
    assert collect_rejected_pairs(
        spark, make_labelled_texts(8, "en", "en") + junk
    ) == set(junk)
    assert collect_rejected_pairs(spark, junk[:1]) == set(junk[:1])


@pytest.mark.parametrize("by", [GROUP_COLUMNS, ("script",), ("lang",)])
def test_fitted_bands_apply_to_unseen_groups_in_new_corpus(spark, by):
    train_df = compute_fertility(spark, make_labelled_texts(60, "en", "en"))
    junk = [
        (generate_noise(characters, n), "de")
        for characters in (LATIN, CYRILLIC, DIGITS)
        for n in range(6)
    ]
    unseen_df = compute_fertility(spark, make_labelled_texts(1, "de", "de") + junk)
    rows_by_id = collect_by_id(apply_bands(unseen_df, fit_bands(train_df, by)))
    assert [rows_by_id[n].kept for n in sorted(rows_by_id)] == [True] + [False] * len(
        junk
    )


EVERYDAY_WORDS = {
    "hi": "यह एक घर है और मैं उस में रहता हूँ आज मौसम बहुत अच्छा बच्चे स्कूल जाते पानी खाना किताब",
    "ru": "это дом и я в нём живу сегодня погода очень хорошая дети ходят школу вода книга город",
    "ar": "هذا بيت وأنا أسكن فيه اليوم الطقس جميل جدا الأطفال يذهبون إلى المدرسة ماء كتاب مدينة",
    "ka": "ეს სახლი არის და მე აქ ვცხოვრობ დღეს ამინდი ძალიან კარგია ბავშვები სკოლა წყალი წიგნი",
}


@pytest.mark.parametrize("size", [1, 4, 5, 49, 50])
def test_filter_results_are_stable_across_group_sizes(spark, size):
    clean = make_labelled_texts(60, "en", "en")
    junk = []
    for (lang, words), seed in product(EVERYDAY_WORDS.items(), range(size)):
        text = " ".join(random.Random(seed).choices(words.split(), k=150))
        noise = generate_noise(
            [*sorted(set(filter(str.isalpha, words))), *"0123456789"], seed
        )
        clean += [(text, lang), (text, None)]
        junk += [(noise, lang), (noise, None), (noise, "of junk alone")]
    assert collect_rejected_pairs(spark, clean + junk) == set(junk)


def test_band_filtering_matches_python_reference(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    small_groups_df = docs_df.withColumn(
        "lang", F.expr("lang || if(doc_id < 300, doc_id % 9, 9)")
    )
    metrics_df = stored(
        measure_fertility(small_groups_df, [vocabulary_path(TOKENIZER_MODEL)]).drop(
            "text"
        )
    )
    rows = apply_bands(metrics_df, fit_bands(metrics_df, GROUP_COLUMNS)).collect()
    groups = defaultdict(set)

    def passes_filters(row, bounds):
        in_bounds = all(
            low <= row[band.measure] <= high for band, (low, high) in zip(BANDS, bounds)
        )
        return in_bounds and row.n_words >= max(50, 2 * row.n_repeat_words)

    def compute_bounds(row):
        by_metric = zip(*groups[row.lang, row.script])
        for band, (lower_limit, upper_limit), values in zip(
            BANDS, row.limits, by_metric
        ):
            q1, median, q3 = np.quantile(np.round(values, 3), [0.25, 0.5, 0.75])
            low = max(lower_limit, median - max(4 * (q3 - q1), band.below))
            high = min(upper_limit, median + max(4 * (q3 - q1), band.above))
            weight = 1 - 2 ** (-len(values) / 3)
            yield lower_limit + weight * (low - lower_limit), upper_limit + weight * (
                high - upper_limit
            )

    eligible_rows = [
        row for row in rows if row.limits and passes_filters(row, row.limits)
    ]
    for row in eligible_rows:
        groups[row.lang, row.script].add(tuple(row[band.measure] for band in BANDS))
    expected = {
        row.doc_id for row in eligible_rows if passes_filters(row, compute_bounds(row))
    }
    assert {row.doc_id for row in rows if row.kept} == expected and len(expected) < len(
        eligible_rows
    )
