"""Tests for language identification using an unhashed naive Bayes reference and held-out texts."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from nightledger.llm import language_id
from nightledger.llm.language_id import fit_languages, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_prose,
)


def ngrams(text):
    normalized = "".join(char if char.isalpha() else " " for char in text.lower())
    padded = f" {' '.join(normalized.split())} "
    grams = (
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    )
    return [gram for gram in grams if gram.strip()]


def fit_on_examples(spark, examples):
    texts, languages = zip(*examples)
    return fit_languages(
        make_documents_df(spark, texts, lang=pa.array(languages, pa.string()))
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_prose(n, 40, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return fit_on_examples(
        spark, [*examples, (None, "en"), (generate_prose(0, 5000, "ru"), None)]
    )


def test_posterior_matches_reference_naive_bayes(spark):
    examples = [("Ab ab, c", "x"), ("Ab ab, c", "x"), ("bä ca1b", "y")]
    texts = ["A", "  bÄ -- c", "ca"]
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(spark, texts), fit_on_examples(spark, examples)
        )
    )

    def compute_joint_likelihood(text, language):
        class_examples = [example for example, label in examples if label == language]
        counts = Counter(gram for example in class_examples for gram in ngrams(example))
        smoothed_total = counts.total() + 0.1 * 2**language_id.MAX_BUCKET_BITS
        return len(class_examples) * math.prod(
            (counts[gram] + 0.1) / smoothed_total for gram in ngrams(text)
        )

    for doc_id, text in enumerate(texts):
        likelihoods = {
            language: compute_joint_likelihood(text, language) for language in "xy"
        }
        expected_lang = max(likelihoods, key=likelihoods.get)
        assert predictions[doc_id].lang_pred == expected_lang
        assert predictions[doc_id].score == pytest.approx(
            likelihoods[expected_lang] / sum(likelihoods.values()), rel=1e-4
        )


def test_identifies_held_out_documents_using_full_text(spark, model):
    cases = [
        (generate_prose(n, 6, lang), lang)
        for lang in SYLLABLES
        for n in range(100, 130)
    ]
    cases.append(
        (f"{generate_prose(1, 5000, 'en')} {generate_prose(2, 100_000, 'de')}", "de")
    )
    texts, languages = zip(*cases)
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert tuple(predictions[n].lang_pred for n in range(len(texts))) == languages


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, *[""] * 30_000]
    docs = make_documents_df(
        spark, texts, [None] * len(texts), score=["old"] * len(texts)
    )
    rows = identify_languages(docs.union(docs), model).toArrow().to_pylist()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_handles_many_tied_languages_and_unlabeled_training_data(spark):
    docs = make_documents_df(spark, ["same"])

    def fit_and_predict(examples):
        return tuple(
            identify_languages(docs, fit_on_examples(spark, examples)).first()[2:]
        )

    assert fit_and_predict([("same", f"l{n:03}") for n in range(100)]) == (
        "l000",
        pytest.approx(0.01),
    )
    assert fit_and_predict([("same", None)]) == ("und", 0)


def test_combining_marks_distinguish_words_but_do_not_count_as_letters(spark):
    texts = ["का मी तो", "की मे ता", "ा ी \ufe0f 1\u20e3"]
    model = fit_on_examples(spark, [(texts[0], "one"), (texts[1], "other")])
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert [predictions[n].lang_pred for n in range(3)] == ["one", "other", "und"]
    assert predictions[0].score > 0.99


def test_oversized_likelihood_matrix_raises_instead_of_reducing_buckets(spark):
    docs = make_documents_df(spark, ["word"] * 129, lang=[f"l{n}" for n in range(129)])
    with pytest.raises(ValueError, match="fewer bucket_bits"):
        fit_languages(docs)
    assert fit_languages(docs, bucket_bits=10).log_likelihoods.shape == (1024, 129)
