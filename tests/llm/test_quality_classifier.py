"""Tests for the additive model and quality classifier using brute force and held-out accuracy."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import quality_classifier
from nightledger.llm.additive_model import BoostingConfig, fit_additive_model
from nightledger.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
    text_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
)


def generate_low_quality_text(seed):
    """Generate prose corrupted with symbols, uppercase exclamations or repeated words."""
    words = generate_prose(seed, 60 + seed % 50).split()
    corrupted_variants = [
        [f"{w}###" for w in words],
        [f"{w.upper()}!!" for w in words],
        words[:4] * 25,
    ]
    return " ".join(corrupted_variants[seed % 3])


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(
        spark,
        (
            generate_prose(n, 60 + n % 50) if n % 4 else generate_low_quality_text(n)
            for n in range(400)
        ),
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_quality_model(
        corpus, make_labels_df(spark, ((n, int(n % 4 > 0)) for n in range(300)))
    )


def brute_force_boosting(rows, labels, config):
    """Boost two features and their interaction by exhaustive tree search; return probabilities."""
    log_odds = [math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))] * len(
        rows
    )
    all_indices = range(len(rows))
    thresholds = sorted({value for row in rows for value in row})

    def compute_step_and_gain(leaf):
        probabilities = {n: 1 / (1 + math.exp(-log_odds[n])) for n in leaf}
        gradient = sum(labels[n] - p for n, p in probabilities.items())
        step = gradient / (
            sum(p * (1 - p) for p in probabilities.values()) + config.ridge
        )
        return step, step * gradient

    def select_best_tree(trees):
        return max(
            trees,
            key=lambda leaves: sum(compute_step_and_gain(leaf)[1] for leaf in leaves),
        )

    def split(leaf, feature, threshold):
        return [
            [n for n in leaf if (rows[n][feature] > threshold) == is_right]
            for is_right in (False, True)
        ]

    def find_best_split(leaf, feature):
        return select_best_tree(
            [
                *filter(
                    all, (split(leaf, feature, threshold) for threshold in thresholds)
                )
            ]
            or [[leaf]]
        )

    def update_log_odds(leaves):
        for leaf, (step, _) in [(leaf, compute_step_and_gain(leaf)) for leaf in leaves]:
            for n in leaf:
                log_odds[n] += config.learning_rate * step

    for _, feature in product(range(config.cycles), (0, 1)):
        update_log_odds(
            [
                leaf
                for child in find_best_split(all_indices, feature)
                for leaf in find_best_split(child, feature)
            ]
        )
    interaction_trees = [
        [
            leaf
            for child in split(all_indices, 0, threshold_0)
            for leaf in split(child, 1, threshold_1)
        ]
        for threshold_0, threshold_1 in product(thresholds, thresholds)
    ]
    for _ in range(config.pair_cycles):
        update_log_odds(select_best_tree(interaction_trees))
    return [1 / (1 + math.exp(-logit)) for logit in log_odds]


def test_lookup_tables_match_brute_force_boosting():
    rng = np.random.default_rng(2)
    config = BoostingConfig(cycles=6, pair_cycles=4)
    features = rng.integers(0, 6, (240, 2)).astype(float)
    labels = (features[:, 0] * (features[:, 1] - 2) + rng.normal(0, 3, 240) > 1).astype(
        float
    )
    expected = brute_force_boosting(features.tolist(), labels.tolist(), config)
    assert fit_additive_model(features, labels, config).probability(
        features
    ) == pytest.approx(expected)


def test_interaction_term_learns_xor_pattern():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def compute_accuracy(fitted_model):
        return np.mean(
            (fitted_model.probability(features[2000:]) > 0.5) == labels[2000:]
        )

    interaction_model = fit_additive_model(
        features[:2000], labels[:2000], BoostingConfig(pairs=1)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert compute_accuracy(interaction_model) > 0.95
    assert (
        compute_accuracy(
            fit_additive_model(features[:2000], labels[:2000], BoostingConfig(pairs=0))
        )
        < 0.6
    )


def test_main_effect_learns_interval_with_constant_feature_present():
    features = np.column_stack([np.linspace(0, 1, 1000), np.ones(1000)])
    fitted_model = fit_additive_model(
        features, (abs(features[:, 0] - 0.5) < 0.2).astype(float), BoostingConfig()
    )
    probabilities = fitted_model.probability(np.array([[-5, 1], [0.5, 9], [0.9, 1]]))
    assert probabilities == pytest.approx([0, 1, 0], abs=0.05)


def test_text_features_match_hand_computed_values():
    actual = text_features(pa.array(["Go go go!\n\nGo go go!\n12 #", ""]))
    expected = {
        "words": 8,
        "word_length": 17 / 8,
        "line_length": 8 / 3,
        "upper_share": 2 / 17,
        "symbol_share": 1 / 17,
        "distinct_word_share": 5 / 8,
        "repeat_word_share": 6 / 8,
        "dup_line_share": 1 / 3,
    }
    assert {name: actual[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in actual.values())


def test_held_out_documents_are_classified(corpus, model):
    scored = collect_by_id(score_quality(corpus.where("doc_id >= 300"), model))
    assert np.mean([row.predicted == (n % 4 > 0) for n, row in scored.items()]) >= 0.98
    filtered_df = filter_by_quality(corpus.where("doc_id >= 300"), model)
    assert filtered_df.columns == corpus.columns
    assert set(collect_by_id(filtered_df)) == {
        n for n, row in scored.items() if row.predicted
    }


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(1, 3000) + " buy###" * 30_000,
    ]
    docs = make_documents_df(
        spark, texts, [None] * len(texts), score=["old"] * len(texts)
    )
    rows = score_quality(docs, model, threshold=0.3).collect()
    assert len(rows) == len(texts)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    scores = {row.text: row.score for row in rows}
    assert scores[None] == scores[""] and scores[texts[-1]] < 0.3


def test_training_sample_is_capped_at_max_rows(spark, corpus, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_additive_model", lambda features, *_: len(features)
    )
    labels_df = make_labels_df(spark, ((n, n % 2) for n in range(4000)))
    assert 35 <= fit_quality_model(corpus.union(corpus), labels_df, max_rows=50) <= 50
    assert fit_quality_model(corpus.union(corpus), labels_df.union(labels_df)) == 400


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, corpus):
    def fit_and_score(*labels):
        fitted_model = fit_quality_model(corpus, make_labels_df(spark, labels))
        return score_quality(corpus, fitted_model).first().score

    assert fit_and_score((1, None), (None, 1), (999, 0)) == 0.5
    assert fit_and_score((1, 1), (1, 0), (2, 0)) == pytest.approx(0.25)
