"""Tests for the GRU language model using a step-by-step reference and held-out likelihood."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from nightledger.llm import gru, language_model
from nightledger.llm.gru import Network
from nightledger.llm.language_model import fit_language_model, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    lower_ascii,
    generate_prose,
    split_words,
)

TINY_NETWORK = Network(classes=3, class_size=4, embedding=3, hidden=5, window=4)
SMALL_NETWORK = Network(classes=8, class_size=8, embedding=8, hidden=16)


def random_weights():
    size = len(TINY_NETWORK.initial_weights(np.zeros(TINY_NETWORK.n_units), 0))
    return np.random.default_rng(0).normal(0, 0.7, size)


def reference_loss(flat_weights, token_ids):
    weights = TINY_NETWORK.views(flat_weights)
    state = np.zeros(TINY_NETWORK.hidden)
    log_likelihood = 0.0
    for prev_token_id, token_id in zip([TINY_NETWORK.n_units, *token_ids], token_ids):
        input_proj = np.split(
            weights.from_input @ [*weights.embeddings[prev_token_id], 1], 3
        )
        hidden_proj = np.split(weights.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(token_id, TINY_NETWORK.class_size)
        for matrix, target in (
            (weights.to_class, class_id),
            (weights.to_member[class_id], member_id),
        ):
            logits = matrix @ [*state, 1]
            log_likelihood += logits[target] - np.logaddexp.reduce(logits)
    return log_likelihood


def tokens_of(text):
    return [*split_words(lower_ascii(text)), None]


def test_hidden_state_carries_across_scoring_windows(monkeypatch):
    monkeypatch.setattr(gru, "SCORING_WINDOW_UNITS", 9)
    flat_weights = random_weights()
    lengths = np.array([1, 30, 7, 7, 2, 25, 19, 1])
    token_ids = np.random.default_rng(1).integers(
        0, TINY_NETWORK.n_units, lengths.sum()
    )
    expected = [
        reference_loss(flat_weights, sequence)
        for sequence in np.split(token_ids, lengths.cumsum()[:-1])
    ]
    assert TINY_NETWORK.log_likelihoods(
        flat_weights, token_ids, lengths
    ) == pytest.approx(expected)


@pytest.mark.parametrize("offset", [-200, 0, 200])
def test_float32_scores_are_numerically_stable_for_extreme_logits(offset):
    flat_weights = random_weights()
    lengths = np.arange(1, 41)
    token_ids = np.random.default_rng(1).integers(
        0, TINY_NETWORK.n_units, lengths.sum()
    )
    expected = [
        reference_loss(flat_weights, sequence)
        for sequence in np.split(token_ids, lengths.cumsum()[:-1])
    ]
    TINY_NETWORK.views(flat_weights).to_class[:, -1] += offset
    TINY_NETWORK.views(flat_weights).to_member[1, :, -1] += offset
    actual = TINY_NETWORK.log_likelihoods(
        flat_weights.astype(np.float32), token_ids, lengths
    )
    assert actual == pytest.approx(expected, rel=1e-4)


def test_two_token_sequence_probabilities_sum_to_one():
    pairs = np.indices((TINY_NETWORK.n_units, TINY_NETWORK.n_units)).reshape(2, -1).T
    log_likelihoods = TINY_NETWORK.log_likelihoods(
        random_weights(), pairs.ravel(), np.full(len(pairs), 2)
    )
    assert np.exp(log_likelihoods).sum() == pytest.approx(1)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(2)
    flat_weights = random_weights()
    inputs, targets = rng.integers(0, TINY_NETWORK.n_units, (2, 4, 3))
    inputs[2, 1] = TINY_NETWORK.n_units
    state = rng.uniform(-1, 1, (TINY_NETWORK.hidden, 3))

    def compute_loss(params):
        states = gru.run_forward(TINY_NETWORK.views(params), inputs, state).states
        return -gru.predict(TINY_NETWORK.views(params), states, targets)[0].sum()

    weights = TINY_NETWORK.views(flat_weights)
    gradients = np.ones_like(flat_weights)
    activations = gru.run_forward(weights, inputs, state)
    _, state_gradients = gru.predict(
        weights, activations.states, targets, TINY_NETWORK.views(gradients)
    )
    gru.run_backward(
        weights, inputs, activations, state_gradients, TINY_NETWORK.views(gradients)
    )
    expected = [
        (compute_loss(flat_weights + step) - compute_loss(flat_weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(flat_weights))
    ]
    assert gradients == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("max_frequent", [1 << 22, 40])
def test_token_counts_and_unigram_scores_match_brute_force(
    spark, max_frequent, monkeypatch
):
    monkeypatch.setattr(language_model, "MAX_FREQUENT_TOKENS", max_frequent)
    train_texts = (
        [generate_prose(n, 40) for n in range(40)] + ["One one"] * 3 + [None, ""]
    )
    texts = [
        *train_texts[:5],
        generate_prose(99, 40, "de"),
        generate_prose(98, 8000),
        *EDGE_CASE_TEXTS,
    ]
    model = fit_language_model(make_documents_df(spark, train_texts), SMALL_NETWORK)
    scored = collect_by_id(score_documents(make_documents_df(spark, texts), model))

    counts = Counter(token for text in train_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert scored[doc_id][1:5] == (
            len(tokens),
            n_known,
            counts.total(),
            pytest.approx(base_score),
        )
        assert -math.inf < scored[doc_id].score < 0


def test_distributed_training_learns_word_order_and_generalizes(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FAN_IN", 2)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 8000)

    def make_cyclic_words(start):
        return [f"w{(start + step) % 20}" for step in range(30 + start % 47)]

    model = fit_language_model(
        make_documents_df(spark, (" ".join(make_cyclic_words(n)) for n in range(900))),
        SMALL_NETWORK,
    )
    words = make_cyclic_words(920)
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    scored = collect_by_id(score_documents(make_documents_df(spark, texts), model))
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert (
        scored[0].score > scored[0].base_score / 3
        and scored[1].score < scored[1].base_score
    )


def test_weights_are_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 2000)
    docs = make_documents_df(spark, [generate_prose(n % 150, 40) for n in range(200)])
    expected, actual = (
        fit_language_model(docs.repartition(n), SMALL_NETWORK).weights for n in (1, 32)
    )
    assert (expected == actual).all()


def test_default_network_assigns_unique_ids_to_words_with_common_prefix(spark):
    words = [f"word{n}" for n in range(3000)]
    vocabulary = fit_language_model(make_documents_df(spark, [" ".join(words)])).lexicon
    assert len(set(vocabulary.units) - set(vocabulary.shared_units)) == len(words) + 1


def test_untrained_model_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    model = fit_language_model(make_documents_df(spark, []), TINY_NETWORK)
    docs = make_documents_df(
        spark, ["a b", "a b", None], [1, 1, None], score=[9] * 3, row=[4, 5, 6]
    )
    rows = sorted(
        score_documents(docs, model, keep=("row", "doc_id", "score")).collect()
    )
    assert [(row.row, row.doc_id, row.n_tokens, row.n_known) for row in rows] == [
        (4, 1, 3, 0),
        (5, 1, 3, 0),
        (6, None, 1, 0),
    ]
    assert all(row.base_score == row.train_tokens == 0 > row.score for row in rows)
