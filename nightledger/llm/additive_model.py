"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The log-odds of a row is an intercept plus one lookup table entry per term, where a term is one
binned feature or a pair of them. Boosting cycles through the terms, fits a shallow tree to each
term's gradient histogram, and adds it to that term's table. See Lou, Caruana, Gehrke and Hooker,
"Accurate Intelligible Models with Pairwise Interactions" (KDD 2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``ridge`` is an L2 penalty that shrinks leaves with few rows."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 40
    pair_cycles: int = 15
    learning_rate: float = 0.1
    ridge: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` with an axis for each of its ``features``, binned at their ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's flat index into the lookup table."""
        axes = zip(self.features, self.edges)
        bins = [edges.searchsorted(rows[:, feature]) for feature, edges in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _logistic(log_odds)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> AdditiveModel:
    """Fit all main effects, then the pairwise interactions that best explain the residuals.

    If either class is missing, return an intercept-only model that predicts the smoothed positive
    rate (0.5 for empty input).
    """
    positives = int(labels.sum())
    intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    if positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    fine_edges = [_quantile_edges(values, config.bins) for values in rows.T]
    main_effects = [
        _init_term((feature,), fine_edges) for feature in range(len(fine_edges))
    ]
    _boost(main_effects, rows, labels, log_odds, config.cycles, config)
    interactions = _select_interaction_terms(rows, labels, log_odds, config)
    _boost(interactions, rows, labels, log_odds, config.pair_cycles, config)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    config: BoostingConfig,
) -> None:
    """Add a tree to each term's table for ``cycles`` rounds, updating ``log_odds`` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            histograms = _histograms(
                cells, term.table.shape, _derivatives(labels, log_odds)
            )
            step = config.learning_rate * _fit_shallow_tree(histograms, config.ridge)
            term.table[...] += step
            log_odds += step.take(cells)


def _select_interaction_terms(
    rows: np.ndarray, labels: np.ndarray, log_odds: np.ndarray, config: BoostingConfig
) -> list[Term]:
    """Return zero-initialized terms for the feature pairs with the highest single-tree gain."""
    coarse_edges = [_quantile_edges(values, config.pair_bins) for values in rows.T]
    bins = [edges.searchsorted(values) for edges, values in zip(coarse_edges, rows.T)]
    derivatives = _derivatives(labels, log_odds)

    def compute_gain(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        histograms = _histograms(cells, term.table.shape, derivatives)
        return float(
            (_fit_shallow_tree(histograms, config.ridge) * histograms[0]).sum()
        )

    terms = [
        _init_term(pair, coarse_edges)
        for pair in combinations(range(len(coarse_edges)), 2)
    ]
    return sorted(terms, key=compute_gain, reverse=True)[: config.pairs]


def _fit_shallow_tree(histograms: np.ndarray, ridge: float) -> np.ndarray:
    """Fit a tree with up to four leaves and return the Newton step for each cell.

    ``histograms`` holds the gradient and Hessian sums. A single feature is split to depth two; a
    pair is split into the best quadrants, which captures effects that neither feature shows alone.
    """
    if histograms.ndim == 2:
        children = _best_split_1d(histograms, slice(0, histograms.shape[1]), ridge)
        leaves = [
            node
            for child in children
            for node in _best_split_1d(histograms, child, ridge)
        ]
    else:
        leaves = _best_split_2d(histograms, ridge)
    step = np.zeros(histograms.shape[1:])
    for leaf in leaves:
        step[leaf] = histograms[0][leaf].sum() / (histograms[1][leaf].sum() + ridge)
    return step


def _best_split_1d(histograms: np.ndarray, bins: slice, ridge: float) -> list[slice]:
    """Split ``bins`` at the point of maximum gain."""
    if bins.stop - bins.start < 2:
        return [bins]
    left = histograms[:, bins].cumsum(axis=1)
    gains = _gain(left, ridge) + _gain(left[:, -1:] - left, ridge)
    split_index = bins.start + int(gains[:-1].argmax()) + 1
    return [slice(bins.start, split_index), slice(split_index, bins.stop)]


def _best_split_2d(histograms: np.ndarray, ridge: float) -> list[tuple[slice, slice]]:
    top_left = histograms.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    gains = sum(_gain(quadrant, ridge) for quadrant in quadrants)
    row, column = (
        int(index) + 1 for index in np.unravel_index(gains.argmax(), gains.shape)
    )
    return [
        (rows, columns)
        for rows in (slice(row), slice(row, None))
        for columns in (slice(column), slice(column, None))
    ]


def _gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + ridge)


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probability = _logistic(log_odds)
    return labels - probability, probability * (1 - probability)


def _histograms(
    cells: np.ndarray, shape: tuple[int, ...], weights: tuple[np.ndarray, ...]
) -> np.ndarray:
    return np.stack(
        [np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in weights]
    )


def _quantile_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute roughly equal-frequency bin edges, each midway between two observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, bins) / bins, method="lower")
    lower_indices = np.unique(
        distinct.searchsorted(quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(features, term_edges, np.zeros([len(axis) + 1 for axis in term_edges]))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
