"""Objective function and Newton solver for the good-night model.

The model is a logistic regression on standardised features. It minimises the class-balanced
log-loss plus an L2 penalty of half the squared coefficients; the intercept is not penalised. With
15 parameters, Newton's method converges in about five passes over the data. Each pass only
computes a sum, so the solver works on both a single subject's rows and a distributed dataset.
"""

from collections.abc import Callable

import numpy as np

from nightledger.functions.statistics import ROUNDING

MAX_ITERATIONS = 4000
# Convergence is quadratic, so the error after a step this small is roughly the step size squared.
STEP_TOLERANCE = 1e-5


def feature_scales(n: int, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Return each feature's population standard deviation, or 1 if it is within rounding error."""
    return np.where(std > n * ROUNDING * np.abs(mean), std, 1.0)


def class_weights(n: int, n_positive: int) -> tuple[float, float]:
    """Return balanced class weights for ``n`` samples as (bad night, good night)."""
    return n / (2 * (n - n_positive)), n / (2 * n_positive)


def loss_terms(
    x_scaled: np.ndarray,
    labels: np.ndarray,
    weights: tuple[float, float],
    parameters: np.ndarray,
) -> np.ndarray:
    """Return the weighted log-loss, gradient and Hessian of a batch as one flat vector.

    ``parameters`` are the coefficients followed by the intercept.
    """
    design = np.column_stack([x_scaled, np.ones(len(x_scaled))])
    log_odds = design @ parameters
    softplus = np.logaddexp(0.0, log_odds)
    probability = np.exp(log_odds - softplus)
    sample_weights = np.take(weights, labels)
    loss = sample_weights @ (softplus - labels * log_odds)
    gradient = (sample_weights * (probability - labels)) @ design
    hessian = (design.T * (sample_weights * probability * (1 - probability))) @ design
    return np.concatenate([[loss], gradient, hessian.ravel()])


def minimize(
    loss_terms_fn: Callable[[np.ndarray], np.ndarray],
    n_models: int,
    n_features: int,
    l2_strength: float = 1.0,
) -> np.ndarray:
    """Optimise several models at once and return their parameters, one row per model.

    ``loss_terms_fn`` maps a parameter matrix to each model's ``loss_terms`` summed over its
    training data. A step that increases a model's objective is halved and retried.
    ``l2_strength`` scales the L2 penalty.
    """
    n_params = n_features + 1
    penalty = np.append(np.full(n_features, l2_strength), 0.0)
    best_params, step = np.zeros((2, n_models, n_params))
    best_objective = np.full(n_models, np.inf)
    for _ in range(MAX_ITERATIONS):
        candidate = best_params + step
        loss, gradient, hessian = np.split(
            loss_terms_fn(candidate), [1, 1 + n_params], axis=1
        )
        objective = loss[:, 0] + candidate**2 @ penalty / 2
        improved = objective <= best_objective * (1 + 1e-12)
        best_params[improved], best_objective[improved] = (
            candidate[improved],
            objective[improved],
        )
        gradient = gradient + penalty * candidate
        hessian = hessian.reshape(-1, n_params, n_params) + np.diag(penalty)
        step /= 2
        step[improved] = -np.linalg.solve(
            hessian[improved], gradient[improved, :, None]
        )[..., 0]
        if np.abs(step).max() < STEP_TOLERANCE:
            break
    return best_params + step
