"""Least-squares tree boosting for one subject's data (a few thousand rows) within a Spark task."""

import numpy as np


def _bin_codes(
    x: np.ndarray, n_train: int, max_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin each column by its training quantiles; return the bin codes and each bin's column index.

    Bins are indexed consecutively across columns, so one histogram covers every candidate split.
    """
    quantile_levels = np.arange(1, max_bins) / max_bins
    quantiles = np.quantile(x[:n_train], quantile_levels, axis=0, method="midpoint")
    codes, bin_columns = [], []
    for column, edges in enumerate(map(np.unique, quantiles.T)):
        codes.append(len(bin_columns) + np.searchsorted(edges, x[:, column]))
        bin_columns += [column] * (len(edges) + 1)
    return np.column_stack(codes), np.array(bin_columns)


def _best_split_bins(
    cell_idx: np.ndarray,
    deviations: np.ndarray,
    counts: np.ndarray,
    bin_columns: np.ndarray,
) -> np.ndarray:
    """Return the bin to split after in each node for the largest reduction in squared error.

    ``cell_idx`` holds a flat index into the node-by-bin histogram for every row and column.
    Deviations from a node's mean sum to zero, so their cumulative sum resets at each column.
    """
    shape = (len(counts), len(bin_columns))
    n = counts[:, None]
    flat_idx = cell_idx.ravel()
    n_cells = shape[0] * shape[1]
    weights = deviations.repeat(cell_idx.shape[1])
    left_sum = np.bincount(flat_idx, weights, n_cells).reshape(shape).cumsum(axis=1)
    n_left = (
        np.bincount(flat_idx, None, n_cells).reshape(shape).cumsum(axis=1)
        - n * bin_columns
    )
    count_product = n_left * (n - n_left)
    best = (left_sum * left_sum / np.maximum(count_product, 1)).argmax(axis=1)
    return np.where(
        count_product[np.arange(len(counts)), best] > 0, best, len(bin_columns) - 1
    )


def fit_predict_boosted(
    x: np.ndarray,
    y: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
    max_bins: int,
) -> np.ndarray:
    """Fit the first ``len(y)`` rows of ``x`` to ``y``, and return a prediction for every row."""
    n_train, row_idx = len(y), np.arange(len(x))
    codes, bin_columns = _bin_codes(x, n_train, max_bins)
    predictions = np.full(len(x), y.mean())
    for _ in range(n_trees):
        residuals = y - predictions[:n_train]
        nodes = np.zeros(len(x), dtype=np.intp)
        for level in range(depth + 1):
            train_nodes = nodes[:n_train]
            counts = np.bincount(train_nodes, None, 2**level)
            means = np.bincount(train_nodes, residuals, 2**level) / np.maximum(
                counts, 1
            )
            if level < depth:
                cell_idx = codes[:n_train] + train_nodes[:, None] * len(bin_columns)
                split_bins = _best_split_bins(
                    cell_idx, residuals - means[train_nodes], counts, bin_columns
                )[nodes]
                nodes = 2 * nodes + (
                    codes[row_idx, bin_columns[split_bins]] > split_bins
                )
        predictions += learning_rate * means[nodes]
    return predictions
