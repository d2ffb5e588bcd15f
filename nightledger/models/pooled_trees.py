"""Gradient-boosted trees fitted on data pooled across subjects.

Binning, losses and splits match MLlib's ``GBTRegressor`` and ``GBTClassifier``. MLlib stores
several objects per row and scans them all for every level of every tree. Here the data stays on
the executors as binned blocks, and each level is one distributed histogram aggregation with one
task per core. Histograms are built only for the smaller child of each split; its sibling's is
derived by subtraction from the parent. The amount of data collected to the driver is independent
of the row count.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.models.working_copies import (
    Block,
    PassRunner,
    make_local_pass_runner,
    passes_on_cluster,
)
from nightledger.session import get_shared_folder

# Approximate sample size for computing bin edges, as in MLlib. The trees train on all rows.
_BINNING_SAMPLE_ROWS = 10_000

# Up to this many blocks, a pass costs less than launching a job, so a single task runs all passes.
_MAX_SINGLE_TASK_BLOCKS = 4

# Adjacent columns share a joint histogram table with at most this many bin combinations.
_CELLS_PER_TABLE = 8192

# Bin indices and per-level node indices are uint8. A split after this bin sends all rows left.
_LAST_BIN = 255

# (split column, last bin of the left child), indexed by level and node.
Splits = list[list[tuple[int, int]]]

# (splits, leaf values added to the prediction).
Tree = tuple[Splits, list[float]]


class BoostingParams(NamedTuple):
    """Boosting hyperparameters (at most 8 levels and 256 bins) and the binning sample seed."""

    n_trees: int
    depth: int
    learning_rate: float
    max_bins: int
    seed: int


class BoostedTrees(
    Transformer,
    HasInputCols,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Adds the prediction column; a classifier also adds ``rawPrediction`` and ``probability``."""

    edges = Param(Params._dummy(), "edges", "The upper edges of each input's bins")
    trees = Param(Params._dummy(), "trees", "The splits and leaves of each tree")
    classifies = Param(
        Params._dummy(), "classifies", "Whether the trees give half the log-odds"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        edges = self.getOrDefault(self.edges)
        trees = self.getOrDefault(self.trees)

        @F.arrow_udf("double")
        def predict(*features: pa.Array) -> pa.Array:
            if np.isnan(values := _as_matrix(features)).any():
                raise ValueError(
                    "Boosted trees cannot score a row with a missing input."
                )
            return pa.array(_predict(_bin_codes(values, edges), trees))

        raw_prediction = predict(*self.getInputCols())
        if not self.getOrDefault(self.classifies):
            return dataset.withColumn(self.getPredictionCol(), raw_prediction)
        probability = 1 / (1 + F.exp(-2 * raw_prediction))
        return dataset.withColumns(
            {
                "rawPrediction": array_to_vector(
                    F.array(-raw_prediction, raw_prediction)
                ),
                "probability": array_to_vector(F.array(1 - probability, probability)),
                self.getPredictionCol(): (raw_prediction > 0).cast("double"),
            }
        )


def _as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )


def _column_edges(
    column: np.ndarray, weights: np.ndarray, total: float, n_bins: int
) -> list:
    """Return midpoints of sampled values that divide ``total`` weight into roughly equal bins.

    As in MLlib, any weight not accounted for by non-zero values is assigned to the value zero.
    """
    values, inverse = np.unique(column[column != 0], return_inverse=True)
    value_weights = np.bincount(inverse, weights[column != 0]).astype(float)
    if (zero_weight := total - value_weights.sum()) > 100 * np.finfo(float).eps * len(
        inverse
    ):
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        value_weights = np.insert(value_weights, idx, zero_weight)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < n_bins:
        return midpoints
    edges = []
    target = total / n_bins
    cum_weights = value_weights.cumsum()
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            edges.append(midpoint)
            target += total / n_bins
    return edges


def _bin_edges(
    df: DataFrame, n_rows: int, total_weight: float, growth: BoostingParams
) -> list[list[float]]:
    """Compute each feature's bin edges from the same sample MLlib would draw with this seed."""
    spark = df.sparkSession
    fraction = min(1.0, max(_BINNING_SAMPLE_ROWS, growth.max_bins**2) / n_rows)
    # DataFrame.sample would select different rows, changing the model for a given seed.
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(growth.seed).nextInt()
    sample_rdd = df._jdf.javaRDD().sample(False, fraction, seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    )
    _, weights, *features = _as_matrix(sample_df.toArrow().columns)
    return [
        _column_edges(column, weights, fraction * total_weight, growth.max_bins)
        for column in features
    ]


def _bin_codes(features: Sequence[np.ndarray], edges: list[list[float]]) -> np.ndarray:
    return np.array(
        [np.searchsorted(*column) for column in zip(edges, features)], dtype=np.uint8
    )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each row's index into them, using the smallest index dtype."""
    distinct, indices = np.unique(values, return_inverse=True)
    return distinct, indices.astype(np.min_scalar_type(len(distinct)))


def _table_slices(n_bins: list[int]) -> list[slice]:
    """Return slices of adjacent columns that share a joint histogram table."""
    starts = [0]
    for column in range(1, len(n_bins)):
        if math.prod(n_bins[starts[-1] : column + 1]) > _CELLS_PER_TABLE:
            starts.append(column)
    return list(map(slice, starts, [*starts[1:], len(n_bins)]))


def _block(
    codes: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_bins: list[int]
) -> Block:
    """Build a block of bin codes, distinct labels, distinct weights and one record per row.

    Each record holds the row's label index, weight index and cell index in each histogram table.
    """
    (labels, label_idx), (weights, weight_idx) = _dictionary_encode(
        labels
    ), _dictionary_encode(weights)
    indices = [label_idx, weight_idx]
    for columns in _table_slices(n_bins):
        cell_idx = np.zeros(codes.shape[1], dtype=np.uint16)
        for column, n in zip(codes[columns], n_bins[columns]):
            cell_idx = cell_idx * n + column
        indices.append(cell_idx)
    return codes, labels, weights, np.column_stack(indices)


def _build_blocks(df: DataFrame, edges: list[list[float]], n_bins: list[int]) -> RDD:
    """Encode each partition as one block and distribute the blocks evenly across cores."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if matrices := [_as_matrix(batch.columns) for batch in batches]:
            labels, weights, *features = values = np.hstack(matrices)
            if not np.isfinite(values).all():
                raise ValueError("Boosted trees learn from finite values only.")
            block = _block(_bin_codes(features, edges), labels, weights, n_bins)
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    # Reuse the RDD that was sampled for the bin edges; df.rdd would shuffle all rows again.
    n_blocks = df._jdf.javaRDD().getNumPartitions()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_blocks, n_cores) if n_blocks > _MAX_SINGLE_TASK_BLOCKS else 1
    blocks_df = df.mapInArrow(encode_partition, "block BINARY").withColumn(
        "number", F.spark_partition_id()
    )
    partitioned_df = blocks_df.repartitionById(n_tasks, F.col("number") % n_tasks)
    return partitioned_df.sortWithinPartitions("number").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # All indices are in range, so use mode="wrap" to skip the bounds check.
    return values.take(indices, axis=0, mode="wrap")


def _assign_nodes(codes: np.ndarray, forest: Sequence[Splits]) -> np.ndarray:
    """Return the node each row reaches in each tree. Node n has children 2n and 2n + 1.

    All trees are traversed together, level by level, using bitmasks with one bit per row.
    Duplicate splits are evaluated only once.
    """
    n_rows, split_ids = codes.shape[1], {}
    levels = [
        [
            [split_ids.setdefault(tuple(split), len(split_ids)) for split in splits]
            for splits in level
        ]
        for level in zip(*forest)
    ]
    goes_right = np.array(
        [np.packbits(codes[column] > split_bin) for column, split_bin in split_ids]
    )
    nodes = np.zeros((len(forest), n_rows), dtype=np.uint8)
    branch_masks = []
    for level in levels:
        node_masks = goes_right[np.transpose(level)]
        for branch_mask in branch_masks:
            left, right = node_masks.reshape(
                2, len(node_masks) // 2, *branch_mask.shape
            )
            node_masks = left ^ ((left ^ right) & branch_mask)
        branch_masks.append(node_masks[0])
        nodes += nodes
        nodes += np.unpackbits(node_masks[0], axis=1, count=n_rows)
    return nodes


def _predict(
    codes: np.ndarray, trees: Sequence[Tree], earlier: np.ndarray | float = 0.0
) -> np.ndarray:
    predictions = np.full(codes.shape[1], earlier)
    for (_, leaves), nodes in zip(
        trees, _assign_nodes(codes, [splits for splits, _ in trees])
    ):
        predictions += _gather(np.array(leaves), nodes)
    return predictions


def _update_predictions(
    block: Block, trees: Sequence[Tree], earlier: np.ndarray | float
) -> np.ndarray:
    return _predict(block[0], trees, earlier)


def _label_target(labels: np.ndarray, predictions: np.ndarray) -> np.ndarray:
    return labels


def _squared_error_neg_gradient(
    labels: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    return 2 * (labels - predictions)


def _log_loss_neg_gradient(signs: np.ndarray, predictions: np.ndarray) -> np.ndarray:
    # Compute 4 * signs / (1 + exp(2 * signs * predictions)) with a single array allocation.
    neg_gradient = signs * predictions
    neg_gradient *= 2
    np.exp(neg_gradient, out=neg_gradient)
    neg_gradient += 1
    np.divide(signs, neg_gradient, out=neg_gradient)
    neg_gradient *= 4
    return neg_gradient


def _build_histograms(
    n_bins: list[int],
    target: Callable[[np.ndarray, np.ndarray], np.ndarray],
    splits: Splits,
    wanted: list[int],
    weighs: bool,
    scored: Iterable[tuple[Block, np.ndarray]],
) -> np.ndarray:
    """Sum weights and weighted targets by node and bin for one task's blocks.

    ``wanted`` lists the nodes to aggregate: the root, or one child of each split in the last level.
    Bins are indexed consecutively across columns. If ``weighs`` is false, the weight sums stay 0.
    """
    table_slices = _table_slices(n_bins)
    sizes = [math.prod(n_bins[columns]) for columns in table_slices]
    sums = np.zeros(
        (len(table_slices), len(wanted), max(sizes)), dtype=complex if weighs else float
    )
    for (codes, labels, weights, records), predictions in scored:
        if splits:
            (nodes,) = _assign_nodes(codes, [splits])
            row_idx = np.flatnonzero(np.any([nodes == node for node in wanted], axis=0))
            records = _gather(records, row_idx)
            predictions = _gather(predictions, row_idx)
            node_offsets = (_gather(nodes, row_idx) // 2).astype(np.intp) * max(sizes)
        label_idx, weight_idx, *cell_idx_by_table = records.T
        weights = _gather(weights, weight_idx)
        terms = weights * target(_gather(labels, label_idx), predictions)
        if weighs:
            # Pack the weighted target and weight into a complex number to sum both in one step.
            terms = terms.astype(complex)
            terms.imag = weights
        for table_sums, cell_idx in zip(
            sums.reshape(len(table_slices), -1), cell_idx_by_table
        ):
            cell_idx = cell_idx.astype(np.intp)
            if len(wanted) > 1:
                cell_idx += node_offsets
            np.add.at(table_sums, cell_idx, terms)
    marginals = []
    for table_sums, size, columns in zip(sums, sizes, table_slices):
        remaining = table_sums[:, :size]
        for n in n_bins[columns]:
            table = remaining.reshape(len(wanted), n, -1)
            marginals.append(table.sum(axis=2))
            remaining = table.sum(axis=1)
    bin_sums = np.hstack(marginals)
    return np.stack([bin_sums.imag, bin_sums.real], axis=-1)


def _best_split(
    histogram: np.ndarray, n_bins: list[int], least_weight: float
) -> tuple[tuple[int, int], np.ndarray]:
    """Return the split that most reduces a node's squared error, and the sums for both children.

    If gains are tied within rounding error, the first split is selected.
    """
    left_sums = [
        column.cumsum(axis=0) for column in np.split(histogram, np.cumsum(n_bins)[:-1])
    ]
    child_sums = np.stack(
        [np.vstack(left_sums), np.vstack([left[-1] - left for left in left_sums])],
        axis=1,
    )
    valid_idx = np.flatnonzero((child_sums[..., 0] > least_weight / 2).all(axis=1))
    if not len(valid_idx):
        return (0, _LAST_BIN), child_sums[-1]
    weights, target_sums = child_sums[valid_idx].T
    gains = weights.prod(axis=0) * np.subtract(*target_sums / weights) ** 2
    best_idx = valid_idx[np.argmax(gains >= gains.max() * (1 - 1e-9))]
    column = int(np.searchsorted(np.cumsum(n_bins), best_idx, side="right"))
    return (column, int(best_idx) - sum(n_bins[:column])), child_sums[best_idx]


def _grow(count: Callable, choose: Callable, depth: int, rate: float) -> Tree:
    """Grow one tree level by level; ``count`` builds histograms and ``choose`` selects splits."""
    splits, histograms = [], count([], [0])
    while True:
        level_splits, child_sums = zip(*map(choose, histograms))
        splits.append(list(level_splits))
        weights, target_sums = np.vstack(child_sums).T
        if len(splits) == depth:
            return (
                splits,
                (rate * target_sums / np.where(weights > 0, weights, np.inf)).tolist(),
            )
        smaller_children = 2 * np.arange(len(level_splits)) + weights.reshape(
            -1, 2
        ).argmin(axis=1)
        child_histograms = count(splits, smaller_children.tolist())
        histograms = (histograms - child_histograms).repeat(2, axis=0)
        histograms[smaller_children] = child_histograms


def _boost(
    growth: BoostingParams,
    n_bins: list[int],
    least_weight: float,
    descent: Callable[[np.ndarray, np.ndarray], np.ndarray],
    total: PassRunner,
) -> list[Tree]:
    find_split = partial(_best_split, n_bins=n_bins, least_weight=least_weight)
    trees: list[Tree] = []
    # Weight sums for the same splits and nodes are identical across trees, so cache them.
    weight_cache: dict[tuple, np.ndarray] = {}

    def aggregate_histograms(
        target: Callable, splits: Splits, wanted: list[int]
    ) -> np.ndarray:
        key = tuple(map(tuple, [*splits, wanted]))
        task_fn = partial(
            _build_histograms, n_bins, target, splits, wanted, key not in weight_cache
        )
        histograms = total(trees, task_fn)
        histograms[..., 0] = weight_cache.setdefault(key, histograms[..., 0].copy())
        return histograms

    for _ in range(growth.n_trees):
        # The first tree fits the labels directly, without shrinkage.
        target, rate = (
            (descent, growth.learning_rate) if trees else (_label_target, 1.0)
        )
        trees.append(
            _grow(partial(aggregate_histograms, target), find_split, growth.depth, rate)
        )
    return trees


def fit_trees(
    df: DataFrame, growth: BoostingParams, classifies: bool, prediction: str
) -> BoostedTrees:
    """Fit a gradient-boosted tree model whose output column is named by ``prediction``.

    ``df`` holds the label, weight and feature columns, in that order. Classification labels must
    be 0 or 1. Each partition becomes one block, so it should hold a few tens of thousands of rows.
    """
    if not (1 <= growth.depth <= 8 and 2 <= growth.max_bins <= _LAST_BIN + 1):
        raise ValueError(
            f"Trees have 1 to 8 levels and 2 to 256 bins, unlike {growth}."
        )
    label_col, weight_col, *features = df.columns
    min_weight_expr = F.min(F.when(F.col(weight_col) > 0, F.col(weight_col)))
    n_rows, total_weight, min_weight = df.agg(
        F.count("*"), F.sum(weight_col), min_weight_expr
    ).first()
    if min_weight is None:
        raise ValueError("Boosted trees need a row to learn from.")
    if classifies:
        df = df.withColumn(label_col, 2 * F.col(label_col) - 1)
    edges = _bin_edges(df, n_rows, total_weight, growth)
    neg_gradient_fn = (
        _log_loss_neg_gradient if classifies else _squared_error_neg_gradient
    )
    n_bins = [len(column_edges) + 1 for column_edges in edges]
    boost = partial(_boost, growth, n_bins, min_weight, neg_gradient_fn)
    blocks_rdd = _build_blocks(df, edges, n_bins)
    if blocks_rdd.getNumPartitions() == 1:
        trees = (
            blocks_rdd.glom()
            .flatMap(
                lambda blocks: boost(
                    make_local_pass_runner(blocks, _update_predictions)
                )
            )
            .collect()
        )
    else:
        get_shared_folder(df.sparkSession)
        # Truncate the lineage so the upstream plan is not serialised with every task of every pass.
        blocks_rdd.checkpoint()
        blocks_rdd.count()
        with passes_on_cluster(blocks_rdd, _update_predictions) as run_pass:
            trees = boost(run_pass)
    return BoostedTrees()._set(
        inputCols=features,
        predictionCol=prediction,
        edges=edges,
        trees=trees,
        classifies=classifies,
    )
