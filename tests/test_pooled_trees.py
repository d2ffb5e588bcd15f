"""Population boosted trees: parity with MLlib and Spark resource usage, on synthetic data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.models import boosting, pooled_trees
from nightledger.schemas import DAY, FEATURES
from tests.tasks import count_tasks


@pytest.fixture(scope="module")
def nights(spark, tmp_path_factory) -> DataFrame:
    """Data larger than the binning sample, with sparse, low-cardinality and constant features."""
    rng, n = np.random.default_rng(3), 24_000
    table = {"subject_id": np.arange(n) // 100, "date": np.arange(n) % 100}
    x = rng.normal(size=(len(FEATURES), n))
    x[1], x[2], x[3] = x[1].clip(0), x[2].round(), 7
    table |= dict(zip(FEATURES, x)) | dict(zip(boosting.SCORE_FEATURES, x))
    table["sleep_score"] = x[0] * x[2] + x[1] + x[4] + rng.normal(size=n)
    table["good_night"] = (table["sleep_score"] + 3 * rng.normal(size=n) > 1).astype(
        int
    )
    table["weight"] = np.where(table["good_night"], 1.3, 0.8)
    pd.DataFrame(table).to_parquet(
        path := tmp_path_factory.mktemp("trees") / "nights.parquet"
    )
    return spark.read.parquet(str(path))


def fit_mllib_pipeline(
    estimator, nights: DataFrame, feature_cols: tuple[str, ...]
) -> PipelineModel:
    estimator.setParams(
        maxIter=boosting.N_TREES, maxDepth=4, stepSize=0.05, seed=42, maxBins=64
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(
        boosting.repartition_for_trees(nights)
    )


def collect_predictions(
    model: PipelineModel, nights: DataFrame, column: str
) -> np.ndarray:
    return np.array(
        [row[0] for row in model.transform(nights).sort(*DAY).select(column).collect()]
    )


def count_tasks_per_tree(fit, nights: DataFrame, n_blocks: int, monkeypatch) -> int:
    monkeypatch.setattr(boosting, "ROWS_PER_TREE_TASK", nights.count() // n_blocks)
    counts = []
    for n_trees in (1, 2):
        monkeypatch.setattr(boosting, "N_TREES", n_trees)
        counts.append(count_tasks(nights.sparkSession, lambda: fit(nights)))
    return counts[1] - counts[0]


@pytest.mark.parametrize("rows_per_block", [50_000, 5_000])
def test_regressor_matches_mllib(nights, monkeypatch, folder, rows_per_block):
    monkeypatch.setattr(boosting, "N_TREES", 12)
    monkeypatch.setattr(boosting, "ROWS_PER_TREE_TASK", rows_per_block)
    mllib_model = fit_mllib_pipeline(
        GBTRegressor(labelCol="sleep_score"), nights, boosting.SCORE_FEATURES
    )
    boosting.fit_score_regressor(nights).save(f"{folder}/model")
    actual = collect_predictions(
        PipelineModel.load(f"{folder}/model"), nights, "predicted_score"
    )
    np.testing.assert_allclose(
        actual,
        collect_predictions(mllib_model, nights, "prediction"),
        rtol=0,
        atol=1e-9,
    )


def test_regressor_runs_one_task_per_core_per_level(spark, nights, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    n_tasks = count_tasks_per_tree(
        boosting.fit_score_regressor, nights, cores + 5, monkeypatch
    )
    assert n_tasks == boosting.DEPTH * cores


def test_regressor_rejects_infinite_score(nights):
    with pytest.raises(Exception, match="finite values only"):
        boosting.fit_score_regressor(
            nights.withColumn("sleep_score", F.lit(float("inf")))
        )


def test_classifier_matches_mllib(nights, monkeypatch):
    monkeypatch.setattr(boosting, "N_TREES", 12)
    mllib_model = fit_mllib_pipeline(
        GBTClassifier(labelCol="good_night", weightCol="weight"), nights, FEATURES
    )
    pooled_model = boosting.fit_boosted_classifier(nights)
    for column in ("probability", "rawPrediction", "prediction"):
        actual, expected = (
            collect_predictions(model, nights, column)
            for model in (pooled_model, mllib_model)
        )
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_classifier_runs_one_task_per_core_per_level(spark, nights, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    n_tasks = count_tasks_per_tree(
        boosting.fit_boosted_classifier, nights, cores + 5, monkeypatch
    )
    assert n_tasks == boosting.DEPTH * cores


def install_pre_tree_hook(monkeypatch, hook) -> None:
    """Patch training to grow three trees across several tasks, calling ``hook`` before each tree."""
    original_grow = pooled_trees._grow

    def grow_with_hook(*args):
        hook()
        return original_grow(*args)

    monkeypatch.setattr(boosting, "N_TREES", 3)
    monkeypatch.setattr(boosting, "ROWS_PER_TREE_TASK", 5_000)
    monkeypatch.setattr(pooled_trees, "_grow", grow_with_hook)


def list_block_dirs(spark) -> list[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return [
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).glob("blocks-*")
    ]


def test_training_passes_do_not_resend_rows_from_cache(spark, nights, monkeypatch):
    def get_cached_rdd_sizes() -> dict[int, int]:
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {rdd.id(): rdd.memSize() + rdd.diskSize() for rdd in storage_info}

    initial_sizes = get_cached_rdd_sizes()
    observed_sizes = {}
    install_pre_tree_hook(
        monkeypatch, lambda: observed_sizes.update(get_cached_rdd_sizes())
    )
    boosting.fit_boosted_classifier(nights)
    assert (
        0
        < sum(
            size
            for rdd_id, size in observed_sizes.items()
            if rdd_id not in initial_sizes
        )
        < nights.count()
    )
    assert not list_block_dirs(spark)


def test_lost_block_file_does_not_change_model(spark, nights, monkeypatch):
    deleted_files = []

    def delete_block_file_once() -> None:
        if not deleted_files and (block_dirs := list_block_dirs(spark)):
            deleted_files.append(block_dirs[0] / "arrays")
            deleted_files[0].unlink()

    install_pre_tree_hook(monkeypatch, delete_block_file_once)
    recovered, baseline = (
        boosting.fit_boosted_classifier(nights).stages[0] for _ in range(2)
    )
    assert deleted_files and recovered.getOrDefault("trees") == baseline.getOrDefault(
        "trees"
    )
    assert not list_block_dirs(spark)


@pytest.mark.parametrize(
    "n_bins", [[65, 65, 65, 7, 7, 2, 1, 64], [256, 256, 32], [1, 1]]
)
@pytest.mark.parametrize("depth", [0, 1, 3, 7])
def test_grouped_features_yield_per_feature_histograms(n_bins, depth):
    rng, n = np.random.default_rng(5), 1_003
    bin_indices = np.array(
        [rng.integers(size, size=n) for size in n_bins], dtype=np.uint8
    )
    labels, weights, predictions = rng.random((3, n))
    splits, nodes = [], np.zeros(n, dtype=int)
    for level in range(depth):
        split_features = rng.integers(len(n_bins), size=2**level)
        split_bins = rng.integers(np.take(n_bins, split_features))
        splits.append(list(zip(split_features.tolist(), split_bins.tolist())))
        nodes = 2 * nodes + (
            bin_indices[split_features[nodes], np.arange(n)] > split_bins[nodes]
        )
    target_nodes = [node + node // 2 % 2 for node in range(0, 2**depth, 2)]
    expected = np.zeros((2**depth, sum(n_bins), 2))
    for row, node in enumerate(nodes):
        bins = np.cumsum([0, *n_bins[:-1]]) + bin_indices[:, row]
        expected[node, bins] += weights[row], weights[row] * (
            labels[row] - predictions[row]
        )
    scored_blocks = [
        (pooled_trees._block(bin_indices, labels, weights, n_bins), predictions)
    ]
    actual = pooled_trees._build_histograms(
        n_bins, np.subtract, splits, target_nodes, True, scored_blocks
    )
    np.testing.assert_allclose(actual, expected[target_nodes], rtol=0, atol=1e-9)
