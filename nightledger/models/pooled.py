"""Good-night classifiers fitted on data pooled across subjects.

Each Newton step is one distributed aggregation, shared by any number of models. Eight walk-forward
models need the same few passes as one, whereas MLlib's quasi-Newton solver would need dozens per
model. Only the sums, 241 values per model, are collected to the driver.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from nightledger.models.newton import (
    feature_scales,
    class_weights,
    loss_terms,
    minimize,
)
from nightledger.models.personal import feature_matrix
from nightledger.schemas import BIGINT, FEATURES, MODEL, STRING, extend


def _compute_training_stats(rows: DataFrame, features: Sequence[str]) -> list[dict]:
    """Compute the row count, scaling and class weights for each model that has both classes."""
    summarizer = Summarizer.metrics("mean", "variance")
    stats_df = (
        rows.select(
            "keys", "good_night", array_to_vector(F.array(*features)).alias("x")
        )
        .withColumn("key", F.explode("keys"))
        .groupBy("key")
        .agg(F.count("*"), F.sum("good_night"), summarizer.summary(F.col("x")))
    )
    models = []
    for key, n, n_positive, summary in stats_df.collect():
        if 0 < n_positive < n:
            mean, sample_variance = (vector.toArray() for vector in summary)
            std = np.sqrt(sample_variance * (n - 1) / n)
            models.append(
                {
                    "key": key,
                    "n_train": n,
                    "label_weights": class_weights(n, n_positive),
                    "means": mean.tolist(),
                    "scales": feature_scales(n, mean, std).tolist(),
                }
            )
    return models


def _aggregate_loss_terms(
    rows: DataFrame, features: Sequence[str], models: list[dict], parameters: np.ndarray
) -> np.ndarray:
    """Sum each model's ``loss_terms`` at the given parameters in a single pass over the data."""

    def sum_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = 0.0
        for batch in batches:
            x = feature_matrix(batch, features)
            labels = batch["good_night"].to_numpy()
            keys = batch["keys"].flatten().to_numpy()
            parent_idx = batch["keys"].value_parent_indices().to_numpy()
            terms = []
            for model, params in zip(models, parameters):
                row_idx = parent_idx[keys == model["key"]]
                x_scaled = (x[row_idx] - model["means"]) / model["scales"]
                terms.append(
                    loss_terms(
                        x_scaled, labels[row_idx], model["label_weights"], params
                    )
                )
            totals = totals + np.concatenate(terms)
        if np.ndim(totals):
            yield pa.record_batch({"position": np.arange(len(totals)), "term": totals})

    partial_sums_df = rows.mapInArrow(
        sum_partition_terms, "position BIGINT, term DOUBLE"
    )
    sums = (
        partial_sums_df.groupBy("position").agg(F.sum("term").alias("term")).toArrow()
    )
    return sums.sort_by("position")["term"].to_numpy().reshape(len(models), -1)


def fit_pooled_models(
    rows: DataFrame,
    keys: Column,
    features: Sequence[str] = FEATURES,
    penalty: float = 1.0,
) -> dict[int, dict]:
    """Fit several models at once on the feature ``rows``, which the caller should cache.

    ``keys`` is an array column with the integer keys of the models trained on each row. The result
    maps each key to the ``schemas.MODEL`` fields (except the medians), ``n_train`` and
    ``label_weights``. Keys whose training data has only one class are omitted.
    """
    train_df = rows.select(keys.alias("keys"), "good_night", *features).where(
        "size(keys) > 0"
    )
    models = _compute_training_stats(train_df, features)
    if not models:
        return {}
    loss_terms_fn = partial(_aggregate_loss_terms, train_df, features, models)
    optima = minimize(loss_terms_fn, len(models), len(features), penalty)
    return {
        model["key"]: {**model, "coefficients": optimum[:-1], "intercept": optimum[-1]}
        for model, optimum in zip(models, optima.tolist())
    }


def with_pooled_model(rows: DataFrame, fits: dict[int, dict], key: Column) -> DataFrame:
    """Look up each row's model by ``key`` and add its fields and ``n_train`` (null if missing)."""
    fit_map = F.from_json(
        F.lit(json.dumps(fits)), MapType(STRING, extend(MODEL, n_train=BIGINT))
    )
    with_fit_df = rows.withColumn("fit", F.try_element_at(fit_map, key.cast("string")))
    return with_fit_df.select(*rows.columns, "fit.*")
