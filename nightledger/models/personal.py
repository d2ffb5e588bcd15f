"""Per-subject good-night classifiers.

MLlib fits one model per job, which does not scale to millions of subjects. Instead, feature rows
are grouped by subject and each group is fitted locally on an executor. A group has at most one row
per date, so it is a few megabytes at worst. Splitting, tuning and metrics run in Spark.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from nightledger.functions.classifier import predict_label, sigmoid
from nightledger.models.newton import (
    feature_scales,
    class_weights,
    loss_terms,
    minimize,
)
from nightledger.operators.features import night_features
from nightledger.operators.metrics import (
    best_threshold,
    classification_report,
    confusion_cells_from_pairs,
    with_accuracies,
)
from nightledger.operators.splits import IS_USABLE, validation_split
from nightledger.schemas import (
    BIGINT,
    BUNDLES,
    DOUBLE,
    FEATURES,
    INT,
    MODEL,
    STRING,
    struct,
)

TRAINING_SPLITS = ("sub", "validation")

_FITS = struct(
    subject_id=BIGINT,
    boundary=DOUBLE,
    trial=STRING,
    n_train=BIGINT,
    model=MODEL,
    good_night=ArrayType(INT),
    log_odds=ArrayType(DOUBLE),
)


class Trial(NamedTuple):
    """A model configuration to fit per subject: training splits, holdout split and features."""

    name: str
    fit_on: Sequence[str] = TRAINING_SPLITS
    score_on: str = "test"
    features: Sequence[str] = FEATURES


def split_features(daily_df: DataFrame) -> DataFrame:
    """Return feature rows with their assigned split, for subjects with enough data to train on."""
    return validation_split(night_features(daily_df)).where(IS_USABLE)


def feature_matrix(
    table: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    """Convert feature columns to a float64 matrix. The columns must not contain nulls."""
    return np.array([table[name].to_numpy() for name in features], dtype=float).T


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> dict | None:
    n_positive = int(y.sum())
    if n_positive in (0, len(y)):
        return None
    means = x.mean(axis=0)
    scales = feature_scales(len(x), means, x.std(axis=0))
    x_scaled = (x - means) / scales
    weights = class_weights(len(y), n_positive)
    (optimum,) = minimize(
        lambda params: loss_terms(x_scaled, y, weights, params[0])[None], 1, x.shape[1]
    )
    return {
        "medians": np.median(x, axis=0),
        "means": means,
        "scales": scales,
        "coefficients": optimum[:-1],
        "intercept": optimum[-1],
    }


def fit_personal_models(df: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Fit models on the output of ``split_features``, returning one row per subject and trial.

    Each row contains the ``model`` and the holdout split's ``good_night`` and ``log_odds`` arrays.
    All three are null if the training data has only one class.
    """
    arrow_schema = to_arrow_schema(_FITS)

    def fit_subject(nights: pa.Table) -> pa.Table:
        splits = nights["split"].to_numpy()
        labels = nights["good_night"].to_numpy()
        subject_fields = {
            name: nights[name][0].as_py() for name in ("subject_id", "boundary")
        }
        fits = []
        for trial in trials:
            x = feature_matrix(nights, trial.features)
            train_mask = np.isin(splits, trial.fit_on)
            holdout_mask = splits == trial.score_on
            fit = {
                **subject_fields,
                "trial": trial.name,
                "n_train": int(train_mask.sum()),
            }
            if model := _fit_logistic(x[train_mask], labels[train_mask]):
                x_scaled = (x[holdout_mask] - model["means"]) / model["scales"]
                log_odds = x_scaled @ model["coefficients"] + model["intercept"]
                fit.update(
                    model=model, good_night=labels[holdout_mask], log_odds=log_odds
                )
            fits.append(fit)
        return pa.Table.from_pylist(fits, arrow_schema)

    input_df = df.select("subject_id", "boundary", "split", "good_night", *FEATURES)
    return input_df.groupBy("subject_id").applyInArrow(fit_subject, _FITS)


def explode_holdout_predictions(fits_df: DataFrame) -> DataFrame:
    """Explode ``fit_personal_models`` output to a ``good_night``, ``log_odds`` row per night."""
    return fits_df.select(
        "subject_id", "trial", F.inline(F.arrays_zip("good_night", "log_odds"))
    )


def coefficients(daily_df: DataFrame) -> DataFrame:
    """Return each subject's standardised coefficients and intercept, with their odds ratios."""
    terms = F.arrays_zip(
        F.lit([*FEATURES, "intercept"]),
        F.expr("array_append(model.coefficients, model.intercept)"),
    )
    return (
        fit_personal_models(split_features(daily_df), [Trial("all")])
        .select("subject_id", F.inline(terms).alias("term", "coefficient"))
        .withColumn("odds_ratio", F.exp("coefficient"))
    )


def train_night_models(daily_df: DataFrame) -> DataFrame:
    """Train, tune and evaluate a classifier for every subject in ``daily_df``.

    The threshold is tuned on the validation split using a model fitted on the sub split. The model
    is then refitted on both splits and evaluated on the test split. ``status`` is ``trained``,
    ``one_class`` (the sub split has a single class) or ``insufficient``. The model and metric
    columns are null unless the status is ``trained``.
    """
    trials = [Trial("tuning", fit_on=["sub"], score_on="validation"), Trial("final")]
    scored_df = fit_personal_models(split_features(daily_df), trials).selectExpr(
        "subject_id",
        "if(trial = 'final', struct(boundary, n_train, model, good_night, log_odds), NULL) final",
        "inline_outer(if(trial = 'tuning', arrays_zip(good_night, log_odds), NULL))",
    )
    prediction_label_pairs = F.zip_with(
        "final.log_odds",
        "final.good_night",
        lambda log_odds, label: F.array(
            predict_label(sigmoid(log_odds), "threshold"), label
        ),
    )
    results_df = (
        scored_df.withColumn("probability", sigmoid("log_odds"))
        .groupBy("subject_id")
        .agg(
            (F.count("probability") > 0).alias("tuned"),
            best_threshold()["threshold"].alias("threshold"),
            F.first("final", ignorenulls=True).alias("final"),
        )
        .withColumn("test_nights", prediction_label_pairs)
        .withColumns(confusion_cells_from_pairs("test_nights"))
        .select("*", "final.boundary", "final.n_train", "final.model")
        .drop("final", "test_nights")
        .transform(with_accuracies)
    )
    status_expr = "CASE WHEN tuned THEN 'trained' WHEN NOT tuned THEN 'one_class' END"
    result_cols = [
        name for name in results_df.columns if name not in ("subject_id", "tuned")
    ]
    subjects_df = daily_df.select("subject_id").distinct()
    return subjects_df.join(results_df, "subject_id", "left").selectExpr(
        "subject_id",
        f"coalesce({status_expr}, 'insufficient') AS status",
        *(f"if(tuned, {name}, NULL) AS {name}" for name in result_cols),
    )


def class_report(results_df: DataFrame) -> DataFrame:
    """Return a classification report for each subject trained by ``train_night_models``."""
    return classification_report(results_df.where("status = 'trained'"), ["subject_id"])


def to_bundles(results_df: DataFrame, saved_at: Column) -> DataFrame:
    """Convert trained models and their metrics to bundles timestamped with ``saved_at``."""
    trained_df = results_df.where("model IS NOT NULL").withColumn("saved_at", saved_at)
    bundle_id = F.shiftrightunsigned(F.xxhash64("subject_id", "saved_at"), 1)
    bundles_df = trained_df.withColumns(
        {"bundle_id": bundle_id, "features": F.lit(list(FEATURES))}
    )
    return bundles_df.select(*BUNDLES.names)
