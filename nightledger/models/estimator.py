"""``pyspark.ml`` pipeline stages for the population-level good-night classifier.

All stages store their state in Params, so they support Spark's built-in ML persistence.
"""

import math
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasThreshold,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.classifier import predict_label, sigmoid
from nightledger.models.personal import split_features
from nightledger.models.pooled import fit_pooled_models
from nightledger.operators.metrics import tune_threshold
from nightledger.operators.selection import exact_medians
from nightledger.operators.splits import IS_SUB, IS_TRAINING, IS_VALIDATION
from nightledger.schemas import FEATURES, MODEL
from nightledger.session import cached

_TUNING_FIT, _FINAL_FIT = 0, 1


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


def _make_param(
    name: str, doc: str, converter: Any = TypeConverters.toListFloat
) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class NightFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transforms a daily table into labelled feature rows using ``split_features``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return split_features(dataset)


class _GoodNightStage(
    HasInputCols,
    HasLabelCol,
    HasProbabilityCol,
    HasPredictionCol,
    HasThreshold,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    def __init__(self, **kwargs: Any) -> None:
        super().__init__()
        self._setDefault(inputCols=list(FEATURES), labelCol="good_night")
        self._set(**kwargs)


class GoodNightModel(_GoodNightStage, Model):
    """Adds the good-night ``probability`` and a ``prediction`` (1.0 at or above ``threshold``).

    Null and NaN features are imputed with their median. Scoring uses only column arithmetic, so
    it needs no shuffle and also works on streaming DataFrames.
    """

    medians = _make_param("medians", "what stands in for each unknown feature")
    means = _make_param("means", "the mean of each feature")
    scales = _make_param(
        "scales", "the population standard deviation of each feature, or 1"
    )
    coefficients = _make_param(
        "coefficients", "the weight of each standardised feature"
    )
    intercept = _make_param(
        "intercept", "the log-odds of an average night", TypeConverters.toFloat
    )
    trainingRows = _make_param(
        "trainingRows", "the rows that it learned from", TypeConverters.toInt
    )

    @classmethod
    def undecided(cls) -> "GoodNightModel":
        """Return an untrained model that predicts a probability of 0.5 for every night."""
        zeros = dict.fromkeys(
            ["medians", "means", "coefficients"], [0.0] * len(FEATURES)
        )
        return cls(scales=[1.0] * len(FEATURES), intercept=0.0, trainingRows=0, **zeros)

    def as_struct(self) -> Column:
        """Return the model as a ``schemas.MODEL`` struct, the format stored in bundles."""
        return F.struct(
            *(F.lit(self.getOrDefault(name)).alias(name) for name in MODEL.names)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        *vectors, intercept = map(self.getOrDefault, MODEL.names)
        terms = (
            f"{coef}D * ({_impute_expr(name, median)} - {mean}D) / {scale}D"
            for name, median, mean, scale, coef in zip(
                self.getInputCols(), *vectors, strict=True
            )
        )
        probability_col = self.getProbabilityCol()
        log_odds = F.expr(" + ".join([f"{intercept}D", *terms]))
        prediction = predict_label(probability_col, F.lit(self.getThreshold())).cast(
            "double"
        )
        scored_df = dataset.withColumn(probability_col, sigmoid(log_odds))
        return scored_df.withColumn(self.getPredictionCol(), prediction)


class GoodNightClassifier(_GoodNightStage, Estimator):
    """Imputes exact medians, standardises features and fits a class-balanced logistic regression.

    If ``splitCol`` is set, test rows are excluded and the threshold is tuned on the validation
    split using a model fitted on the sub split. Unlabelled rows are always excluded. ``fit``
    raises ``SingleClassError`` if the training data for a fit is missing label 0 or 1.
    """

    splitCol = _make_param(
        "splitCol", "the column of each row's split", TypeConverters.toString
    )
    penalty = _make_param(
        "penalty", "the weight of the L2 penalty", TypeConverters.toFloat
    )

    def __init__(self, **kwargs: Any) -> None:
        super().__init__(**kwargs)
        self._setDefault(splitCol="", penalty=1.0)

    def _fit(self, dataset: DataFrame) -> GoodNightModel:
        split_col = self.getOrDefault("splitCol")
        penalty = self.getOrDefault("penalty")
        if not 0 < penalty < math.inf:
            raise ValueError("penalty must be a positive number.")
        features = [f"x{i}" for i in range(len(self.getInputCols()))]
        labelled_df = dataset.select(
            F.col(split_col) if split_col else F.lit("sub"),
            F.col(self.getLabelCol()).cast("int"),
            *self.getInputCols(),
        ).toDF("split", "good_night", *features)

        with cached(
            labelled_df.where(IS_TRAINING).where("good_night IS NOT NULL")
        ) as train_df:
            medians = [median or 0.0 for median in exact_medians(train_df, features)]
            imputed = (
                f"{_impute_expr(name, median)} AS {name}"
                for name, median in zip(features, medians)
            )
            imputed_df = train_df.selectExpr("split", "good_night", *imputed)
            is_tuning = f"{IS_SUB} AND {bool(split_col)}"
            keys = F.expr(
                f"if({is_tuning}, array({_TUNING_FIT}, {_FINAL_FIT}), array({_FINAL_FIT}))"
            )
            fits = fit_pooled_models(imputed_df, keys, features, penalty)
            if (_TUNING_FIT if split_col else _FINAL_FIT) not in fits:
                raise SingleClassError("The rows to learn from need both labels.")

            def build_model(key: int) -> GoodNightModel:
                params = {
                    name: fits[key][name] for name in MODEL.names if name != "medians"
                }
                return GoodNightModel(
                    medians=medians, trainingRows=fits[key]["n_train"], **params
                )

            model = self._copyValues(build_model(_FINAL_FIT))
            if split_col:
                tuning_model = build_model(_TUNING_FIT)._set(inputCols=features)
                scored_df = tuning_model.transform(imputed_df.where(IS_VALIDATION))
                model._set(threshold=tune_threshold(scored_df, []).first().threshold)
        return model


def _impute_expr(column: str, median: float) -> str:
    return f"coalesce(nanvl(double(`{column}`), NULL), {median}D)"
