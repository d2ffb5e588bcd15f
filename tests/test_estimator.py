"""Tests for the classifier as a Spark ML pipeline stage."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from nightledger.models.estimator import GoodNightClassifier, SingleClassError
from nightledger.plans import training
from nightledger.queries import learning
from nightledger.queries.data_folder import get_table_path
from nightledger.schemas import FEATURES
from tests.brute_force import (
    ReferenceLogisticModel,
    load_feature_rows,
    filter_training_rows,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def nights(spark):
    """Return synthetic rows where high ``a`` predicts minority class 1 and ``b`` has missing values."""
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(2, 300))
    b_with_missing = pa.array([math.nan, None, *b[2:]])
    labels = (a + rng.normal(size=300) > 1).astype(int)
    return spark.createDataFrame(
        pa.table({"a": a, "b": b_with_missing, "slept": labels})
    )


def make_classifier(**params) -> GoodNightClassifier:
    return GoodNightClassifier(inputCols=["a", "b"], labelCol="slept", **params)


def test_saved_pipeline_predictions_match_reference_solver(spark, small_data):
    rows = load_feature_rows(small_data)
    threshold = ReferenceLogisticModel(rows[rows.split == "sub"]).best_threshold(
        rows[rows.split == "validation"]
    )
    usable_rows = rows[rows.split != "insufficient"]
    expected = [
        (row.subject_id, row.date, row.split, row.good_night, p, float(p >= threshold))
        for row, p in zip(
            usable_rows.itertuples(),
            ReferenceLogisticModel(filter_training_rows(rows)).probability(usable_rows),
        )
    ]
    assert_same_rows(
        learning.saved_pipeline_predictions(spark, small_data), expected, 1e-7
    )


def test_pipeline_uses_exact_training_medians(spark, tiny_data, folder):
    terms_df = training.train_pipeline(
        spark, get_table_path(tiny_data, "daily_history"), folder
    )
    training_rows = filter_training_rows(load_feature_rows(tiny_data))
    expected = [(name, float(np.median(training_rows[name]))) for name in FEATURES]
    assert_same_rows(terms_df.select("feature", "median"), expected, 1e-13)


def test_regularization_matches_mllib(nights):
    model = make_classifier(penalty=25.0).fit(nights)
    medians, means, scales = map(model.getOrDefault, ("medians", "means", "scales"))
    scaled_df = nights.fillna(medians[1]).selectExpr(
        f"(a - {means[0]}D) / {scales[0]}D AS a",
        f"(b - {means[1]}D) / {scales[1]}D AS b",
        "slept AS label",
        "150 / count(*) OVER (PARTITION BY slept) AS weight",
    )
    mllib_estimator = LogisticRegression(
        regParam=25 / 300, standardization=False, weightCol="weight"
    )
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    mllib_model = mllib_estimator.fit(assembler.transform(scaled_df))
    assert model.getOrDefault("coefficients") == pytest.approx(
        list(mllib_model.coefficients), abs=1e-4
    )


def test_pipeline_and_model_round_trip_and_score_streams(spark, nights, folder):
    doubling_stage = SQLTransformer(
        statement="SELECT 2 * a AS a, b, slept FROM __THIS__"
    )
    Pipeline(
        stages=[doubling_stage, make_classifier(threshold=0.3, probabilityCol="p")]
    ).save(f"{folder}/new")
    model = Pipeline.load(f"{folder}/new").fit(nights)
    model.save(f"{folder}/fitted")
    expected = model.transform(nights).drop("b").collect()
    assert all(row.prediction == (row.p >= 0.3) for row in expected)

    nights.write.parquet(f"{folder}/in")
    stream_df = spark.readStream.schema(nights.schema).parquet(f"{folder}/in")
    scored_df = PipelineModel.load(f"{folder}/fitted").transform(stream_df).drop("b")
    writer = scored_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{folder}/out", checkpointLocation=f"{folder}/offsets"
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{folder}/out"), expected, tolerance=0)


def test_supports_tuning_with_train_validation_split(nights):
    classifier = make_classifier()
    tuned_model = TrainValidationSplit(
        estimator=classifier,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(classifier.inputCols, [["b"], ["a"]])
        .build(),
        evaluator=BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="slept"
        ),
        seed=1,
    ).fit(nights)
    assert tuned_model.bestModel.getInputCols() == ["a"]


def test_fit_raises_on_single_class(nights):
    with pytest.raises(SingleClassError):
        make_classifier().fit(nights.where("slept = 1"))
