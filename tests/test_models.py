"""Tests that validate fitted models against a reference solver and held-out nights."""

from datetime import timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from nightledger.models import personal
from nightledger.models.experiments import ABLATIONS
from nightledger.models.newton import loss_terms, minimize
from nightledger.models.small_trees import fit_predict_boosted
from nightledger.operators import metrics
from nightledger.operators.bundles import model_parameters
from nightledger.operators.scoring import backtest
from nightledger.plans import training
from nightledger.queries import learning
from nightledger.queries.data_folder import load, get_table_path
from nightledger.schemas import BUNDLES, DAILY, FEATURES
from nightledger.sources.location import MissingInputError
from nightledger.sources.model_store import load_bundles, publish_bundles
from tests import brute_force
from tests.brute_force import (
    ReferenceLogisticModel,
    load_feature_rows,
    majority_share,
    filter_training_rows,
)
from tests.builders import (
    ARRIVAL_TIME,
    make_bundle,
    make_df,
    make_learnable_history,
    make_daily_row,
    read_rows,
    write_tables,
)
from tests.compare import assert_same_rows

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory) -> str:
    """Write synthetic histories: some learnable, others with constant, missing or too few values."""
    history = make_learnable_history(1, 500, first=-400) + make_learnable_history(
        -7, 120
    )
    history += make_learnable_history(2, 84) + make_learnable_history(3, 83)
    history += [
        row | {"hr_night_avg": 60.1, "steps_total": 0}
        for row in make_learnable_history(4, 150)
    ]
    history += [
        make_daily_row(n, subject_id=5, sleep_score=n / 2, steps_total=n)
        for n in range(110)
    ]
    history += [make_daily_row(n, subject_id=6, sleep_score=None) for n in range(100)]
    history += [make_daily_row(n, subject_id=7, hr_night_avg=None) for n in range(100)]
    return write_tables(str(tmp_path_factory.mktemp("history")), daily_history=history)


@pytest.fixture(params=["odd_data", "small_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def iter_trainable_subjects(rows: pd.DataFrame):
    for subject_id, group in rows.groupby("subject_id"):
        if filter_training_rows(group).good_night.nunique() == 2:
            yield subject_id, filter_training_rows(group), group[group.split == "test"]


def test_coefficients_match_reference_solver(spark, data):
    expected = [
        (subject_id, term, value, np.exp(value))
        for subject_id, train, _ in iter_trainable_subjects(load_feature_rows(data))
        for term, value in zip(
            [*FEATURES, "intercept"], ReferenceLogisticModel(train).terms
        )
    ]
    assert_same_rows(
        learning.night_classifier_coefficients(spark, data), expected, TOLERANCE
    )


def test_coefficients_match_mllib(spark, odd_data):
    train_df = learning.weighted_scaled_rows(spark, odd_data).where("subject_id = 1")
    estimator = LogisticRegression(
        labelCol="good_night",
        weightCol="weight",
        regParam=1 / train_df.count(),
        standardization=False,
        tol=1e-12,
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("scaled")))
    actual_df = learning.night_classifier_coefficients(spark, odd_data).where(
        "subject_id = 1"
    )
    expected = zip([*FEATURES, "intercept"], [*model.coefficients, model.intercept])
    assert_same_rows(actual_df.select("term", "coefficient"), expected, 1e-4)


def test_solver_converges_after_overshooting():
    x = np.random.default_rng(0).standard_cauchy((300, 12, 3)) ** 3
    labels = np.arange(12) % 2

    def compute_loss_terms(points: np.ndarray) -> np.ndarray:
        return np.array(
            [loss_terms(rows, labels, (1, 50), point) for rows, point in zip(x, points)]
        )

    optima = minimize(compute_loss_terms, len(x), 3)
    gradients = compute_loss_terms(optima)[:, 1:5] + optima * [1, 1, 1, 0]
    assert np.abs(gradients[:, -1]).max() < 1e-6


def test_training_outcomes_match_reference(spark, data):
    expected = [
        (subject_id, *row)
        for subject_id, row in brute_force.train_reference_models(data).items()
    ]
    assert {row[1] for row in expected} >= {"trained", "insufficient"}
    assert_same_rows(learning.train_night_models(spark, data), expected)


def test_classifier_learns_synthetic_signal(spark):
    history_df = make_df(spark, make_learnable_history(1, 600), DAILY)
    assert personal.train_night_models(history_df).first().balanced_accuracy > 0.75


def test_saved_bundles_reproduce_reported_metrics(spark, odd_data, folder):
    outcomes_df = training.train_night_models(
        spark, get_table_path(odd_data, "daily_history"), folder
    )
    bundles_df = load_bundles(spark, training.models_path(folder))
    backtest_df = backtest(load(spark, odd_data, "daily_history"), bundles_df).where(
        "split = 'test'"
    )
    metrics_df = metrics.classification_metrics(backtest_df, ["subject_id"])
    metric_cols = "subject_id", "n_test", "accuracy"
    trained_df = outcomes_df.where("status = 'trained'")
    assert_same_rows(metrics_df.select(*metric_cols), trained_df.select(*metric_cols))
    assert_same_rows(bundles_df.select(*metric_cols), metrics_df.select(*metric_cols))
    report_df = metrics.classification_report(metrics_df, ["subject_id"])
    assert_same_rows(
        spark.read.json(f"{folder}/reports/classification", report_df.schema), report_df
    )

    param_cols = ["subject_id", "feature", "median", "mean", "scale"]
    scaling_df = learning.feature_scaling_stats(spark, odd_data).join(
        bundles_df, "subject_id", "semi"
    )
    assert_same_rows(
        model_parameters(bundles_df).select(param_cols), scaling_df.select(param_cols)
    )


def test_training_raises_on_missing_input(spark, folder):
    with pytest.raises(MissingInputError, match="Run the daily build first"):
        training.train_night_models(spark, f"{folder}/daily", folder)


def test_retrains_only_stale_missing_or_unreadable_models(spark, odd_data, folder):
    saved_bundles = [
        make_bundle(10, subject_id=1, saved_at=ARRIVAL_TIME - timedelta(days=365)),
        make_bundle(
            11, subject_id=-7, saved_at=ARRIVAL_TIME + timedelta(days=36500), model=None
        ),
        make_bundle(12, subject_id=3, saved_at=ARRIVAL_TIME - timedelta(days=365)),
        make_bundle(13, subject_id=5),
        make_bundle(14, subject_id=99),
    ]
    history_path = get_table_path(odd_data, "daily_history")
    store_path = f"{folder}/models"
    publish_bundles(make_df(spark, saved_bundles, BUNDLES), store_path)
    reference = brute_force.train_reference_models(odd_data)
    decisions = {
        1: (10, "stale", "retrained"),
        -7: (11, "unreadable", "retrained"),
        4: (None, "missing", "retrained"),
        3: (12, "stale", "untrainable"),
        5: (13, "fresh", "kept"),
    } | dict.fromkeys([2, 6, 7], (None, "missing", "untrainable"))
    expected = [
        (subject_id, *decision, *reference[subject_id][1:6])
        for subject_id, decision in decisions.items()
    ]
    assert_same_rows(
        training.retrain_stale_models(spark, history_path, store_path, folder), expected
    )

    updated_bundles_df = load_bundles(spark, store_path)
    assert_same_rows(
        updated_bundles_df.where("subject_id IN (3, 5, 99)"),
        make_df(spark, saved_bundles[2:], BUNDLES),
    )
    rerun_df = training.retrain_stale_models(spark, history_path, store_path, folder)
    assert rerun_df.where("outcome = 'retrained'").isEmpty()
    assert_same_rows(load_bundles(spark, store_path), updated_bundles_df)


def test_retraining_outcomes_match_reference(spark, small_data):
    saved_bundles = read_rows(small_data, "model_bundles")
    saved_bundles.sort(key=lambda row: (row["saved_at"], row["bundle_id"]))
    latest_bundles = {row["subject_id"]: row for row in saved_bundles}
    history = pd.read_parquet(get_table_path(small_data, "daily_history"))
    reference = brute_force.train_reference_models(small_data)
    expected = []
    for subject_id, last_date in history.groupby("subject_id").date.max().items():
        bundle_id, reason = None, "missing"
        if bundle := latest_bundles.get(subject_id):
            is_stale = (
                bundle["saved_at"].astimezone(ZoneInfo("Europe/Prague")).date()
                < last_date
            )
            bundle_id = bundle["bundle_id"]
            reason = (
                "unreadable"
                if bundle["model"] is None
                else "stale" if is_stale else "fresh"
            )
        outcome = (
            "retrained" if reference[subject_id][0] == "trained" else "untrainable"
        )
        result = (
            ("kept", *[None] * 5)
            if reason == "fresh"
            else (outcome, *reference[subject_id][1:6])
        )
        expected.append((subject_id, bundle_id, reason, *result))
    assert_same_rows(learning.retrain_stale_models(spark, small_data), expected)


def test_pooled_classifier_and_saved_bundles_match_reference(spark, data, folder):
    rows = load_feature_rows(data)
    threshold = ReferenceLogisticModel(rows[rows.split == "sub"]).best_threshold(
        rows[rows.split == "validation"]
    )
    model = ReferenceLogisticModel(filter_training_rows(rows))
    test = rows[rows.split == "test"]
    expected = [
        (row.subject_id, row.date, row.good_night, p, threshold, int(p >= threshold))
        for row, p in zip(test.itertuples(), model.probability(test))
    ]
    predictions_df = training.train_pooled_classifier(
        spark, get_table_path(data, "daily_history"), folder
    )
    assert_same_rows(predictions_df, expected, TOLERANCE)

    bundles_df = load_bundles(spark, f"{folder}/pooled_models")
    backtest_df = backtest(load(spark, data, "daily_history"), bundles_df).where(
        "split = 'test'"
    )
    assert_same_rows(
        backtest_df.drop("bundle_id", "split"), predictions_df.drop("threshold")
    )
    subject_boundaries = test[["subject_id", "boundary"]].drop_duplicates()
    expected_boundaries = pa.Table.from_pandas(subject_boundaries, preserve_index=False)
    assert_same_rows(bundles_df.select("subject_id", "boundary"), expected_boundaries)
    report = spark.read.json(f"{folder}/reports/pooled_metrics").first()
    accuracies = model.accuracy(test, threshold), model.balanced_accuracy(
        test, threshold
    )
    assert (
        report.accuracy,
        report.balanced_accuracy,
        report.baseline,
    ) == pytest.approx((*accuracies, majority_share(test)))


def test_feature_ablation_matches_reference(spark, data):
    expected = []
    for subject_id, train, test in iter_trainable_subjects(load_feature_rows(data)):
        for name, excluded in ABLATIONS.items():
            model = ReferenceLogisticModel(
                train, [feature for feature in FEATURES if feature not in excluded]
            )
            expected.append(
                (
                    subject_id,
                    name,
                    len(test),
                    model.log_loss(test),
                    model.accuracy(test),
                )
            )
    assert [len(excluded) for excluded in ABLATIONS.values()] == [0, 2, 3, 9]
    assert_same_rows(learning.feature_group_ablation(spark, data), expected, TOLERANCE)


def test_cross_subject_transfer_matches_reference(spark, data):
    rows = load_feature_rows(data)
    fold_models = [
        ReferenceLogisticModel(filter_training_rows(rows[rows.subject_id % 5 != fold]))
        for fold in range(5)
    ]
    expected = [
        (
            subject_id,
            subject_id % 5,
            len(test),
            ReferenceLogisticModel(train).log_loss(test),
            fold_models[subject_id % 5].log_loss(test),
        )
        for subject_id, train, test in iter_trainable_subjects(rows)
    ]
    assert_same_rows(learning.cross_subject_transfer(spark, data), expected, TOLERANCE)


def test_cross_subject_transfer_loss_is_null_for_single_subject(spark, folder):
    write_tables(folder, daily_history=make_learnable_history(1, 120))
    (row,) = learning.cross_subject_transfer(spark, folder).collect()
    assert row.own_log_loss > 0 and row.foreign_log_loss is None


def test_walk_forward_validation_matches_reference(spark, data):
    rows, expected = load_feature_rows(data), []
    years = pd.to_datetime(rows.date).dt.year
    for year, test in rows.groupby(years):
        if (train := rows[years < year]).good_night.nunique() == 2:
            model = ReferenceLogisticModel(train)
            scores = model.log_loss(test), majority_share(test), model.accuracy(test)
            expected.append((year, len(train), len(test), *scores))
    assert_same_rows(learning.walk_forward_validation(spark, data), expected, TOLERANCE)


def test_boosted_trees_outperform_logistic_on_training_set(spark, odd_data):
    rows = load_feature_rows(odd_data)
    model = ReferenceLogisticModel(filter_training_rows(rows))
    comparison_df = learning.boosted_versus_logistic(spark, odd_data)
    results = {row[:2]: row[2:] for row in comparison_df.collect()}
    for split, subset in (
        ("train", filter_training_rows(rows)),
        ("test", rows[rows.split == "test"]),
    ):
        expected = (
            len(subset),
            majority_share(subset),
            model.accuracy(subset),
            model.balanced_accuracy(subset),
        )
        assert results["logistic", split] == pytest.approx(expected)
        assert results["boosted", split][:2] == pytest.approx(expected[:2])
        assert results["boosted", split][3] > 0.65
    assert results["boosted", "train"][3] > results["logistic", "train"][3]


def test_population_regressor_predicts_sleep_score(spark, small_data, folder):
    path = get_table_path(small_data, "daily_history")
    history = pd.read_parquet(path).sort_values("date")
    medians = history.groupby("subject_id")[["hr_night_avg", "steps_total"]].transform(
        "median"
    )
    imputed = history.fillna(medians).dropna()
    heart_rates = pd.DataFrame(
        {"own": imputed.hr_night_avg, "median": medians.hr_night_avg}
    )
    hr_hundredths = np.floor(heart_rates * 100 + 0.5000001)
    imputed = imputed.assign(at_median=hr_hundredths["own"] == hr_hundredths["median"])
    dates_by_subject = imputed.groupby("subject_id").date
    is_test = dates_by_subject.cumcount() >= dates_by_subject.transform("size") * 4 // 5

    predictions_df = training.evaluate_score_regressor(spark, path, folder)
    expected = imputed.loc[is_test, ["subject_id", "date", "sleep_score", "at_median"]]
    assert_same_rows(
        predictions_df.drop("predicted_score"), expected.itertuples(index=False)
    )
    scored = predictions_df.toPandas()
    rmse = np.sqrt(((scored.sleep_score - scored.predicted_score) ** 2).mean())
    train_mean = imputed.sleep_score[~is_test].mean()
    assert rmse < 0.6 * np.sqrt(((scored.sleep_score - train_mean) ** 2).mean())

    report = spark.read.json(f"{folder}/reports/score_metrics").first()
    assert (report.n_train, report.n_test) == ((~is_test).sum(), is_test.sum())
    assert report.rmse == pytest.approx(rmse)
    flag_counts_df = spark.read.json(f"{folder}/reports/mae_by_hr_at_median").select(
        "hr_at_median", "n"
    )
    assert dict(flag_counts_df.collect()) == expected.at_median.value_counts().to_dict()


def test_personal_regressors_outperform_mean_baseline(spark, small_data):
    errors = learning.personal_score_regressors(spark, small_data).toPandas()
    assert ((0 <= errors.mae) & (errors.mae <= errors.rmse)).all()
    long_history_errors = errors[errors.n_train >= 100]
    assert (long_history_errors.rmse < long_history_errors.baseline_rmse).mean() >= 0.9


def test_personal_regressors_handle_minimal_histories(spark, folder):
    history = [
        make_daily_row(0),
        make_daily_row(0, subject_id=2),
        make_daily_row(1, subject_id=2, sleep_score=73),
    ]
    history += [make_daily_row(n, subject_id=3, hr_night_avg=None) for n in range(5)]
    errors_df = learning.personal_score_regressors(
        spark, write_tables(folder, daily_history=history)
    )
    assert_same_rows(errors_df, [(2, 1, 1, 3.0, 3.0, None, 3.0)])


def brute_force_tree_predictions(
    x: np.ndarray, y: np.ndarray, depth: int
) -> np.ndarray:
    """Return the fitted values of a regression tree built by exhaustive split search."""
    split_masks = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    fitted = np.full(len(y), y.mean())
    if depth and split_masks:
        left_mask = min(
            split_masks, key=lambda m: y[m].var() * m.sum() + y[~m].var() * (~m).sum()
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = brute_force_tree_predictions(x[mask], y[mask], depth - 1)
    return fitted


def test_small_trees_match_exhaustive_search():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 8, (120, 3)).astype(float)
    y = x[:, 0] * x[:, 1] + rng.normal(size=120)
    expected = np.full(100, y[:100].mean())
    for _ in range(5):
        expected += 0.3 * brute_force_tree_predictions(x[:100], y[:100] - expected, 3)
    predictions = fit_predict_boosted(x, y[:100], 5, 3, 0.3, 64)
    assert predictions[:100] == pytest.approx(expected)
    assert np.isfinite(predictions).all()
