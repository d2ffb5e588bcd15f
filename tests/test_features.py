"""Tests for labels, features, splits and metrics against hand-computed values."""

import pytest

from nightledger.operators import metrics
from nightledger.operators.features import label_above_median, night_features
from nightledger.operators.histograms import histogram, imputation_histogram
from nightledger.operators.requests import check_requests, request_features
from nightledger.operators.splits import holdout_split, validation_split
from nightledger.schemas import FEATURES, REQUESTS
from tests.builders import (
    make_request_body,
    day,
    make_df,
    make_df_from_tuples,
    make_request,
    make_daily_series,
)
from tests.compare import assert_same_rows


def test_good_night_label_requires_score_strictly_above_boundary(spark):
    daily_df = make_daily_series(spark, "sleep_score", [70, 75, 75, 80, None])
    labelled_rows = label_above_median(daily_df).sort("date").collect()
    assert [(row.boundary, row.good_night) for row in labelled_rows] == [
        (75, label) for label in (0, 0, 0, 1, 0)
    ]
    assert (
        label_above_median(daily_df, boundary=72).where("good_night = 1").count() == 3
    )


def test_training_and_serving_features_match(spark):
    (training_row,) = night_features(
        make_daily_series(spark, "hr_night_avg", range(51, 59), every=2)
    ).collect()
    assert training_row.date == day(14)
    assert (training_row.prev1_hr, training_row.prev7_hr) == (57, 51)
    assert (training_row.rolling3_hr, training_row.rolling7_hr) == (56, 54)

    body = make_request_body(
        dow=day(14).weekday(), **{f"hr{i}": 58 - i for i in range(1, 8)}
    )
    serving_row = request_features(
        check_requests(make_df(spark, [make_request(1, body)], REQUESTS))
    ).first()
    assert [serving_row[name] for name in FEATURES] == [
        training_row[name] for name in FEATURES
    ]


def sizes(df) -> dict[str, int]:
    return dict(df.groupBy("split").count().collect())


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [
        (1629, {"sub": 1043, "validation": 260, "test": 326}),
        (100, {"sub": 20, "validation": 60, "test": 20}),
        (77, {"sub": 1, "validation": 60, "test": 16}),
        (76, {"insufficient": 76}),
    ],
)
def test_validation_split_sizes(spark, n_rows, expected):
    assert (
        sizes(validation_split(make_daily_series(spark, "sleep_score", [1] * n_rows)))
        == expected
    )


def test_holdout_split_sizes(spark):
    daily_df = make_daily_series(spark, "sleep_score", [1] * 1636)
    assert sizes(holdout_split(daily_df)) == {"train": 1308, "test": 328}


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(spark):
    bins_df = histogram(
        make_daily_series(spark, "sleep_score", [0, 1, 2, 10, None]),
        {"x": "sleep_score"},
        5,
    )
    expected = [(i, 2.0 * i, 2.0 * i + 2, n) for i, n in enumerate([2, 1, 0, 0, 1])]
    assert_same_rows(bins_df.select("bin", "lo", "hi", "n"), expected)


def test_median_on_bin_edge_marks_lower_bin_as_imputed(spark):
    daily_df = make_daily_series(spark, "hr_night_avg", [50, 60, 70, None, None])
    bins_df = imputation_histogram(daily_df, bins=2).select(
        "bin", "n_real", "n_imputed"
    )
    assert_same_rows(bins_df, [(0, 0, 1), (1, 4, 0)])


def test_threshold_tuning_breaks_ties_by_lowest_threshold(spark):
    rows = [(1, 0.305, 0), (1, 0.405, 0), (1, 0.455, 1), (1, 0.705, 1)]
    rows += [(2, 0.655, 0), (2, 0.9, 1), (3, 0.9, 0), (3, 0.1, 1), (4, 0.57, 0)]
    scored_df = make_df_from_tuples(
        spark, rows, "key INT, probability DOUBLE, good_night INT"
    )
    expected = [
        (1, 4, 0.41, 1.0),
        (2, 2, 0.66, 1.0),
        (3, 2, 0.5, 0.0),
        (4, 1, 0.58, 1.0),
    ]
    assert_same_rows(metrics.tune_threshold(scored_df, ["key"]), expected)


def test_metrics_and_report_for_known_confusion_matrix(spark):
    rows = [(0, 0)] * 14 + [(1, 0)] * 98 + [(0, 1)] * 11 + [(1, 1)] * 203
    predictions_df = make_df_from_tuples(spark, rows, "prediction INT, good_night INT")
    metrics_df = metrics.classification_metrics(predictions_df, [])
    assert_same_rows(
        metrics_df, [(326, 203, 98, 11, 14, 0.666, 0.537, 0.656)], tolerance=5e-4
    )
    expected_report = [
        ("bad", 0.56, 0.125, 0.20, 112),
        ("good", 0.67, 0.95, 0.79, 214),
        ("macro", 0.62, 0.54, 0.50, 326),
        ("weighted", 0.64, 0.67, 0.59, 326),
    ]
    assert_same_rows(
        metrics.classification_report(metrics_df, []), expected_report, tolerance=5e-3
    )


def test_absent_class_scores_zero_and_is_excluded_from_balanced_accuracy(spark):
    predictions_df = make_df_from_tuples(
        spark, [(1, 1)] * 2, "prediction INT, good_night INT"
    )
    metrics_df = metrics.classification_metrics(predictions_df, [])
    assert metrics_df.first().balanced_accuracy == 1
    report = {
        row.line: row[1:]
        for row in metrics.classification_report(metrics_df, []).collect()
    }
    assert (report["bad"], report["macro"]) == ((0, 0, 0, 0), (0.5, 0.5, 0.5, 2))
