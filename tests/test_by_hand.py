"""Test reports against hand-computed values, using rows with nulls, ties and constants."""

import math
from datetime import UTC, datetime, timedelta

import pytest

from nightledger.config import HEART_RATE, STEPS
from nightledger.operators import audits, metrics, profile
from nightledger.operators.scaling import scaling_stats
from nightledger.queries.catalog import QUERIES
from nightledger.schemas import BIGINT, DOUBLE, FEATURES, INT, struct
from tests.builders import (
    at,
    make_request_body,
    make_bundle,
    day,
    make_df,
    make_df_from_tuples,
    make_model,
    make_daily_row,
    with_sample_ids,
    make_request,
    sample,
    make_sleep_segment,
    make_day_samples,
    write_tables,
)
from tests.compare import assert_same_rows

# A day offset that falls in era 0.
OLD_DAY_OFFSET = -500


@pytest.fixture
def run(spark, folder):
    return lambda name, **tables: QUERIES[name](spark, write_tables(folder, **tables))


def make_scored_nights(scores, start_day=0, **fields):
    return [
        make_daily_row(start_day + n, sleep_score=score, **fields)
        for n, score in enumerate(scores)
    ]


def utc_datetime(day_number, hour):
    return datetime.fromtimestamp(at(day_number, hour), UTC)


def make_features_df(spark, rows):
    schema = struct(
        subject_id=BIGINT, good_night=INT, **dict.fromkeys(FEATURES, DOUBLE)
    )
    return make_df(spark, (dict.fromkeys(FEATURES, 1.0) | row for row in rows), schema)


def test_correlations_use_pairwise_complete_rows(run):
    daily_values = zip([1, 2, 3, None], [60, None, 50, 99], [1, 3, 2, 7])
    history = [
        make_daily_row(n, sleep_score=score, hr_night_avg=heart_rate, steps_total=steps)
        for n, (score, heart_rate, steps) in enumerate(daily_values)
    ]
    matrix = run("correlation_matrix", daily_history=history)
    cells = {row[1:3]: row[3:] for row in matrix.collect()}
    assert len(cells) == 81
    assert cells["sleep_score", "steps_total"] == pytest.approx((3, 0.5))
    assert cells["hr_night_avg", "sleep_score"] == pytest.approx((2, -1))
    assert cells["steps_total", "steps_total"] == pytest.approx((4, 1))
    assert cells["active_kcal", "active_kcal"] == (4, None)
    assert cells["sleep_score", "data_era"] == (3, None)


def test_within_subject_and_pooled_correlations_can_have_opposite_signs(spark):
    rows = [(1, 0, 0), (1, 1, 1), (2, 0, 5), (2, 0, 6)]
    features = make_features_df(
        spark,
        (dict(zip(("subject_id", "good_night", "prev1_hr"), row)) for row in rows),
    )
    # The feature deviates from its mean by -3, -2, 2, 3, and the label variance is 3 / 16.
    pooled = -0.5 / math.sqrt(6.5 * 3 / 16)
    expected = [
        ("prev1_hr", 4, pooled, 1, 1.0),
        *((f, 4, None, 0, None) for f in FEATURES[1:]),
    ]
    assert_same_rows(profile.feature_label_correlation(features), expected)


def test_feature_with_only_rounding_noise_has_unit_scale(spark):
    rows = [
        {
            "subject_id": 1,
            "prev1_hr": 60 + n % 2 * 2e-12,
            "prev2_hr": 60 + n % 2 * 2.0**-30,
        }
        for n in range(100)
    ]
    scales = {
        row.feature: row.scale
        for row in scaling_stats(make_features_df(spark, rows)).collect()
    }
    assert scales == dict.fromkeys(FEATURES, 1) | {
        "prev2_hr": pytest.approx(2.0**-31, rel=1e-3)
    }


def test_era_drift(run):
    history = make_scored_nights(
        [50, 60, None], OLD_DAY_OFFSET, hr_night_avg=None
    ) + make_scored_nights([60, 70, 110])
    history += make_scored_nights([80], subject_id=2)
    expected = [
        (1, 0, 3, 55.0, 55.0, None, 0.0, None),
        (1, 1, 3, 80.0, 70.0, 60.0, 2 / 3, 25.0),
        (2, 1, 1, 80.0, 80.0, 60.0, 0.0, None),
    ]
    assert_same_rows(run("era_drift", daily_history=history), expected)


def test_timeline_skips_null_scores_and_calendar_gaps(run):
    history = (
        make_scored_nights([50, None], OLD_DAY_OFFSET)
        + make_scored_nights([60, 60])
        + make_scored_nights([80], subject_id=2)
    )
    expected = [
        (1, day(OLD_DAY_OFFSET), 1, 50.0, 0, "train"),
        (1, day(0), 2, 60.0, 1, "train"),
        (1, day(1), 3, 60.0, 1, "test"),
        (2, day(0), 1, 80.0, 1, "test"),
    ]
    assert_same_rows(run("score_timeline", daily_history=history), expected)


def test_histogram_bins_are_computed_per_era(run):
    history = make_scored_nights([70, 70, None], OLD_DAY_OFFSET) + make_scored_nights(
        [40, 42, 41.999, 100]
    )
    bins = run(
        "score_histogram_by_era",
        daily_history=history + make_scored_nights([None], subject_id=2),
    )
    expected = [
        (1, 0, 15, 70.0, 70 + 1 / 30, 2),
        (1, 1, 0, 40.0, 42.0, 2),
        (1, 1, 1, 42.0, 44.0, 1),
        (1, 1, 29, 98.0, 100.0, 1),
    ]
    rows = bins.collect()
    assert len(rows) == 60
    assert_same_rows([row for row in rows if row.n], expected)


def test_regression_metrics_for_previous_night_baseline(run):
    history = make_scored_nights([50] * 7 + [60, None, 63, 59]) + make_scored_nights(
        [10, 30], subject_id=2
    )
    history += make_scored_nights([10], subject_id=3)
    # The errors are 3 and -4, and the variance of the two test scores is 4.
    expected = [
        (1, 8, 2, 3.5, math.sqrt(12.5), 1 - 12.5 / 4),
        (2, 1, 1, 20.0, 20.0, None),
    ]
    assert_same_rows(run("regression_metrics", daily_history=history), expected)


def test_mae_is_grouped_by_suspected_heart_rate_imputation(run):
    test_nights = zip([51, 54, 64], [None, 60.004, 60.005])
    history = make_scored_nights([50] * 12)
    history += [
        make_daily_row(n, sleep_score=s, hr_night_avg=hr)
        for n, (s, hr) in enumerate(test_nights, 12)
    ]
    expected = [(1, True, 2, 2.0), (1, False, 1, 10.0)]
    assert_same_rows(run("mae_by_imputation", daily_history=history), expected)


def test_quality_audit_counts_sample_under_each_failed_check(run):
    start = at(0, 12)
    on_time = {"received_at": utc_datetime(2, 12)}
    samples = [
        sample(STEPS, start, " 7e1\t", **on_time),
        sample(
            STEPS,
            start,
            " 7e1\t",
            received_at=utc_datetime(2, 12) + timedelta(seconds=1),
        ),
        sample(STEPS, start, "inf", timestamp_end=start - 1, **on_time),
        sample(STEPS, start, 5, timestamp_end=start * 1000, **on_time),
        *[sample(STEPS, math.nan, None)] * 3,
    ]
    audit = run("sample_quality_audit", health_samples=with_sample_ids(samples))
    assert_same_rows(audit, [(1, STEPS, 7, 3, 4, 1, 4, 3, 1)])


@pytest.mark.parametrize("crowded_above", [0, 3, 100])
def test_quality_audit_distinguishes_edge_case_readings(
    run, monkeypatch, crowded_above
):
    monkeypatch.setattr(audits, "CROWDED_BUCKET", crowded_above)
    starts = (0.0, -0.0, math.nan, -math.nan, None, None, math.inf)
    samples = [sample(STEPS, start, 1, received_at=None) for start in starts]
    samples += [
        sample(STEPS, at(0, 9), 1, source=name) for name in ("a", "A", "", None, None)
    ]
    samples += [sample(None, at(0, 9), None, subject_id=None)] * 2
    expected = [(1, STEPS, 12, 5, 5, 0, 0, 4, 5), (None, None, 2, 0, 0, 0, 2, 1, 2)]
    assert_same_rows(run("sample_quality_audit", health_samples=samples), expected)
    assert run("sample_quality_audit", health_samples=[]).isEmpty()


def test_double_counting_audit_compares_naive_and_deduplicated_totals(run):
    steps = [(0, "Phone", 1000), (0, "Watch", 200), (0, "watch", 30)]
    steps += [(1, None, 4), (1, "Watch", "x")]
    samples = [
        sample(STEPS, at(n, 9), value, source=source) for n, source, value in steps
    ]
    samples += [
        make_sleep_segment("core", 0, 100),
        make_sleep_segment("deep", 60, 120),
        make_sleep_segment("core", 0, 50, night=1),
    ]
    samples.append(make_sleep_segment("asleep", 0, 10, subject_id=2))
    expected = [
        (1, 2, 1, 1234.0, 204.0, 2, 1, 210.0, 170.0),
        (2, 0, 0, 0.0, 0.0, 1, 0, 10.0, 10.0),
    ]
    assert_same_rows(
        run("double_counting_audit", health_samples=with_sample_ids(samples)), expected
    )


def test_readings_after_midnight_are_assigned_to_previous_date(run):
    samples = (
        make_day_samples(0, bpm=55)
        + make_day_samples(1, bpm=65)
        + [sample(HEART_RATE, at(1, 2), 75)] * 3
    )
    # Duration and awakenings contribute 45 points; heart rate adds 20, minus 0.7 per bpm above 55.
    expected = [
        (1, day(0), "both", 55.0, 65.0, 65.0, 58.0, -7.0),
        (1, day(1), "both", 70.0, 65.0, 54.5, 58.0, 3.5),
    ]
    assert_same_rows(
        run("night_key_impact", health_samples=with_sample_ids(samples)), expected
    )


def test_reading_reassigned_to_empty_date_breaks_stuck_value_run(run):
    samples = [row for n in (0, 1, 2, 3, 5) for row in make_day_samples(n, bpm=55)]
    samples += [row for n in range(6, 11) for row in make_day_samples(n, bpm=59 + n)]
    samples.append(sample(HEART_RATE, at(5, 2), 55))
    impact = run("night_key_impact", health_samples=with_sample_ids(samples))
    # Keyed by calendar date, day 5 is the fifth identical value in a row, so the median is imputed.
    expected = [(1, day(5), "both", 65.0, 55.0, 58.0, 65.0, 7.0)]
    assert_same_rows(impact.where("score_change IS DISTINCT FROM 0"), expected)


def test_night_key_impact_handles_null_subject_ids_and_missing_heart_rate(run):
    samples = make_day_samples(0, subject_id=None) + make_day_samples(0, bpm=None) * 2
    impact = run("night_key_impact", health_samples=with_sample_ids(samples))
    expected = [
        (None, day(0), "calendar", 55.0, None, 65.0, None, None),
        (None, day(0), "sleep_date", None, 55.0, None, 65.0, None),
        (1, day(0), "both", None, None, None, None, None),
    ]
    assert_same_rows(impact, expected)
    assert run("night_key_impact", health_samples=[]).isEmpty()


def test_latest_request_per_night_is_joined_to_outcome(run):
    send_times = {
        1: (0, 12),
        2: (1, 11.5),
        3: (1, 11.5),
        4: (1, 12),
        5: (2, 20),
        6: (9, 20),
    }
    requests = [
        make_request(n, make_request_body(steps=n), sent_at=utc_datetime(*day_hour))
        for n, day_hour in send_times.items()
    ] * 2
    requests += [
        make_request(7, "{", sent_at=utc_datetime(1, 23)),
        make_request(8, make_request_body(), subject_id=2),
    ]
    outcomes = run(
        "request_outcomes",
        prediction_requests=requests,
        model_bundles=[make_bundle(1, model=make_model(intercept=-2.5, steps_today=1))],
        daily_history=make_scored_nights([80, 70, None, 60]),
    )
    expected = [
        (1, day(0), 3, 3, 1, 1, True),
        (1, day(1), 1, 4, 1, 0, False),
        (1, day(2), 1, 5, 1, None, None),
        (1, day(9), 1, 6, 1, None, None),
    ]
    assert_same_rows(outcomes, expected)


@pytest.fixture
def served():
    model = make_model(steps_today=3, kcal_today=-1) | {
        "means": [10.0] * 14,
        "scales": [4.0] * 14,
    }
    bodies = [
        make_request_body(steps=30, kcal="nan"),
        make_request_body(without=["steps"], kcal="nan"),
        make_request_body(steps=-1),
    ]
    requests = [make_request(*pair) for pair in enumerate(bodies)]
    return {
        "prediction_requests": requests * 2,
        "model_bundles": [make_bundle(1, model=model)],
    }


def test_drift_counts_default_zeros_but_not_missing_values(run, served):
    drift = run("request_feature_drift", **served).where("feature LIKE '%today'")
    assert_same_rows(
        drift, [(1, "steps_today", 2, 15.0, 1.25), (1, "kcal_today", 0, None, None)]
    )


def test_explanations_report_imputed_median(run, served):
    rows = run("prediction_explanations", **served).collect()
    expected = [
        (0, "steps_today", 30.0, False, 15.0),
        (1, "steps_today", 0.0, False, -7.5),
    ]
    expected += [(request_id, "kcal_today", 2.0, True, 2.0) for request_id in (0, 1)]
    assert len(rows) == 28
    assert_same_rows([row for row in rows if row.contribution], expected)


def test_calibration_bins_include_lower_bound_and_probability_one(spark):
    rows = [(0.0, 0), (0.5, 1), (0.5, 0), (0.59, 0), (0.9, 0), (1.0, 1)]
    bins = metrics.calibration(
        make_df_from_tuples(spark, rows, "probability DOUBLE, good_night INT")
    )
    assert_same_rows(bins, [(0, 1, 0.0, 0.0), (5, 3, 0.53, 1 / 3), (9, 2, 0.95, 0.5)])


@pytest.fixture
def improving():
    """Return 7 warm-up nights without features, 80 training nights and 20 higher-scoring test nights."""
    return make_scored_nights([50] * 44 + [60] * 43 + [55] * 5 + [60] * 5 + [90] * 10)


def test_calibration_uses_only_test_split(run, improving):
    bins = run(
        "prediction_calibration",
        daily_history=improving,
        model_bundles=[make_bundle(1)],
    )
    assert_same_rows(bins, [(5, 20, 0.5, 0.5)])


def test_boundary_leakage_counts_labels_flipped_between_thresholds(run, improving):
    history = improving + make_scored_nights([70] * 107, subject_id=2)
    expected = [(1, 60.0, 50.0, 20, 10), (2, 70.0, 70.0, 20, 0)]
    assert_same_rows(run("boundary_leakage", daily_history=history), expected)


def test_trained_model_report_under_concept_drift(run):
    # Activity predicts good nights perfectly in the training split. Of the 20 test days, 12 are
    # active (9 good nights) and 8 are inactive (1 good night).
    days = [(n % 2, n % 2) for n in range(87)]
    days += [(1, 1)] * 9 + [(1, 0)] * 3 + [(0, 1)] + [(0, 0)] * 7
    history = [
        make_daily_row(n, steps_total=10_000.0 * active, sleep_score=60.0 + 20 * good)
        for n, (active, good) in enumerate(days)
    ]
    avg_metrics = (7 / 8 + 9 / 12) / 2, 0.8, (14 / 18 + 18 / 22) / 2, 20
    expected = [
        (1, "bad", 7 / 8, 0.7, 14 / 18, 10),
        (1, "good", 9 / 12, 0.9, 18 / 22, 10),
    ]
    expected += [(1, "macro", *avg_metrics), (1, "weighted", *avg_metrics)]
    assert_same_rows(run("trained_model_report", daily_history=history), expected)


def test_stage_era_starts_at_earliest_night_minimizing_misclassifications(run):
    stages_by_subject = {
        1: "core deep core deep rem",
        2: "deep core core",
        3: "deep core",
    }
    samples = [
        make_sleep_segment(stage, 0, 60, OLD_DAY_OFFSET + 60 * n, subject_id=subject_id)
        for subject_id, nightly_stages in stages_by_subject.items()
        for n, stage in enumerate(nightly_stages.split())
    ]
    samples += [
        samples[1],
        make_sleep_segment("awake", 0, 60, 9),
        make_sleep_segment("inbed", 0, 60, subject_id=4),
    ]
    # The fixed era cutoff falls between each subject's second and third night.
    expected = [
        (1, 5, 3, day(OLD_DAY_OFFSET + 60), 1, 2, 1),
        (2, 3, 1, None, 1, 2, 1),
        (3, 2, 1, day(OLD_DAY_OFFSET), 1, 1, 2),
    ]
    assert_same_rows(
        run("detect_stage_eras", health_samples=with_sample_ids(samples)), expected
    )


def test_reading_is_counted_once_per_overlapping_sleep_stage(run):
    samples = [
        make_sleep_segment("deep", 0, 60),
        make_sleep_segment("deep", 30, 120),
        make_sleep_segment("deep", 180, 240),
    ]
    samples += [
        make_sleep_segment("inbed", 60, 72 * 60),
        make_sleep_segment("rem", 300, 310),
        make_sleep_segment("core", 9, 9),
    ]
    readings = [
        (22, 50),
        (23, 60),
        (23, 60),
        (24, 70),
        (23, 221),
        (23, "nan"),
        (60, 90),
    ]
    samples += [sample(HEART_RATE, at(0, hour), bpm) for hour, bpm in readings]
    samples.append(sample(HEART_RATE, at(0, 23), 99, subject_id=2))
    expected = [
        (1, day(0), "deep", 180.0, 3, 0, 170 / 3, 50.0, 60.0),
        (1, day(0), "inbed", 4260.0, 4, 1, 70.0, 60.0, 90.0),
        (1, day(0), "rem", 10.0, 0, 0, None, None, None),
    ]
    assert_same_rows(
        run("sleep_stage_heart_rate", health_samples=with_sample_ids(samples)), expected
    )
