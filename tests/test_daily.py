"""Tests for the daily table's cleaning rules."""

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger import Rules
from nightledger.operators import runs
from nightledger.operators.daily import assemble_days, build_daily, build_summary
from nightledger.queries.data_folder import load
from nightledger.schemas import DAILY
from tests.builders import (
    day,
    make_df,
    make_daily_row,
    make_samples_df,
    make_sleep_segment,
    make_daily_series,
    make_day_samples,
)
from tests.compare import assert_same_rows

HEART_RATES_WITH_GAPS = [60, None, None, None, None, None, 62, None, None, 64, 66, 70]


@pytest.mark.parametrize(
    ("min_days", "removed"),
    [(1500, []), (9, [2, 3, 4]), (6, [1, 2, 3, 4, 5, 7]), (3, [1, 2, 3, 4, 5, 7, 8])],
)
def test_pruning_drops_middle_of_longest_run_first(spark, min_days, removed):
    daily_df = make_daily_series(spark, "hr_night_avg", HEART_RATES_WITH_GAPS)
    pruned_df = runs.prune_missing_runs(daily_df, "hr_night_avg", min_days).select(
        "date"
    )
    assert_same_rows(
        pruned_df,
        [(day(n),) for n in range(len(HEART_RATES_WITH_GAPS)) if n not in removed],
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.booleans(), min_size=5, max_size=30), min_size=20),
    st.integers(0, 12),
)
def test_pruning_matches_greedy_reference(spark, subject_masks, min_days):
    rows, expected = [], []
    for subject_id, has_value in enumerate(subject_masks):
        day_indices = range(len(has_value))
        rows += [
            make_daily_row(
                n, subject_id=subject_id, hr_night_avg=60 if has_value[n] else None
            )
            for n in day_indices
        ]
        gaps = [
            list(run)
            for is_present, run in groupby(day_indices, has_value.__getitem__)
            if not is_present
        ]
        retained_days = set(day_indices)
        for gap in sorted(gaps, key=len, reverse=True):
            n_dropped = max(0, min(len(gap), len(retained_days) - min_days))
            retained_days -= set(gap[(len(gap) - n_dropped) // 2 :][:n_dropped])
        expected += [(subject_id, day(n)) for n in retained_days]
    pruned_df = runs.prune_missing_runs(
        make_df(spark, rows, DAILY), "hr_night_avg", min_days
    )
    assert_same_rows(pruned_df.select("subject_id", "date"), expected)


def test_runs_span_calendar_gaps(spark):
    daily_df = make_daily_series(
        spark, "hr_night_avg", [60] * 6 + [61] * 4 + [None] * 5, every=3
    )
    assert_same_rows(
        runs.constant_runs(daily_df, "hr_night_avg", 5), [(1, day(0), day(15), 60, 6)]
    )
    assert_same_rows(
        runs.missing_runs(daily_df, "hr_night_avg"), [(1, day(30), day(42), 5)]
    )
    assert tuple(runs.recording_gaps(daily_df).sort("gap_start").first()) == (
        1,
        day(1),
        day(2),
        2,
    )


def test_night_status_checks_duration_before_energy(spark):
    cases = [(179, None), (180, 1), (840, 1), (841, 1), (400, 0), (400, None)]
    rows = [
        r
        for n, (m, kcal) in enumerate(cases)
        for r in make_day_samples(n, minutes=m, kcal=kcal)
    ]
    nights_df = assemble_days(make_samples_df(spark, rows)).sort("date")
    statuses = [row.status for row in nights_df.collect()]
    assert statuses == [
        "short_sleep",
        "kept",
        "kept",
        "long_sleep",
        "no_energy",
        "no_energy",
    ]


def test_imputes_steps_before_pruning_and_heart_rate_after(spark):
    steps = [None, 100, 900, 900, 900, 100, 100, 100, 900, 900, 900, 100]
    rows = [
        r
        for n, bpm in enumerate(HEART_RATES_WITH_GAPS)
        for r in make_day_samples(n, bpm, steps=steps[n])
    ]
    samples_df = make_samples_df(spark, rows + make_day_samples(20, minutes=10))
    rules = Rules(min_days=9)
    daily_rows = build_daily(samples_df, rules).sort("date").collect()
    assert [row.hr_night_avg for row in daily_rows] == [
        60,
        64,
        64,
        62,
        64,
        64,
        64,
        66,
        70,
    ]
    assert daily_rows[0].steps_total == 900
    assert_same_rows(
        build_summary(samples_df, rules), [(1, 13, 13, 12, 7, 3, 9, 0, 9, 4, 400 / 9)]
    )


def test_subject_without_heart_rate_has_null_score(spark):
    row = build_daily(
        make_samples_df(spark, make_day_samples(0, bpm=None, steps=None))
    ).first()
    assert (row.sleep_score, row.hr_night_avg, row.steps_total) == (None, None, None)


def test_falls_back_when_end_and_source_columns_are_missing(spark):
    rows = make_day_samples(0, minutes=200, source="Watch") + make_day_samples(
        0, minutes=100, source="Phone"
    )
    samples_df = make_samples_df(spark, [*rows, make_sleep_segment("awake", 0, 5)])
    metric_cols = "sleep_total_min", "steps_total", "sleep_awakenings"
    assert tuple(build_daily(samples_df).select(*metric_cols).first()) == (200, 8000, 1)
    minimal_df = samples_df.drop("timestamp_end", "source")
    assert tuple(build_daily(minimal_df).select(*metric_cols).first()) == (
        300,
        16000,
        1,
    )


def test_output_is_independent_of_row_order_and_other_subjects(spark, tiny_data):
    samples_df = load(spark, tiny_data, "health_samples")
    all_rows = build_daily(samples_df).collect()
    subject_id = all_rows[0].subject_id
    reordered_df = samples_df.where(samples_df.subject_id == subject_id).repartition(
        5, "value"
    )
    subject_rows = build_daily(
        reordered_df.sortWithinPartitions("device", "value")
    ).collect()
    assert sorted(subject_rows) == sorted(
        row for row in all_rows if row.subject_id == subject_id
    )
