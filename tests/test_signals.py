"""Sleep, heart rate and activity aggregates checked against hand-computed values."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger import Rules
from nightledger.config import ENERGY, HEART_RATE, STEPS
from nightledger.operators.activity import energy_daily, steps_daily
from nightledger.operators.heart_rate import night_hr_daily
from nightledger.operators.intervals import interval_union
from nightledger.operators.sleep import (
    sleep_daily,
    sleep_daily_by_duration,
    sleep_detail,
)
from tests.builders import (
    at,
    day,
    make_df_from_tuples,
    sample,
    make_samples_df,
    make_sleep_segment,
)
from tests.compare import assert_same_rows

NIGHTS = [
    [
        ("core", 0, 240),
        ("deep", 200, 300),
        ("rem", 300, 390),
        ("awake", 390, 400),
        ("awake", 390, 400),
        ("asleep", 0, 500),
    ],
    [("asleep", 0, 300), ("asleep", 240, 420)],
    [("core", 0, 60), ("asleep", 0, 420), ("inbed", 0, 181)],
    [("core", 0, 0), ("asleep", 0, 420)],
    [("deep", 10, 0), ("asleep", 0, 420)],
    [("core", 0, None), ("awake", 5, None), ("asleep", 0, 60), ("inbed", 0, 180)],
    [("inbed", 0, 480)],
]


@pytest.fixture(scope="module")
def segments(spark):
    rows = (
        make_sleep_segment(*segment, day_index)
        for day_index, night in enumerate(NIGHTS)
        for segment in night
    )
    return make_samples_df(spark, rows)


def with_night_keys(*rows: tuple) -> list[tuple]:
    return [(1, day(day_index), *row) for day_index, row in enumerate(rows)]


def test_overlaps_count_once_and_staged_intervals_override_legacy(segments):
    expected = with_night_keys(
        (390, 100, 90, 2),
        (420, 0, 0, 0),
        (60, 0, 0, 0),
        (0, 0, 0, 0),
        (0, 0, 0, 0),
        (60, 0, 0, 1),
        (0, 0, 0, 0),
    )
    assert_same_rows(sleep_daily(segments), expected)


def test_sums_reported_durations_without_adjustment(segments):
    expected = with_night_keys(
        (430, 100, 90, 2),
        (480, 0, 0, 0),
        (420, 0, 0, 0),
        (420, 0, 0, 0),
        (420, -10, 0, 0),
        (60, 0, 0, 1),
        (0, 0, 0, 0),
    )
    assert_same_rows(sleep_daily_by_duration(segments), expected)


def test_ignores_implausible_time_in_bed(segments):
    expected = with_night_keys(
        (390, 200, 10, 0, 400),
        (420, 420, 0, 0, 420),
        (60, 60, 0, 181, 60),
        (0, 0, 0, 0, 0),
        (0, 420, 0, 0, 0),
        (60, 60, 0, 180, 240),
        (0, 0, 0, 480, 480),
    )
    assert_same_rows(sleep_detail(segments), expected)
    reported = sleep_detail(segments, by_duration=True).sort("date").take(3)
    expected = with_night_keys(
        (430, 240, 20, 0, 450), (480, 0, 0, 0, 480), (420, 60, 0, 181, 601)
    )
    assert_same_rows(reported, expected)


QUARTER_SECOND_INTERVALS = st.tuples(
    st.integers(0, 20_000), st.integers(-3, 9) | st.integers(0, 20_000)
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(QUARTER_SECOND_INTERVALS, min_size=1), min_size=20))
def test_interval_union_duration_matches_brute_force(spark, groups):
    rows, expected = [], []
    for key, intervals in enumerate(groups):
        rows += [
            (key, start / 4, (start + length) / 4) for start, length in intervals
        ] * 2
        if covered := {
            t for start, length in intervals for t in range(start, start + length)
        }:
            expected.append((key, len(covered) / 240))
    intervals = make_df_from_tuples(
        spark, rows, "key INT, ts_start DOUBLE, ts_end DOUBLE"
    )
    assert_same_rows(interval_union(intervals, ["key"]), expected)


def make_heart_rate_samples(
    day_index: int, *values: object, hour: float = 23
) -> list[dict]:
    return [sample(HEART_RATE, at(day_index, hour), value) for value in values]


def test_night_mean_requires_three_plausible_readings(spark):
    rows = make_heart_rate_samples(
        0, 50, 60, 220, 221, "nan"
    ) + make_heart_rate_samples(1, 50, 60)
    rows += make_heart_rate_samples(2, 80, hour=12) + make_heart_rate_samples(
        3, 300, "junk"
    )
    expected = with_night_keys(
        (3, 110.0, False, 110.0), (2, None, False, None), (0, None, False, None)
    )
    assert_same_rows(night_hr_daily(make_samples_df(spark, rows)), expected)


def test_detects_stuck_sensor_regardless_of_reading_count(spark):
    # Naive floating-point means of 61.3 differ in the last bit depending on the reading count.
    rows = [
        row
        for n in range(3, 10)
        for row in make_heart_rate_samples(10 * n, *[61.3] * n)
    ]
    days = night_hr_daily(make_samples_df(spark, rows)).sort("date").collect()
    assert [row.hr_night_avg for row in days] == [61.3] * 4 + [None] * 3


def test_missing_night_mean_resets_stuck_sensor_streak(spark):
    rows = [
        row
        for n in range(7)
        for row in make_heart_rate_samples(n, 60, 60, 60, hour=12 if n == 2 else 23)
    ]
    assert night_hr_daily(make_samples_df(spark, rows)).where("frozen").isEmpty()


def test_sleep_date_key_groups_readings_across_midnight(spark):
    samples = make_samples_df(
        spark,
        make_heart_rate_samples(0, 50, 60) + make_heart_rate_samples(1, 70, hour=5.9),
    )
    days = night_hr_daily(samples, Rules(night_key="sleep_date"))
    assert_same_rows(days, with_night_keys((3, 60.0, False, 60.0)))


def test_steps_use_first_watch_with_valid_sample(spark):
    days = [
        [
            ("Phone", 900),
            ("Watch A", "n/a"),
            ("Watch B", 100),
            ("Watch A", 500),
            ("Watch B", 200),
        ],
        [("Phone", 900), ("Ring", 100), (None, -1)],
        [("SMARTWATCH", 5), ("smartwatch", 7)],
    ]
    rows = [
        sample(STEPS, at(day_index, 20 - i), value, source=source)
        for day_index, readings in enumerate(days)
        for i, (source, value) in enumerate(readings)
    ]
    expected = with_night_keys(
        ("Watch B", 300, 2), (None, 999, 3), ("SMARTWATCH", 5, 1)
    )
    assert_same_rows(steps_daily(make_samples_df(spark, rows)), expected)


def test_energy_sums_are_exact_for_decimals_and_handle_extreme_values(spark):
    days = [["0.1", "0.2", "-0.3"], ["1e308", "1"], ["1e-12", "2e-12"]]
    rows = [
        sample(ENERGY, at(n, 9), value)
        for n, values in enumerate(days)
        for value in values
    ]
    energy = energy_daily(make_samples_df(spark, rows)).sort("date")
    totals = [row.active_kcal for row in energy.collect()]
    assert totals == [0.0, 1e308, pytest.approx(3e-12, abs=0)]
