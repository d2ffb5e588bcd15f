"""Tests for column expressions against hand-computed values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from nightledger import Rules
from nightledger.config import HEART_RATE, SLEEP
from nightledger.functions.classifier import log_loss, sigmoid
from nightledger.functions.clock import parse_offset_time
from nightledger.functions.numbers import coerce_numeric, round_half_up
from nightledger.functions.stages import classify_stage, normalize_stage_label
from nightledger.operators.daily import score_nights
from nightledger.operators.samples import localize_samples
from nightledger.operators.sleep import sleep_segments
from tests import brute_force
from tests.builders import make_df_from_tuples, sample, make_samples_df


def test_coerce_numeric_accepts_only_finite_decimals(spark):
    expected = {
        " 64 ": 64,
        "\t58\r\n": 58,
        "+66": 66,
        "70.": 70,
        ".5": 0.5,
        "-7.1E1": -71,
    }
    invalid_values = [
        *"nan inf 1e999 61,5 1d 0x1p3 1_0 ٦٤ . e1".split(),
        "\xa064",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_values)
    df = make_df_from_tuples(spark, zip(expected), "text STRING")
    assert dict(df.select("text", coerce_numeric("text")).collect()) == expected


def test_round_half_up_tolerates_floating_point_error(spark):
    expected = {
        2.675: 2.68,
        1.005: 1.01,
        2.674999: 2.67,
        0.0: 0.0,
        99.995: 100.0,
        None: None,
    }
    df = make_df_from_tuples(spark, zip(expected), "x DOUBLE")
    assert dict(df.select("x", round_half_up("x", 2)).collect()) == expected


def test_parse_offset_time_accepts_only_valid_timestamps(spark):
    texts = [
        "2024-01-01 23:00:00 +0100",
        "2024-01-01 23:00:00 -03:30",
        "2024-02-29 00:00:00 +2359",
        "0001-01-02 00:00:00 +0000",
        "1582-10-10 12:00:00 -0000",
        "9999-12-30 23:59:59 +0000",
        "0000-01-01 00:00:00 +0000",
        "2023-02-29 00:00:00 +0100",
        "2024-13-01 00:00:00 +0100",
        "2024-01-01 24:00:00 +0100",
        "2024-01-01 23:59:60 +0100",
        "2024-01-01 23:00:00 +0160",
        "2024-01-01 23:00:00 +0100\n",
        "2024-01-01 23:00:00",
        "2024-1-1 23:00:00 +0100",
        "",
        None,
    ]
    parsed_df = make_df_from_tuples(spark, zip(texts), "t STRING").select(
        "t", parse_offset_time("t")
    )
    epoch_seconds = dict(parsed_df.collect())
    assert epoch_seconds[texts[0]] == 1704146400
    assert epoch_seconds == {
        text: brute_force.parse_epoch_seconds(text) for text in texts
    }


def test_classify_stage_returns_first_match(spark):
    labels_by_stage = {
        "deep": ["AsleepDeep", "3", "\t3", "deep rem"],
        "rem": ["AsleepREM", " 4 ", "Awake (removed)"],
        "core": ["AsleepCore", "AsleepUnspecified", "1", "2"],
        "legacy": ["Asleep", "ValueAsleep ", "InBedAsleep"],
        "inbed": ["InBed", "0"],
        "awake": ["AWAKE"],
        "unknown": [None, "", "5", "3.0", "in bed", "AsleepLight"],
    }
    expected = {
        label: stage for stage in labels_by_stage for label in labels_by_stage[stage]
    }
    df = make_df_from_tuples(spark, zip(expected), "v STRING").withColumn(
        "label", normalize_stage_label("v")
    )
    assert dict(df.select("v", classify_stage("label")).collect()) == expected


def test_local_time_handles_dst_transitions(spark):
    expected = {
        1704146400: ("2024-01-01 23:00:00", "2024-01-01", True),
        1704151800: ("2024-01-02 00:30:00", "2024-01-01", True),
        1704193199.9999998: ("2024-01-02 11:59:59", "2024-01-01", False),
        1704193200: ("2024-01-02 12:00:00", "2024-01-02", False),
        1711846799: ("2024-03-31 01:59:59", "2024-03-30", True),
        1711846800: ("2024-03-31 03:00:00", "2024-03-30", True),
        1729989000: ("2024-10-27 02:30:00", "2024-10-26", True),
        1729992600: ("2024-10-27 02:30:00", "2024-10-26", True),
    }
    invalid_timestamps = [None, float("nan"), float("inf"), -1, 1704146400000]
    samples_df = make_samples_df(
        spark, (sample(SLEEP, start, "1") for start in [*expected, *invalid_timestamps])
    )
    actual_df = (
        localize_samples(samples_df)
        .join(sleep_segments(samples_df), "sample_id")
        .sort("sample_id")
    )
    assert [
        (row.local_time, row.sleep_date, row.is_night) for row in actual_df.collect()
    ] == [
        (datetime.fromisoformat(local_time), date.fromisoformat(sleep_date), is_night)
        for local_time, sleep_date, is_night in expected.values()
    ]


def test_negative_utc_offset_can_produce_pre_epoch_date(spark):
    samples_df = make_samples_df(spark, [sample(HEART_RATE, 0, 60)])
    row = localize_samples(samples_df, Rules(time_zone="America/New_York")).first()
    assert (row.date, row.hour) == (date(1969, 12, 31), 19)


def test_sleep_scores_for_both_data_eras(spark):
    cases = [
        (0, 450, 55, 0, 0, 0, 100),
        (0, 360, 65, 0, 0, 0, 62.5),
        (0, 180, 90, 0, 0, 0, 0),
        (1, 450, 55, 90, 90, 0, 100),
        (1, 420, 60, 63, 84, 3, 82.9),
        (1, 450, 55, 0, 0, 0, 65),
        (1, 840, 100, 0, 0, 10, 0),
        (1, 0, 55, 0, 0, 0, 30),
        (1, 450, None, 90, 90, 0, None),
    ]
    nights_df = make_df_from_tuples(
        spark,
        cases,
        "data_era INT, sleep_total_min DOUBLE, hr_night_avg DOUBLE, sleep_deep_min DOUBLE,"
        " sleep_rem_min DOUBLE, sleep_awakenings INT, expected DOUBLE",
    )
    rows = score_nights(nights_df).collect()
    assert [row.sleep_score for row in rows] == [row.expected for row in rows]


def test_sigmoid_and_log_loss_are_finite_for_extreme_log_odds(spark):
    log_odds = F.lit(-2000.0)
    actual_df = spark.range(1).select(
        sigmoid(log_odds), log_loss(log_odds, F.lit(1)), log_loss(log_odds, F.lit(0))
    )
    assert tuple(actual_df.first()) == (0.0, 2000.0, 0.0)


@pytest.mark.parametrize("rule", [{"night_key": "noon"}, {"frozen_run": 1}])
def test_invalid_rules_raise_value_error(rule):
    with pytest.raises(ValueError, match=next(iter(rule))):
        Rules(**rule)
