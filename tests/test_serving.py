"""Validation and scoring of requests."""

import math
import random
from datetime import UTC, datetime, timedelta

import pytest

from nightledger.operators import monitoring, scoring
from nightledger.operators.bundles import current_bundles, model_info
from nightledger.operators.requests import (
    FIELDS,
    check_requests,
    rejection_reasons,
    request_features,
)
from nightledger.plans.serving import score_requests
from nightledger.queries.data_folder import get_table_path
from nightledger.schemas import BUNDLES, DAILY, REQUESTS
from tests import brute_force
from tests.builders import (
    ARRIVAL_TIME,
    at,
    make_request_body,
    make_bundle,
    day,
    make_df,
    make_df_from_tuples,
    make_model,
    make_daily_row,
    make_request,
    make_samples_df,
    make_day_samples,
    write_tables,
)
from tests.compare import assert_same_rows

UNCLOSED_BODY = make_request_body()[:-1]

# Synthetic request bodies, most of them deliberately invalid.
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "{}",
    UNCLOSED_BODY,
    f"[{make_request_body()}]",
    f" \n{make_request_body()}\t",
    make_request_body() + " trailing",
    make_request_body() + make_request_body(),
    make_request_body() + "," + make_request_body(),
    make_request_body() + "]",
    make_request_body() + ',{"seal":"1"}]',
    make_request_body().replace('"', "'"),
    make_request_body().replace("58", "058"),
    make_request_body().replace("hr1", "HR1"),
    make_request_body().replace("hr1", "\\u0068r1"),
    "\N{BOM}" + make_request_body(),
    UNCLOSED_BODY + ",}",
    UNCLOSED_BODY + ', "hr2": 999}',
    UNCLOSED_BODY + ', "hr2": null, "hr2": 60}',
    UNCLOSED_BODY + ', "steps": null}',
    UNCLOSED_BODY + ', "steps": {"a": 1, "a": 2}}',
    make_request_body(without=["steps"])[:-1] + ', "steps": {"a": 1, "a": 2}}',
    UNCLOSED_BODY + ', "extra": {"a": 1, "a": 2}, "seal": [1]}',
    UNCLOSED_BODY + ', "hr1": 1e400}',
    UNCLOSED_BODY + ', "dow": 1e400}',
    UNCLOSED_BODY + ', "remark": "line\nbreak"}',
    make_request_body(without=["hr1"], nested={"hr1": 60}),
    make_request_body(without=["dow"], hr1=999),
    make_request_body(without=["steps", "kcal"]),
    make_request_body(hr1=30, hr2=130, steps=80_000, kcal=5000, dow=9),
    make_request_body(hr3=29.9, hr5=131, steps=-1),
    *(
        make_request_body(**{field: value})
        for field in ("hr7", "steps", "kcal", "dow")
        for value in (
            *(None, True, [60], {"a": 60}, math.nan, math.inf, -0.5, 60.5, 10**40),
            *(
                "60",
                " +60\t",
                "60.0",
                "6e1",
                "1e999",
                " NaN ",
                "-nan",
                "inf",
                "6_0",
                "60d",
                "",
            ),
        )
    ),
]


def validate_request_bodies(spark, *bodies: str | None):
    return check_requests(
        make_df(spark, [make_request(*pair) for pair in enumerate(bodies)], REQUESTS)
    )


def test_validation_matches_strict_json_parser(spark):
    results = (
        validate_request_bodies(spark, *EDGE_CASE_BODIES)
        .select("request_id", "status", "error_field")
        .collect()
    )
    assert {EDGE_CASE_BODIES[row[0]]: row[1:] for row in results} == {
        text: brute_force.verdict(text) for text in EDGE_CASE_BODIES
    }


def test_rejects_adversarial_bodies_without_failing_job(spark):
    # Synthetic inputs to stress the parser: deep nesting, very long numbers and invalid UTF-8.
    values = ["[" * depth + "]" * depth for depth in (996, 100_000)]
    values += ['{"a":' * 996 + "1" + "}" * 996, "9" * 100_000]
    bodies = [
        f'{UNCLOSED_BODY}, "{field}": {value}}}'
        for field in FIELDS[-4:]
        for value in values
    ]
    raw_bodies = [text.encode() for text in bodies] + [
        UNCLOSED_BODY.encode() + b', "dow": "\xff\xfe"}'
    ]
    requests = make_df_from_tuples(
        spark, enumerate(raw_bodies), "request_id INT, body BINARY"
    )
    results = check_requests(
        requests.selectExpr("request_id", "string(body) AS body")
    ).collect()
    # A very long number still parses, so it is out of range for any field with an upper bound.
    expected = (["invalid_input"] * 3 + ["out_of_range"]) * 3 + ["invalid_input"] * 5
    assert [row.status for row in sorted(results)] == expected


def test_size_and_depth_of_ignored_content_do_not_affect_validation(spark):
    ok = ("ok", None)
    invalid = ("invalid_input", None)
    cases = {
        f'"extra": {"[" * 50_000}{"]" * 50_000}': ok,
        f'"extra": {"9" * 1200}': ok,
        f'"{"k" * 60_000}": 1': ok,
        '"extra": {"' + '\\"' * 60_000 + '" : null}': ok,
        f'"{"k" * 60_000}\\x": 1': invalid,
        '"remark": "' + '\\"' * 60_000: invalid,
        f'"hr1": 60.{"0" * 1200}': ok,
        f'"hr1": 6{"0" * 1200}e-1199': ok,
        f'"hr1": -{"9" * 1200}': ("out_of_range", "hr1"),
        '"steps": {"a": 1, "a": 2}, "steps": 5': ok,
        '"hr1": "\\"Infinity\\""': invalid,
        '"hr1": "s60"': invalid,
        '"shr1": 999': ok,
        "null: 1": invalid,
    }
    results = sorted(
        validate_request_bodies(
            spark, *(f"{UNCLOSED_BODY}, {text}}}" for text in cases)
        ).collect()
    )
    assert [(row.status, row.error_field) for row in results] == list(cases.values())


def test_extreme_day_of_week_wraps_modulo_seven(spark):
    requests = validate_request_bodies(
        spark, make_request_body(dow=1e308), make_request_body(dow=-1e308)
    )
    for row, dow in zip(sorted(request_features(requests).collect()), (1e308, -1e308)):
        assert row.dow_sin == pytest.approx(math.sin(2 * math.pi * (int(dow) % 7) / 7))
    active_bundles = make_df(
        spark, [make_bundle(1, model=make_model(intercept=-math.log(3)))], BUNDLES
    )
    responses = (
        scoring.score_requests(requests, active_bundles).drop("request_id").collect()
    )
    assert responses == [(1, "ok", None, 0, "Špatná noc", 25.0, 50.0, 75.0)] * 2


def test_rejection_reports_first_validation_error(spark):
    no_range_details = None, None, None
    expected_errors = {
        None: ("not_an_object", None, None, *no_range_details),
        "[1]": ("not_an_object", None, None, *no_range_details),
        "{}": ("missing_key", "hr1", None, *no_range_details),
        make_request_body(without=["dow"], hr1=999): (
            "missing_key",
            "dow",
            None,
            *no_range_details,
        ),
        make_request_body(without=["dow"], kcal=None): (
            "bad_value",
            "kcal",
            None,
            *no_range_details,
        ),
        make_request_body(hr2=' é": null', hr3=True): (
            "bad_value",
            "hr2",
            ' é": null',
            *no_range_details,
        ),
        make_request_body(hr7=""): ("bad_value", "hr7", "", *no_range_details),
        make_request_body(steps=["x"]): ("bad_value", "steps", None, *no_range_details),
        make_request_body(dow="1.0"): ("bad_value", "dow", "1.0", *no_range_details),
        make_request_body(hr4=" 131 ", steps=-1): (
            "out_of_range",
            "hr4",
            None,
            131.0,
            30.0,
            130.0,
        ),
        make_request_body(hr1="nan"): ("out_of_range", "hr1", None, None, 30.0, 130.0),
        make_request_body(kcal=5000.5): (
            "out_of_range",
            "kcal",
            None,
            5000.5,
            0.0,
            5000.0,
        ),
    }
    requests = [
        make_request(*pair)
        for pair in enumerate([*expected_errors, make_request_body()])
    ] * 2
    rows = sorted(rejection_reasons(make_df(spark, requests, REQUESTS)).collect())
    assert [row[2:-1] for row in rows] == list(expected_errors.values())
    assert [row.status for row in rows] == [
        brute_force.verdict(text)[0] for text in expected_errors
    ]
    assert rows[8].message == 'dow must be a whole number, not "1.0".'
    assert rows[-1].message == "kcal must lie from 0 to 5000, but is 5000.5."
    assert all(
        row.message.endswith(".") and (row.field or "") in row.message for row in rows
    )


def test_request_features(spark):
    bodies = [
        make_request_body(
            hr1=60, hr2=60, hr3=60, hr4=50, hr5=50, hr6=50, hr7=50, dow=5
        ),
        make_request_body(without=["kcal"], steps="nan", dow=4.9),
        make_request_body(dow=9),
    ]
    first, second, third = (
        request_features(validate_request_bodies(spark, *bodies))
        .sort("request_id")
        .collect()
    )
    assert (first.rolling3_hr, first.rolling7_hr) == (60, pytest.approx(380 / 7))
    assert (first.is_weekend, first.steps_today, first.kcal_today) == (1, 8000, 400)
    assert (second.is_weekend, second.steps_today, second.kcal_today) == (0, None, 0)
    assert (third.is_weekend, third.dow_sin) == (
        1,
        pytest.approx(math.sin(4 * math.pi / 7)),
    )


def test_returns_one_response_per_request(spark, folder):
    bundles = [
        make_bundle(1, model=make_model(intercept=-2, steps_today=1)),
        make_bundle(2, subject_id=2),
        make_bundle(3, subject_id=2, model=None),
    ]
    requests = [
        make_request(1, make_request_body(steps="nan")),
        make_request(1, make_request_body(steps="nan")),
        make_request(2, make_request_body(steps=1.999)),
        make_request(3, make_request_body(hr1=999)),
        make_request(4, "{"),
        make_request(5, make_request_body(hr1=999), subject_id=2),
        make_request(6, make_request_body(), subject_id=None),
    ]
    write_tables(folder, prediction_requests=requests, model_bundles=bundles)
    paths = get_table_path(folder, "prediction_requests"), get_table_path(
        folder, "model_bundles"
    )
    null_prediction = [None] * 5
    assert_same_rows(
        score_requests(spark, *paths, folder),
        [
            (1, 1, "ok", None, 1, "Dobrá noc", 50.0, 50.0, 75.0),
            (2, 1, "ok", None, 0, "Špatná noc", 50.0, 50.0, 75.0),
            (3, 1, "out_of_range", "hr1", *null_prediction),
            (4, 1, "invalid_input", None, *null_prediction),
            (5, 2, "no_model", None, *null_prediction),
            (6, None, "no_model", None, *null_prediction),
        ],
    )
    no_model_responses = score_requests(
        spark, paths[0], f"{folder}/no_models_yet", folder
    )
    assert [row.status for row in no_model_responses.collect()] == ["no_model"] * 6


def test_model_info(spark):
    bundles = [
        make_bundle(1, threshold=0.3705, accuracy=0.6665),
        make_bundle(2, subject_id=2, model=None),
    ]
    requests = [make_request(1, "", subject_id=3), make_request(2, "", subject_id=None)]
    active_bundles = current_bundles(make_df(spark, bundles, BUNDLES))
    info = model_info(active_bundles, make_df(spark, requests, REQUESTS))
    no_model_info = (False, None, None, None, None)
    assert_same_rows(
        info,
        [(1, True, 0.371, 75.0, 66.7, None), (2, *no_model_info), (3, *no_model_info)],
    )


def test_request_joins_to_bundle_as_of_send_time(spark):
    rng = random.Random(5)

    def draw_subject_and_time(time_column: str) -> dict:
        subject_id = rng.randrange(4)
        delay = timedelta(minutes=20 * rng.randrange(40))
        return {"subject_id": subject_id, time_column: ARRIVAL_TIME + delay}

    bundles = [make_bundle(i, **draw_subject_and_time("saved_at")) for i in range(40)]
    requests = [
        make_request(i, make_request_body(), **draw_subject_and_time("sent_at"))
        for i in range(300)
    ]
    expected = []
    for request in requests:
        sender_id = request["subject_id"]
        versions = [
            (b["saved_at"], b["bundle_id"])
            for b in bundles
            if b["subject_id"] == sender_id
        ]
        as_of_version = max(
            (v for v in versions if v[0] <= request["sent_at"]), default=(None, None)
        )
        expected.append((request["request_id"], as_of_version[1], max(versions)[1]))
    impact = monitoring.model_change_impact(
        make_df(spark, requests * 2, REQUESTS), make_df(spark, bundles, BUNDLES)
    )
    assert_same_rows(
        impact.select("request_id", "then_bundle_id", "now_bundle_id"), expected
    )


def test_serving_skew_compares_request_with_recorded_values_for_same_night(spark):
    recorded = make_df(
        spark, [make_daily_row(n, steps_total=7000.0) for n in range(8)], DAILY
    )
    active_bundles = make_df(
        spark, [make_bundle(1, model=make_model(intercept=-59, prev1_hr=1))], BUNDLES
    )
    morning, noon = (datetime.fromtimestamp(at(8, hour), UTC) for hour in (11.99, 12))
    requests = [
        make_request(1, make_request_body(), sent_at=morning),
        make_request(
            2,
            make_request_body(without=["kcal"], hr1=60, steps="nan", dow=7),
            sent_at=morning,
        ),
        make_request(3, make_request_body(), sent_at=noon),
        make_request(4, make_request_body(hr1=999), sent_at=morning),
        make_request(5, make_request_body(), sent_at=morning, subject_id=2),
    ]
    low_prob, high_prob = (1 / (1 + math.exp(neg_logit)) for neg_logit in (1, -1))
    validated = check_requests(make_df(spark, requests * 2, REQUESTS))
    expected = [
        (1, 1, day(7), low_prob, True, 2.0, 1000.0, 0.0, False, high_prob, True),
        (2, 1, day(7), high_prob, True, 12 / 7, None, -400.0, True, high_prob, False),
        (3, 1, day(8), low_prob, False, *[None] * 6),
    ]
    assert_same_rows(
        monitoring.serving_skew(validated, active_bundles, recorded), expected
    )


def test_forecast_requires_seven_prior_nights(spark):
    rows = [
        row for n in range(9) for row in make_day_samples(n, bpm=50 + n, steps=None)
    ]
    rows += [
        row for n in range(7) for row in make_day_samples(n, bpm=50 + n, subject_id=2)
    ]
    even_odds_model = make_model(intercept=-57, prev1_hr=1, steps_today=1)
    bundles = make_df(spark, [make_bundle(1, model=even_odds_model)], BUNDLES)
    forecast = scoring.forecast_tonight(make_samples_df(spark, rows), bundles)
    assert_same_rows(forecast, [(1, day(8), 54.0, "ok", None, 1, 50.0)])
