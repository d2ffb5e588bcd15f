"""Sign tests and false discovery rates checked against exact calculations."""

import math
import random

import pytest

from nightledger.operators.significance import (
    model_skill,
    with_q_values,
    with_sign_test,
)
from tests.builders import make_df_from_tuples
from tests.compare import assert_same_rows


def test_p_values_equal_exact_binomial_tails(spark):
    win_loss_counts = [(wins, losses) for wins in range(12) for losses in range(12)]
    win_loss_counts += [
        (300, 280),
        (280, 300),
        (1000, 0),
        (0, 2000),
        (1540, 1460),
        (2000, 3),
    ]
    results = with_sign_test(
        make_df_from_tuples(spark, win_loss_counts, "n_wins BIGINT, n_losses BIGINT")
    )
    for wins, losses, p_value in results.collect():
        n = wins + losses
        exact = sum(math.comb(n, k) for k in range(wins, n + 1)) / 2**n
        assert p_value == pytest.approx(exact, rel=1e-12, abs=1e-305) and (
            wins or p_value == 1
        )


def test_q_values_match_benjamini_hochberg(spark):
    rng = random.Random(8)
    p_values = [rng.random() ** 4 for _ in range(400)] + [0.0, 5e-324, 0.5, 1.0] * 70
    scaled = {
        p: len(p_values) * p / sum(other <= p for other in p_values) for p in p_values
    }
    expected = [
        (p, min(q for other, q in scaled.items() if other >= p)) for p in p_values
    ]
    adjusted = with_q_values(
        make_df_from_tuples(spark, zip(p_values), "p_value DOUBLE")
    ).collect()
    assert_same_rows(sorted(adjusted), sorted(expected), 1e-15)
    assert all(p <= q <= 1 for p, q in adjusted)


def test_model_skill_requires_beating_majority_class_baseline(spark):
    nights = [(1, 1, 1)] * 8 + [(1, 0, 0)] * 8
    nights += [(2, 0, 0)] * 9 + [(2, 1, 1), (2, 0, 1), (2, 0, 1), (3, 1, 1)]
    predictions = make_df_from_tuples(
        spark, nights, "subject_id BIGINT, good_night INT, prediction INT"
    )
    expected = [
        (1, 16, 8, 0, 1 / 256, 3 / 256, True),
        (2, 12, 1, 2, 7 / 8, 1.0, False),
        (3, 1, 0, 0, 1.0, 1.0, False),
    ]
    assert_same_rows(model_skill(predictions), expected)
