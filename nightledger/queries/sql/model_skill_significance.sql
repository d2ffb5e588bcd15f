WITH guessed AS (
    SELECT *, (avg(good_night) OVER (PARTITION BY subject_id) >= 0.5)::INT AS guess
    FROM backtest_predictions WHERE split = 'test'
),
duels AS (
    SELECT subject_id, count(*) AS n_test,
           count(*) FILTER (prediction = good_night AND guess != good_night) AS n_wins,
           count(*) FILTER (prediction != good_night AND guess = good_night) AS n_losses
    FROM guessed GROUP BY subject_id
),
tossed AS (
    SELECT *, n_wins + n_losses AS n, unnest(range(n_wins, n_wins + n_losses + 1)) AS k FROM duels
),
tested AS (
    SELECT subject_id, n_test, n_wins, n_losses,
           fsum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2))) AS p_value
    FROM tossed GROUP BY ALL
),
ranked AS (
    SELECT *, count(*) OVER () * p_value / count(*) OVER (ORDER BY p_value) AS scaled FROM tested
)
SELECT * EXCLUDE (scaled), min(scaled) OVER (ORDER BY p_value DESC) AS q_value,
       q_value <= 0.05 + 1e-9 AS significant
FROM ranked
