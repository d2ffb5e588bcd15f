WITH served AS (
    SELECT request_id, subject_id, threshold, v[10] AS dow,
           (timezone('Europe/Prague', sent_at) - INTERVAL 12 HOUR)::DATE AS date,
           1 / (1 + exp(-intercept - sum(coefficient * (coalesce(value, median) - mean) / scale)))
               AS p
    FROM feature_values(checked_requests) JOIN publish_model_store USING (subject_id, feature)
    WHERE status = 'ok' GROUP BY request_id, subject_id, threshold, v, sent_at, intercept
),
apart AS (
    SELECT request_id,
           avg(abs(typed.value - recorded.value)) FILTER (feature LIKE 'prev%') AS hr_mae,
           max(typed.value - recorded.value) FILTER (feature = 'steps_today') AS steps_diff,
           max(typed.value - recorded.value) FILTER (feature = 'kcal_today') AS kcal_diff,
           max(dow != isodow(date) - 1) AS dow_differs
    FROM served JOIN feature_values(request_features) typed USING (request_id)
    JOIN feature_values(night_features) recorded USING (subject_id, date, feature)
    GROUP BY request_id
)
SELECT request_id, subject_id, date, p AS served_probability, hr_mae IS NOT NULL AS matched,
       hr_mae, steps_diff, kcal_diff, dow_differs, probability AS recorded_probability,
       prediction != (p >= threshold)::INT AS flipped
FROM served LEFT JOIN apart USING (request_id)
LEFT JOIN backtest_predictions USING (subject_id, date)
