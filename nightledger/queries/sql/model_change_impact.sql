WITH choice AS (
    SELECT request_id,
           arg_max(bundle_id, (saved_at, bundle_id)) FILTER (saved_at <= sent_at) AS then_bundle_id,
           arg_max(bundle_id, (saved_at, bundle_id)) AS now_bundle_id
    FROM checked_requests LEFT JOIN model_bundles USING (subject_id)
    WHERE status = 'ok' AND subject_id IS NOT NULL GROUP BY request_id
),
replay AS (
    SELECT request_id, bundle_id,
           1 / (1 + exp(-intercept - sum(coefficient * (coalesce(value, median) - mean) / scale)))
               AS p,
           (p >= threshold)::INT AS prediction
    FROM (SELECT DISTINCT request_id, unnest([then_bundle_id, now_bundle_id]) AS bundle_id
          FROM choice)
    JOIN feature_values(checked_requests) USING (request_id)
    JOIN bundle_parameters USING (bundle_id, feature)
    GROUP BY request_id, bundle_id, intercept, threshold
)
SELECT c.request_id, then_bundle_id, t.p AS then_probability, t.prediction AS then_prediction,
       now_bundle_id, n.p AS now_probability, n.prediction AS now_prediction,
       t.prediction != n.prediction AS flipped
FROM choice c
LEFT JOIN replay t ON t.request_id = c.request_id AND t.bundle_id = then_bundle_id
LEFT JOIN replay n ON n.request_id = c.request_id AND n.bundle_id = now_bundle_id
