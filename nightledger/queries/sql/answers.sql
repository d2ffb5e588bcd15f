-- The answer to each request of $checked.
WITH served AS (
    SELECT request_id, threshold, boundary,
           1 / (1 + exp(-intercept - sum(coefficient * (coalesce(value, median) - mean) / scale)))
               AS p
    FROM feature_values($checked) JOIN publish_model_store USING (subject_id, feature)
    WHERE status = 'ok' GROUP BY request_id, threshold, boundary, intercept
)
SELECT request_id, subject_id, if(b.bundle_id IS NULL, 'no_model', c.status) AS status,
       if(b.bundle_id IS NULL, NULL, c.error_field) AS error_field,
       (p >= s.threshold)::INT AS prediction,
       CASE prediction WHEN 1 THEN 'Dobrá noc' WHEN 0 THEN 'Špatná noc' END AS label,
       floor((p * 100 + 1e-9) * 10 + 0.5) / 10 AS probability,
       floor((s.threshold * 100 + 1e-9) * 10 + 0.5) / 10 AS threshold, s.boundary
FROM $checked c LEFT JOIN loaded_bundles b USING (subject_id) LEFT JOIN served s USING (request_id)
