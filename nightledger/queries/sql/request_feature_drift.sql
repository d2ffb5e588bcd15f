SELECT subject_id, feature, count(value) AS n, avg(value) AS request_mean,
       (request_mean - mean) / scale AS shift
FROM feature_values(checked_requests) JOIN publish_model_store USING (subject_id, feature)
WHERE status = 'ok' GROUP BY subject_id, feature, mean, scale
