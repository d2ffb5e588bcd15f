SELECT request_id, feature, coalesce(value, median) AS feature_value, value IS NULL AS imputed,
       coefficient * (feature_value - mean) / scale AS contribution
FROM feature_values(checked_requests) JOIN publish_model_store USING (subject_id, feature)
WHERE status = 'ok'
