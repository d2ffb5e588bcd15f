SELECT subject_id, date, bundle_id, split, good_night,
       1 / (1 + exp(-intercept - sum(coefficient * (value - mean) / scale))) AS probability,
       (probability >= threshold)::INT AS prediction
FROM feature_values(night_features) JOIN chronological_splits USING (subject_id, date)
JOIN publish_model_store USING (subject_id, feature)
GROUP BY subject_id, date, bundle_id, split, good_night, intercept, threshold
