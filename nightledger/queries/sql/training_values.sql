SELECT subject_id, date, good_night, feature_no, feature, value
FROM feature_values(night_features) JOIN chronological_splits USING (subject_id, date)
WHERE split IN ('sub', 'validation')
