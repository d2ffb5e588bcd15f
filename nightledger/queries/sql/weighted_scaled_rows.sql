SELECT subject_id, date, good_night,
       n_train / (2 * count(*) OVER (PARTITION BY subject_id, good_night)) AS weight,
       list((value - mean) / scale ORDER BY feature_no) AS scaled
FROM training_values JOIN feature_scaling_stats USING (subject_id, feature)
GROUP BY subject_id, date, good_night, n_train
