SELECT subject_id, bundle_id IS NOT NULL AS loaded,
       floor((threshold + 1e-9) * 1000 + 0.5) / 1000 AS threshold, boundary,
       if(loaded, floor((coalesce(accuracy, 0) * 100 + 1e-9) * 10 + 0.5) / 10, NULL) AS accuracy,
       n_train
FROM (SELECT subject_id FROM model_bundles UNION SELECT subject_id FROM prediction_requests)
LEFT JOIN loaded_bundles USING (subject_id)
WHERE subject_id IS NOT NULL
