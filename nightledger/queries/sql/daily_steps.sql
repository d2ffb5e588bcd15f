SELECT subject_id, date, watch_source, fsum(value_num) AS steps_total, count(*) AS n_samples
FROM step_samples
LEFT JOIN (
    SELECT subject_id, date, arg_min(source, sample_id) AS watch_source
    FROM step_samples WHERE is_watch GROUP BY ALL
) USING (subject_id, date)
WHERE watch_source IS NULL OR source = watch_source
GROUP BY ALL
