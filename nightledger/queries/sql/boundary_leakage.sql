WITH test AS (SELECT subject_id, date FROM chronological_splits WHERE split = 'test'),
past AS (
    SELECT subject_id, median(sleep_score) AS past_boundary
    FROM daily_history h
    WHERE date < (SELECT min(t.date) FROM test t WHERE t.subject_id = h.subject_id)
    GROUP BY subject_id
)
SELECT subject_id, boundary, past_boundary, count(*) AS n_test,
       count(*) FILTER (good_night != (sleep_score > past_boundary)::INT) AS n_flipped
FROM test JOIN good_night_labels USING (subject_id, date)
JOIN daily_history USING (subject_id, date) LEFT JOIN past USING (subject_id)
GROUP BY ALL
