WITH era AS (
    SELECT subject_id, data_era, count(*) AS n_nights, avg(sleep_score) AS mean_score,
           median(sleep_score) AS median_score, avg(hr_night_avg) AS mean_hr,
           avg(good_night) AS good_share
    FROM daily_history JOIN good_night_labels USING (subject_id, date) GROUP BY ALL
)
SELECT e.*, e.mean_score - earlier.mean_score AS score_shift
FROM era e
LEFT JOIN era earlier ON earlier.subject_id = e.subject_id AND earlier.data_era = e.data_era - 1
