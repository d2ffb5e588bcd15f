SELECT subject_id, median(steps_total) AS median_steps, median(hr_night_avg) AS median_hr,
       median(sleep_score) AS boundary
FROM daily_history GROUP BY subject_id
