SELECT subject_id, date, boundary, coalesce(sleep_score > boundary, false)::INT AS good_night
FROM daily_history JOIN subject_medians USING (subject_id)
