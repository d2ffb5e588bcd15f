SELECT subject_id, date, duration_points, hr_points, deep_points, rem_points, wake_points,
       formula_score
FROM scored_days(daily_history)
