SELECT subject_id, date, hr_night_avg FROM pruned_days(daily_history)
