SELECT subject_id, start_date, end_date, n_rows FROM hr_runs WHERE hr_night_avg IS NULL
