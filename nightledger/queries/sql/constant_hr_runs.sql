SELECT * FROM hr_runs WHERE hr_night_avg IS NOT NULL AND n_rows >= 5
