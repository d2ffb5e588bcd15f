SELECT subject_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (sleep_score IS NULL OR hr_night_avg IS NULL OR steps_total IS NULL)
           AS n_incomplete,
       avg(sleep_score) AS mean_score, avg(hr_night_avg) AS mean_hr
FROM daily_history GROUP BY subject_id
