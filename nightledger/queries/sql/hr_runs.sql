-- Maximal runs of rows with the same night heart rate, or with none.
SELECT subject_id, min(date) AS start_date, max(date) AS end_date, hr_night_avg, count(*) AS n_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY date)
              - row_number() OVER (PARTITION BY subject_id, hr_night_avg ORDER BY date) AS island
    FROM daily_history
)
GROUP BY subject_id, hr_night_avg, island
