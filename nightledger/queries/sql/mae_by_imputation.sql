SELECT subject_id,
       coalesce(floor((hr_night_avg + 1e-9) * 100 + 0.5) = floor((median_hr + 1e-9) * 100 + 0.5),
                true) AS looks_imputed,
       count(*) AS n, avg(abs(error)) AS mae
FROM forecast_errors JOIN daily_history USING (subject_id, date)
JOIN subject_medians USING (subject_id)
GROUP BY ALL
