SELECT subject_id, date, coalesce(h.steps_total, median_steps) AS steps_total,
       h.steps_total IS NULL AND median_steps IS NOT NULL AS steps_imputed,
       coalesce(h.hr_night_avg, median_hr) AS hr_night_avg,
       h.hr_night_avg IS NULL AND median_hr IS NOT NULL AS hr_imputed
FROM daily_history h JOIN subject_medians USING (subject_id)
