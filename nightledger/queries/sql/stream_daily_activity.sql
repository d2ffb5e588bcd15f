SELECT subject_id, date, watch_source, steps_total, active_kcal
FROM daily_steps FULL JOIN daily_energy USING (subject_id, date)
