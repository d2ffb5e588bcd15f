SELECT subject_id, date,
       CASE WHEN sleep_total_min < 180 THEN 'short_sleep'
            WHEN sleep_total_min > 840 THEN 'long_sleep'
            WHEN active_kcal IS NULL OR active_kcal <= 0 THEN 'no_energy'
            ELSE 'kept' END AS status,
       sleep_total_min, hr_night_avg, steps_total, active_kcal, sleep_deep_min, sleep_rem_min,
       if(date >= DATE '2022-12-01', sleep_awakenings, 0) AS sleep_awakenings,
       (date >= DATE '2022-12-01')::INT AS data_era,
       (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month
FROM sleep_nights
LEFT JOIN night_heart_rate USING (subject_id, date)
LEFT JOIN daily_steps USING (subject_id, date)
LEFT JOIN daily_energy USING (subject_id, date)
