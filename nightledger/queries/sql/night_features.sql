SELECT subject_id, date, good_night,
       hr[7] AS prev1_hr, hr[6] AS prev2_hr, hr[5] AS prev3_hr, hr[4] AS prev4_hr,
       hr[3] AS prev5_hr, hr[2] AS prev6_hr, hr[1] AS prev7_hr,
       list_avg(list_sort(hr)) AS rolling7_hr, list_avg(list_sort(hr[5:7])) AS rolling3_hr,
       sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
       (day_of_week >= 5)::INT AS is_weekend, steps_total AS steps_today, active_kcal AS kcal_today
FROM (
    SELECT *, list(hr_night_avg) OVER (
        PARTITION BY subject_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS hr
    FROM daily_history
)
JOIN good_night_labels USING (subject_id, date)
WHERE list_count(hr) = 7 AND steps_total IS NOT NULL AND active_kcal IS NOT NULL
