-- The rows of $days with their score and its components.
SELECT *,
       abs(sleep_total_min / 60 - 7.5) AS hours_off,
       greatest(0, hr_night_avg - 55) AS beats_over,
       greatest(0, if(data_era = 0, 55 - 15 * hours_off, 35 - 10 * hours_off)) AS duration_points,
       CASE WHEN hr_night_avg IS NOT NULL
            THEN greatest(0, if(data_era = 0, 45 - 1.5 * beats_over, 20 - 0.7 * beats_over))
       END AS hr_points,
       data_era = 1 AND sleep_total_min > 0 AS has_stages,
       if(has_stages, least(20, 100 * sleep_deep_min / sleep_total_min), 0) AS deep_points,
       if(has_stages, least(15, 75 * sleep_rem_min / sleep_total_min), 0) AS rem_points,
       if(data_era = 1, greatest(0, 10 - 1.2 * sleep_awakenings), 0)::DOUBLE AS wake_points,
       duration_points + hr_points + deep_points + rem_points + wake_points AS points,
       CASE WHEN points IS NOT NULL
            THEN floor((least(100, greatest(0, points)) + 1e-9) * 100 + 0.5) / 100
       END AS formula_score
FROM $days
