-- The daily table of the assembled nights in $days.
WITH kept AS (
    SELECT * REPLACE (
        coalesce(steps_total, median(steps_total) OVER (PARTITION BY subject_id)) AS steps_total)
    FROM $days WHERE status = 'kept'
),
filled AS (
    SELECT * REPLACE (
        coalesce(hr_night_avg, median(hr_night_avg) OVER (PARTITION BY subject_id)) AS hr_night_avg)
    FROM pruned_days(kept)
)
SELECT subject_id, date, formula_score AS sleep_score, sleep_total_min, hr_night_avg, steps_total,
       active_kcal, sleep_deep_min, sleep_rem_min, sleep_awakenings, data_era, day_of_week, month
FROM scored_days(filled)
