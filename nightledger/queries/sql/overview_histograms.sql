WITH measured AS (
    UNPIVOT (
        SELECT subject_id, 40 AS bins, sleep_score, sleep_total_min / 60 AS sleep_hours,
               hr_night_avg, steps_total, active_kcal,
               if(data_era = 1, sleep_deep_min, NULL) AS sleep_deep_min,
               if(data_era = 1, sleep_rem_min, NULL) AS sleep_rem_min
        FROM daily_history
    ) ON COLUMNS(* EXCLUDE (subject_id, bins)) INTO NAME series VALUE value
)
SELECT subject_id, series AS measure, bin, lo, hi, n FROM histogram_bins(measured)
