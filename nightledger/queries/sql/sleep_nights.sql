SELECT subject_id, date, total / 60 AS sleep_total_min, deep / 60 AS sleep_deep_min,
       rem / 60 AS sleep_rem_min, sleep_awakenings
FROM covered_seconds
