WITH length AS (
    SELECT subject_id, sleep_date, stage, sum(minutes) AS minutes
    FROM merged_sleep_intervals GROUP BY ALL
),
reading AS (
    SELECT i.subject_id, i.sleep_date, i.stage, r.value_num AS bpm, r.is_night
    FROM merged_sleep_intervals i
    JOIN typed_samples r
      ON r.subject_id = i.subject_id AND r.ts_start >= i.ts_start AND r.ts_start < i.ts_end
    WHERE r.record_type = 'HKQuantityTypeIdentifierHeartRate' AND r.value_num <= 220
)
SELECT subject_id, sleep_date, stage, minutes, count(bpm) AS n_readings,
       count(*) FILTER (NOT is_night) AS n_daytime,
       avg(bpm) AS hr_avg, min(bpm) AS hr_min, max(bpm) AS hr_max
FROM length LEFT JOIN reading USING (subject_id, sleep_date, stage)
GROUP BY ALL
