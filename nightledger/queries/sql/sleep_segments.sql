SELECT sample_id, subject_id,
       CASE WHEN hour < 12 THEN date - 1 ELSE date END AS sleep_date,
       CASE WHEN contains(label, 'deep') OR label = '3' THEN 'deep'
            WHEN contains(label, 'rem') OR label = '4' THEN 'rem'
            WHEN contains(label, 'core') OR contains(label, 'unspecified') OR label IN ('1', '2')
                THEN 'core'
            WHEN ends_with(label, 'asleep') THEN 'legacy'
            WHEN contains(label, 'inbed') OR label = '0' THEN 'inbed'
            WHEN contains(label, 'awake') THEN 'awake'
            ELSE 'unknown' END AS stage,
       ts_start, ts_end,
       CASE WHEN isfinite(duration_sec) THEN duration_sec / 60 END AS duration_min
FROM (SELECT *, lower(bare_value) AS label FROM typed_samples)
WHERE record_type = 'HKCategoryTypeIdentifierSleepAnalysis' AND ts_start IS NOT NULL
