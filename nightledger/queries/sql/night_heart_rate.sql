SELECT *, if(frozen, NULL, raw_avg) AS hr_night_avg
FROM (
    SELECT *, count(raw_avg) OVER run = 5
              AND max(raw_avg) OVER run - min(raw_avg) OVER run < 1e-11 AS frozen
    FROM (
        SELECT subject_id, date, count(*) FILTER (is_night) AS n_night,
               if(n_night >= 3, favg(value_num) FILTER (is_night), NULL) AS raw_avg
        FROM localize_samples
        WHERE record_type = 'HKQuantityTypeIdentifierHeartRate' AND value_num <= 220
        GROUP BY 1, 2
    )
    WINDOW run AS (PARTITION BY subject_id ORDER BY date ROWS 4 PRECEDING)
)
