SELECT subject_id, sleep_date AS date,
       CASE WHEN deep + rem > 0 THEN deep + rem + core WHEN legacy != 0 THEN legacy ELSE core END
           AS sleep_total_min,
       deep AS sleep_deep_min, rem AS sleep_rem_min, sleep_awakenings
FROM (
    SELECT subject_id, sleep_date,
           coalesce(fsum(duration_min) FILTER (stage = 'deep'), 0) AS deep,
           coalesce(fsum(duration_min) FILTER (stage = 'rem'), 0) AS rem,
           coalesce(fsum(duration_min) FILTER (stage = 'core'), 0) AS core,
           coalesce(fsum(duration_min) FILTER (stage = 'legacy'), 0) AS legacy,
           (count(*) FILTER (stage = 'awake'))::INT AS sleep_awakenings
    FROM sleep_segments GROUP BY ALL
)
