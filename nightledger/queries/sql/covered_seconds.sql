-- Each night is cut at every start and end; a slice counts for the stages that lie over it.
WITH cut AS (
    SELECT DISTINCT subject_id, sleep_date, unnest([ts_start, ts_end]) AS lo
    FROM sleep_segments WHERE ts_end > ts_start
),
slice AS (
    SELECT c.subject_id, c.sleep_date, c.lo, c.hi - c.lo AS seconds, list(s.stage) AS stages
    FROM (SELECT *, lead(lo) OVER (PARTITION BY subject_id, sleep_date ORDER BY lo) AS hi
          FROM cut) c
    JOIN sleep_segments s
      ON s.subject_id = c.subject_id AND s.sleep_date = c.sleep_date
     AND s.ts_start <= c.lo AND s.ts_end >= c.hi
    GROUP BY ALL
),
night AS (
    SELECT subject_id, sleep_date,
           bool_or(stage IN ('deep', 'rem', 'core') AND ts_end IS NOT NULL) AS has_staged,
           bool_or(stage = 'core' AND ts_end IS NOT NULL) AS has_core,
           (count(*) FILTER (stage = 'awake'))::INT AS sleep_awakenings
    FROM sleep_segments GROUP BY ALL
)
SELECT subject_id, sleep_date AS date, sleep_awakenings,
       coalesce(sum(seconds) FILTER (
           list_has_any(stages, if(has_staged, ['deep', 'rem', 'core'], ['legacy']))), 0) AS total,
       coalesce(sum(seconds) FILTER (
           list_contains(stages, if(has_core, 'core', 'legacy'))), 0) AS core,
       coalesce(sum(seconds) FILTER (list_contains(stages, 'deep')), 0) AS deep,
       coalesce(sum(seconds) FILTER (list_contains(stages, 'rem')), 0) AS rem,
       coalesce(sum(seconds) FILTER (list_contains(stages, 'awake')), 0) AS awake,
       coalesce(sum(seconds) FILTER (list_contains(stages, 'inbed')), 0) AS inbed
FROM night LEFT JOIN slice USING (subject_id, sleep_date)
GROUP BY subject_id, sleep_date, sleep_awakenings
