-- A merged interval opens at a start that no earlier segment reaches.
WITH segment AS (SELECT * FROM sleep_segments WHERE ts_end > ts_start),
opening AS (
    SELECT DISTINCT subject_id, sleep_date, stage, ts_start
    FROM segment s
    WHERE NOT EXISTS (
        SELECT 1 FROM segment e
        WHERE e.subject_id = s.subject_id AND e.sleep_date = s.sleep_date AND e.stage = s.stage
          AND e.ts_start < s.ts_start AND e.ts_end >= s.ts_start)
)
SELECT s.subject_id, s.sleep_date, s.stage, o.ts_start, max(s.ts_end) AS ts_end,
       (max(s.ts_end) - o.ts_start) / 60 AS minutes, count(*) AS n_segments
FROM segment s
ASOF JOIN opening o
  ON s.subject_id = o.subject_id AND s.sleep_date = o.sleep_date AND s.stage = o.stage
 AND s.ts_start >= o.ts_start
GROUP BY s.subject_id, s.sleep_date, s.stage, o.ts_start
