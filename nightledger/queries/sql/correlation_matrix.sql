WITH cell AS (
    SELECT subject_id, date, name, value
    FROM (SELECT subject_id, date,
                 COLUMNS(* EXCLUDE (subject_id, date, day_of_week, month))::DOUBLE
          FROM daily_history)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (subject_id, date))))
)
SELECT subject_id, a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
       CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
             AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
            THEN corr(a.value, b.value) END AS r
FROM cell a JOIN cell b USING (subject_id, date)
GROUP BY subject_id, a.name, b.name
