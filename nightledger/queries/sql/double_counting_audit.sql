WITH part AS (
    SELECT subject_id, fsum(value_num) AS all_steps,
           count(DISTINCT source) FILTER (is_watch) AS n_watches
    FROM step_samples GROUP BY subject_id, date
    UNION ALL BY NAME
    SELECT subject_id, steps_total FROM daily_steps
    UNION ALL BY NAME
    SELECT subject_id, m.sleep_total_min AS merged, s.sleep_total_min AS summed
    FROM sleep_nights m JOIN sleep_nights_by_duration s USING (subject_id, date)
)
SELECT subject_id, count(steps_total) AS n_step_days,
       count(*) FILTER (n_watches >= 2) AS n_multi_watch_days,
       coalesce(fsum(all_steps), 0) AS steps_all, coalesce(fsum(steps_total), 0) AS steps_counted,
       count(merged) AS n_nights,
       count(*) FILTER (abs(merged - summed) > 0.001) AS n_nights_differing,
       coalesce(fsum(summed), 0) AS summed_min, coalesce(fsum(merged), 0) AS merged_min
FROM part GROUP BY subject_id
