-- Every candidate cutoff is tried against every night. A null cutoff stands for never.
WITH night AS (
    SELECT subject_id, date, sleep_deep_min + sleep_rem_min > 0 AS staged,
           date >= DATE '2022-12-01' AS after_default
    FROM sleep_nights WHERE sleep_total_min > 0
),
candidate AS (SELECT subject_id, date AS cutoff FROM night UNION SELECT subject_id, NULL FROM night)
SELECT subject_id, count(*) AS n_nights, count(*) FILTER (staged) AS n_staged,
       cutoff AS stages_from,
       count(*) FILTER (staged != coalesce(date >= cutoff, false)) AS n_misplaced,
       count(*) FILTER (staged != after_default) AS n_misplaced_default,
       count(*) FILTER (after_default != coalesce(date >= cutoff, false)) AS n_era_changed
FROM night JOIN candidate USING (subject_id)
GROUP BY subject_id, cutoff
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY n_misplaced, cutoff NULLS LAST) = 1
