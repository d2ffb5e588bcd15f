-- The verdict on each request of $fields, and its features.
SELECT request_id, subject_id, sent_at,
       CASE WHEN count(number) = 10 THEN arg_min(field, field_no) FILTER (CASE
            WHEN field LIKE 'hr_' THEN number NOT BETWEEN 30 AND 130
            WHEN field = 'steps' THEN number NOT BETWEEN 0 AND 80000 AND NOT isnan(number)
            WHEN field = 'kcal' THEN number NOT BETWEEN 0 AND 5000 AND NOT isnan(number) END)
       END AS error_field,
       CASE WHEN count(number) < 10 THEN 'invalid_input'
            WHEN error_field IS NULL THEN 'ok' ELSE 'out_of_range' END AS status,
       list(if(isnan(number), NULL, number) ORDER BY field_no) AS v,
       v[1] AS prev1_hr, v[2] AS prev2_hr, v[3] AS prev3_hr, v[4] AS prev4_hr, v[5] AS prev5_hr,
       v[6] AS prev6_hr, v[7] AS prev7_hr,
       list_avg(v[1:7]) AS rolling7_hr, list_avg(v[1:3]) AS rolling3_hr,
       sin(2 * pi() * v[10] / 7) AS dow_sin, cos(2 * pi() * v[10] / 7) AS dow_cos,
       (v[10] >= 5)::INT AS is_weekend, v[8] AS steps_today, v[9] AS kcal_today
FROM $fields GROUP BY request_id, subject_id, sent_at
