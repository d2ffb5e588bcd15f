WITH today AS (
    SELECT DISTINCT ON (subject_id) subject_id, date, active_kcal, coalesce(steps_total, 0) AS steps
    FROM daily_energy LEFT JOIN daily_steps USING (subject_id, date) ORDER BY date DESC
),
form AS (
    SELECT t.subject_id, t.date, list(d.hr_night_avg ORDER BY d.date DESC)[1:7] AS hr,
           hr || [t.steps, t.active_kcal, isodow(t.date) - 1] AS numbers
    FROM today t JOIN build_daily_table d ON d.subject_id = t.subject_id AND d.date < t.date
    GROUP BY t.subject_id, t.date, t.steps, t.active_kcal
),
form_fields AS (
    SELECT subject_id AS request_id, subject_id, NULL AS sent_at, unnest(range(1, 11)) AS field_no,
           unnest(['hr1', 'hr2', 'hr3', 'hr4', 'hr5', 'hr6', 'hr7', 'steps', 'kcal', 'dow']) AS field,
           unnest(numbers) AS number
    FROM form WHERE list_count(hr) = 7
),
checked_forms AS (SELECT * FROM field_verdicts(form_fields))
SELECT subject_id, date, list_avg(hr) AS rolling7_hr, status, error_field, prediction, probability
FROM form JOIN answers(checked_forms) USING (subject_id)
