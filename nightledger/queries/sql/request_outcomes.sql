WITH served AS (
    SELECT s.subject_id, (timezone('Europe/Prague', sent_at) - INTERVAL 12 HOUR)::DATE AS date,
           count(*) OVER night AS n_requests, request_id, prediction
    FROM score_requests s JOIN checked_requests USING (request_id)
    WHERE s.status = 'ok'
    WINDOW night AS (PARTITION BY s.subject_id, date)
    QUALIFY row_number() OVER (night ORDER BY sent_at DESC, request_id DESC) = 1
),
scored AS (
    SELECT subject_id, date, good_night
    FROM good_night_labels JOIN daily_history USING (subject_id, date)
    WHERE sleep_score IS NOT NULL
)
SELECT *, prediction = good_night AS correct FROM served LEFT JOIN scored USING (subject_id, date)
