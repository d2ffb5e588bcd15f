SELECT * EXCLUDE (subject_id, sent_at, error_field, status, v)
FROM checked_requests WHERE status = 'ok'
