-- The error of forecasting each test night by the scored night before it.
SELECT t.*, t.sleep_score - p.sleep_score AS error
FROM score_timeline t
JOIN score_timeline p ON p.subject_id = t.subject_id AND p.night_no = t.night_no - 1
WHERE t.split = 'test'
