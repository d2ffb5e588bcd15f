-- One row per request and field, with its number (null if it has none).
WITH request AS (
    SELECT DISTINCT request_id, subject_id, sent_at, if(json_valid(body), body, '{}') AS json
    FROM prediction_requests
),
member AS (
    SELECT *, json_type(json, '$.' || field) AS type,
           trim(json_extract_string(json, '$.' || field), E' \t\r\n') AS text
    FROM (SELECT *, unnest(range(1, 11)) AS field_no,
                 unnest(['hr1', 'hr2', 'hr3', 'hr4', 'hr5', 'hr6', 'hr7', 'steps', 'kcal', 'dow'])
                     AS field
          FROM request)
)
SELECT request_id, subject_id, sent_at, field_no, field,
       CASE WHEN type IS NULL AND field IN ('steps', 'kcal') THEN 0
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN if(field = 'dow', trunc(text::DOUBLE), text::DOUBLE)
            WHEN type = 'VARCHAR' AND regexp_full_match(text, if(
                    field = 'dow', '[+-]?\d+', '(?i)nan|[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?'))
                THEN text::DOUBLE
       END AS number
FROM member
