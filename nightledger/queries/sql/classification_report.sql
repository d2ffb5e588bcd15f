WITH class AS (
    SELECT subject_id, if(label = 1, 'good', 'bad') AS line,
           coalesce(avg((good_night = label)::INT) FILTER (prediction = label), 0) AS p,
           coalesce(avg((prediction = label)::INT) FILTER (good_night = label), 0) AS r,
           if(p + r > 0, 2 * p * r / (p + r), 0) AS f,
           count(*) FILTER (good_night = label) AS n
    FROM (SELECT *, unnest([0, 1]) AS label FROM backtest_predictions)
    WHERE split = 'test' GROUP BY subject_id, label
)
SELECT subject_id, line, p AS "precision", r AS recall, f AS f1, n AS support FROM class
UNION ALL
SELECT subject_id, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM class GROUP BY subject_id
UNION ALL
SELECT subject_id, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
       sum(n)::BIGINT
FROM class GROUP BY subject_id
