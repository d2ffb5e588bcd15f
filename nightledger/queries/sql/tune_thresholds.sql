SELECT DISTINCT ON (subject_id)
       subject_id, n_validation, if(accuracy > 0, k / 100, 0.5) AS threshold, accuracy,
       stored_accuracy
FROM (
    SELECT subject_id, k, count(*) AS n_validation,
           avg(((probability >= k / 100)::INT = good_night)::INT) AS accuracy,
           avg((prediction = good_night)::INT) AS stored_accuracy
    FROM (SELECT *, unnest(range(35, 67)) AS k FROM backtest_predictions)
    WHERE split = 'validation' GROUP BY subject_id, k
)
ORDER BY accuracy DESC, k
