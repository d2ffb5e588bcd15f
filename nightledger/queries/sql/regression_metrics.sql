SELECT subject_id, (min(night_no) - 1)::BIGINT AS n_train, count(*) AS n_test,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       CASE WHEN count(DISTINCT sleep_score) > 1
            THEN 1 - avg(error * error) / var_pop(sleep_score) END AS r2
FROM forecast_errors GROUP BY subject_id
