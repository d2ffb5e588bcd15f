SELECT subject_id, date, row_no,
       CASE WHEN n < 77 THEN 'insufficient'
            WHEN row_no > n_train THEN 'test'
            WHEN row_no > n_train - greatest(60, n_train // 5) THEN 'validation'
            ELSE 'sub' END AS split
FROM (
    SELECT *, (row_number() OVER (PARTITION BY subject_id ORDER BY date))::INT AS row_no,
           count(*) OVER (PARTITION BY subject_id) AS n, 4 * n // 5 AS n_train
    FROM night_features
)
