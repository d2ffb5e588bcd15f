WITH fit AS (
    SELECT feature, subject_id, count(*) AS n_rows,
           CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT good_night) > 1
                THEN corr(value, good_night) END AS r
    FROM feature_values(night_features)
    GROUP BY GROUPING SETS ((feature), (feature, subject_id))
)
SELECT feature, max(n_rows) AS n, max(r) FILTER (subject_id IS NULL) AS r_pooled,
       count(r) FILTER (subject_id IS NOT NULL) AS n_subjects,
       avg(r) FILTER (subject_id IS NOT NULL) AS r_subject_mean
FROM fit GROUP BY feature
