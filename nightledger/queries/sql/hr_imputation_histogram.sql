WITH filled AS (
    SELECT subject_id, 'hr' AS series, 40 AS bins, hr_night_avg AS value FROM impute_daily_medians
),
suspect AS (
    SELECT subject_id, coalesce(
        nullif(count(*) FILTER (hr_imputed), 0),
        (SELECT sum(n_rows) FROM constant_hr_runs r WHERE r.subject_id = i.subject_id),
        0)::BIGINT AS m
    FROM impute_daily_medians i GROUP BY subject_id
),
marked AS (
    SELECT *, min(bin) FILTER (median_hr BETWEEN lo - 1e-9 * (hi - lo) AND hi + 1e-9 * (hi - lo))
              OVER (PARTITION BY subject_id) AS median_bin,
           if(bin = median_bin, least(m, n), 0) AS n_imputed
    FROM histogram_bins(filled) JOIN subject_medians USING (subject_id)
    JOIN suspect USING (subject_id)
)
SELECT subject_id, bin, lo, hi, n - n_imputed AS n_real, n_imputed FROM marked
