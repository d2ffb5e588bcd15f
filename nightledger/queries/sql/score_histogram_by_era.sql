WITH score AS (
    SELECT subject_id, data_era AS series, 30 AS bins, sleep_score AS value FROM daily_history
)
SELECT subject_id, series AS data_era, bin, lo, hi, n FROM histogram_bins(score)
