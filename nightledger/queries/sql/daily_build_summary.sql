WITH item AS (
    SELECT DISTINCT subject_id, 'person' AS kind FROM health_samples
    UNION ALL SELECT subject_id, 'segment' FROM sleep_segments
    UNION ALL SELECT subject_id, 'night' FROM sleep_nights
    UNION ALL SELECT subject_id, if(hr_night_avg IS NULL, 'missing', 'measured')
              FROM assemble_days WHERE status = 'kept'
    UNION ALL SELECT subject_id, 'era' || data_era FROM build_daily_table
)
SELECT subject_id,
       count(*) FILTER (kind = 'segment') AS n_segments,
       count(*) FILTER (kind = 'night') AS n_nights,
       count(*) FILTER (kind IN ('missing', 'measured')) AS n_valid_days,
       count(*) FILTER (kind = 'missing') AS n_missing_hr,
       greatest(0, least(n_missing_hr, n_valid_days - 1500)) AS n_removed,
       count(*) FILTER (kind IN ('era0', 'era1')) AS n_days,
       count(*) FILTER (kind = 'era0') AS n_era0,
       count(*) FILTER (kind = 'era1') AS n_era1,
       n_missing_hr - n_removed AS n_hr_imputed,
       100 * n_hr_imputed / nullif(n_days, 0) AS hr_imputed_pct
FROM item GROUP BY subject_id
