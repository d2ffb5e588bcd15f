-- The bins of $points, whose columns are subject_id, series, bins and value.
WITH extent AS (
    SELECT subject_id, series, bins, if(min(value) = max(value), 0.5, 0) AS pad,
           min(value) - pad AS low, (max(value) + pad - low) / bins AS width
    FROM $points WHERE value IS NOT NULL GROUP BY subject_id, series, bins
),
edge AS (
    SELECT *, low + bin * width AS lo, low + (bin + 1) * width AS hi
    FROM (SELECT *, unnest(range(bins))::INT AS bin FROM extent)
)
SELECT subject_id, series, bin, lo, hi,
       count(*) FILTER (value >= lo - 1e-9 * width
                        AND (value < hi - 1e-9 * width OR bin = bins - 1)) AS n
FROM edge JOIN $points USING (subject_id, series, bins)
GROUP BY subject_id, series, bin, lo, hi
