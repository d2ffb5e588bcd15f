-- Every sample with its usable epochs, local time and numeric value.
SELECT *,
       CASE WHEN timestamp_start BETWEEN 0 AND 4e9 THEN timestamp_start END AS ts_start,
       CASE WHEN timestamp_end BETWEEN 0 AND 4e9 THEN timestamp_end END AS ts_end,
       timezone('Europe/Prague', to_timestamp(floor(ts_start))) AS local_time,
       local_time::DATE AS date,
       hour(local_time)::INT AS hour,
       hour >= 22 OR hour < 6 AS is_night,
       trim(value, E' \t\r\n') AS bare_value,
       CASE WHEN regexp_full_match(bare_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(bare_value AS DOUBLE))
            THEN TRY_CAST(bare_value AS DOUBLE) END AS value_num
FROM health_samples
