SELECT subject_id, record_type, count(*) AS n_rows,
       count(*) - count(ts_start) AS n_bad_start,
       count(*) - count(ts_end) AS n_bad_end,
       count(*) FILTER (ts_end < ts_start) AS n_reversed,
       count(*) - count(value_num) AS n_non_numeric,
       count(*) - count(DISTINCT (timestamp_start, timestamp_end, value, source)) AS n_repeats,
       count(*) FILTER (epoch(received_at) - ts_start > 172800) AS n_late
FROM typed_samples GROUP BY subject_id, record_type
