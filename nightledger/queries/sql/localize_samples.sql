SELECT sample_id, subject_id, record_type, local_time, date, hour, is_night, ts_end, value_num
FROM typed_samples
WHERE ts_start IS NOT NULL
