SELECT subject_id, date,
       (row_number() OVER (PARTITION BY subject_id ORDER BY date))::INT AS night_no,
       sleep_score, data_era,
       if(night_no * 5 <= 4 * count(*) OVER (PARTITION BY subject_id), 'train', 'test') AS split
FROM daily_history WHERE sleep_score IS NOT NULL
