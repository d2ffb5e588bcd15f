SELECT a.subject_id, a.date + 1 AS gap_start, b.date - 1 AS gap_end,
       (b.date - a.date - 1)::INT AS n_days
FROM daily_history a ASOF JOIN daily_history b ON a.subject_id = b.subject_id AND a.date < b.date
WHERE b.date - a.date > 1
