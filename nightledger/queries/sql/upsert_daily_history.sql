SELECT f.*, if(h.date IS NULL, 'inserted', 'replaced') AS outcome
FROM build_daily_table f
LEFT JOIN daily_history h ON h.subject_id = f.subject_id AND h.date = f.date
UNION ALL
SELECT *, 'kept' FROM daily_history ANTI JOIN build_daily_table USING (subject_id, date)
