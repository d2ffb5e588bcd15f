SELECT subject_id, date, fsum(value_num) AS active_kcal, count(*) AS n_samples
FROM localize_samples
WHERE record_type = 'HKQuantityTypeIdentifierActiveEnergyBurned' AND value_num IS NOT NULL
GROUP BY ALL
