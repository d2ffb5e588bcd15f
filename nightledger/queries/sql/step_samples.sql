-- The usable step samples.
SELECT *, contains(lower(source), 'watch') AS is_watch
FROM typed_samples
WHERE record_type = 'HKQuantityTypeIdentifierStepCount'
  AND ts_start IS NOT NULL AND value_num IS NOT NULL
