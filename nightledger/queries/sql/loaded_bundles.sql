-- Each person's current bundle, if its model is readable.
SELECT * FROM (
    SELECT DISTINCT ON (subject_id) * FROM model_bundles ORDER BY saved_at DESC, bundle_id DESC
)
WHERE model IS NOT NULL
