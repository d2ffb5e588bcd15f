-- One row per readable bundle, current or not, and feature.
SELECT subject_id, generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS feature,
       unnest(model.medians) AS median, unnest(model.means) AS mean, unnest(model.scales) AS scale,
       unnest(model.coefficients) AS coefficient, bundle_id, model.intercept AS intercept,
       threshold, boundary, accuracy, n_train, n_test
FROM model_bundles WHERE model IS NOT NULL
