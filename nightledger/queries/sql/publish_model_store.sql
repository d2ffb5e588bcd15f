SELECT * FROM bundle_parameters SEMI JOIN loaded_bundles USING (bundle_id)
