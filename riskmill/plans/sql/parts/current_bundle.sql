SELECT * FROM model_bundles ORDER BY saved_at DESC, bundle_id DESC LIMIT 1
