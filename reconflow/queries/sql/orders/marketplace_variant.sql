SELECT * FROM best_catalog_keys WHERE typed_key = 'Marketplace Direct|standard' AND score >= 90
