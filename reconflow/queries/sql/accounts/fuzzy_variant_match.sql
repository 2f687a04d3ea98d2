SELECT submission_id, account_name || '|' || product_short_name AS typed_key, matched_key, score,
       variant_id, product_id, account_id, price
FROM clean_submissions
LEFT JOIN best_catalog_keys b
       ON b.typed_key = account_name || '|' || product_short_name AND score >= 90
