SELECT submission_id, typed_key, matched_key, v.variant_id, sku, score
FROM fuzzy_variant_match
JOIN latest_variants v ON matched_key = v.account_name || '|' || v.product_short_name
