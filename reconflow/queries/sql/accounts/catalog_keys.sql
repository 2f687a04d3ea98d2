SELECT account_name || '|' || product_short_name AS matched_key, variant_id, product_id,
       account_id, price
FROM latest_variants WHERE account_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY matched_key
                           ORDER BY update_ts DESC NULLS LAST, variant_id DESC) = 1
