SELECT title, sku, id AS variant_id, product_id, product_short_name, price, update_ts, account_id,
       account_name
FROM timed_variants WHERE env = 'prd' AND title IS NOT NULL AND sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title, sku ORDER BY update_ts DESC NULLS LAST, id DESC) = 1
