WITH last_publish AS (
    SELECT * FROM timed_variants WHERE env = 'prd'
    QUALIFY update_ts = max(update_ts) OVER (PARTITION BY product_short_name)
), published AS (
    SELECT * FROM last_publish WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_short_name, account_id ORDER BY id DESC) = 1
)
SELECT product_short_name, account_id,
       CASE WHEN v.id IS NULL THEN 'unpublished' WHEN p.account_id IS NULL THEN 'unpriced'
            WHEN p.price IS DISTINCT FROM v.price THEN 'price'
            WHEN (p.account_name).$strip.upper() IS DISTINCT FROM v.account_name THEN 'name'
       END AS drift,
       p.price AS wanted_price, v.price AS published_price, v.id AS variant_id
FROM latest_prices p FULL JOIN published v USING (product_short_name, account_id)
WHERE drift IS NOT NULL AND product_short_name IN (SELECT product_short_name FROM product_list)
