WITH counted AS (
    SELECT env, product_short_name,
           (SELECT count(*) FROM publishable_prices p
            WHERE p.product_short_name = known.product_short_name) AS priced_accounts,
           (SELECT coalesce(list(product_id ORDER BY product_id), []) FROM store_listings l
            WHERE l.env = stores.env AND is_b2b AND product_type = product_short_name) AS listing_ids
    FROM store_list stores CROSS JOIN product_list known
)
SELECT *,
       CASE WHEN priced_accounts = 0 THEN 'skip' WHEN len(listing_ids) = 0 THEN 'create'
            WHEN len(listing_ids) = 1 THEN 'replace' ELSE 'error' END AS action,
       CASE WHEN action = 'replace' THEN listing_ids[1] END AS old_product_id
FROM counted
