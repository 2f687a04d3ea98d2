SELECT id, product_id, title, sku, price, env, product_short_name, received_at AS update_ts,
       CASE WHEN id IN (SELECT id FROM variant_history) THEN 'kept' ELSE 'inserted' END AS action
FROM replied_variants
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, response_id, place) = 1
