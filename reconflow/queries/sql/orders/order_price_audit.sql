WITH charges AS (
    SELECT *, CASE WHEN sku LIKE 'SKU-%' THEN substr(sku, 5) END AS product_short_name
    FROM request_outcomes WHERE order_id IS NOT NULL
)
SELECT request_key, order_id, c.account_id, c.product_short_name, c.price AS charged_price,
       p.price AS agreed_price, (c.price - p.price)::DECIMAL(22, 2) AS difference,
       CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'ok'
            WHEN difference > 0 THEN 'overcharged' ELSE 'undercharged' END AS verdict
FROM charges c
LEFT JOIN price_validity_periods p
       ON p.account_id = c.account_id AND p.product_short_name = c.product_short_name
      AND confirmed_at >= valid_from AND confirmed_at < coalesce(valid_to, 'infinity')
